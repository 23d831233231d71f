"""The training-text operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from riskframe.llm.hamming_index import group_roots
from riskframe.llm.html_blocks import page_blocks
from riskframe.llm.html_text import load_weights, main_texts
from riskframe.llm.mixing import mixed_documents, taken_words
from riskframe.llm.personal_data import EXAMPLES, KINDS, added_spans, example_counts, fit_field, pattern_spans, personal_data
from riskframe.llm.piece_encoding import MODEL_FILE, decoded, encoded, encoded_and_decoded, model_bytes
from riskframe.llm.piece_model import PieceModel
from riskframe.llm.quality_model import quality_scores
from riskframe.llm.quality_rules import drop_rejected, judged_documents, learn_rules
from riskframe.llm.simhash_dedup import drop_near_duplicates, near_duplicates
from riskframe.llm.token_counts import RANK_FILE, load_encoding, section_counts, token_counts
from riskframe.llm.token_counts import encoded as encoded_text
from riskframe.llm.toxicity import learn_lexicon, toxicity_scores

WORDS = "red blue green apple river stone cloud seven light paper table winter music garden open small".split()
SCHEMA = "doc_id long, text string, source string, stats string, slot int, n_chars long"


def rows(seed: int = 1, count: int = 150) -> list[tuple]:
    """Made-up documents: clean, repeated and junk texts, copies, null and empty texts, one long text."""
    rng = random.Random(seed)
    made = []
    for k in range(count):
        text = " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "."]) for _ in range(rng.randint(12, 60))).capitalize()
        if k % 10 == 3:
            text = " ".join(w + "###" for w in text.split())
        if k % 10 == 4 and made:
            text = (made[-3][1] or "").replace(" ", " \n")
        made.append((k, text, rng.choice(["a", "b", "c", None]), "x", k, len(text)))
    made += [(count, None, "a", "x", 0, None), (count + 1, "", None, "x", 0, 0), (count + 2, " \t", "b", "x", 0, 2),
             (count + 3, "long words " * 20_000, "c", "x", 0, 220_000), (None, "no id here", "a", "x", 0, 10)]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).cache()


def labelled(spark, made: list[tuple]):
    found = [(r[0], 0 if "###" in (r[1] or "") else 1, int(r[0] % 4 == 0)) for r in made if r[0] is not None]
    return spark.createDataFrame(found, "doc_id long, quality int, toxic int")


def test_exact_duplicates(docs):
    groups = Counter(re.sub(r"[ \t-\r]+", " ", r[1] or "") for r in rows())
    found = exact_duplicates(docs).collect()
    texts = {r[0]: re.sub(r"[ \t-\r]+", " ", r[1] or "") for r in rows()}
    assert len(found) == len(rows()) and sum(r["kept"] for r in found) == len(groups)
    for r in found:
        text = texts[r["doc_id"]]
        assert r["group_size"] == groups[text] and r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["keep_id"] == min((i for i, t in texts.items() if t == text and i is not None), default=None)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in found if r["kept"]}


def test_repeated_rows_leave_one(spark):
    twice = spark.createDataFrame([(1, "a b", "s", "", 0, 3)] * 2, SCHEMA)
    assert drop_exact_duplicates(twice).count() == 1
    assert [r["kept"] for r in exact_duplicates(twice).orderBy("kept").collect()] == [False, True]


def test_hamming_groups_equal_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (5, 60)).astype(np.uint64)
    codes = np.unique(np.concatenate([base, *(base ^ f for f in flips), base ^ flips[0] ^ flips[1]]))
    order, root = group_roots(np.zeros(len(codes), int), codes, 2)
    near = np.bitwise_count(codes[order][:, None] ^ codes[order][None]) <= 2
    label = np.arange(len(codes))
    for _ in codes:
        label = np.array([label[row].min() for row in near])
    assert (label == root).all()


def test_near_duplicates(spark, docs):
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    ids = [i for i in found if i is not None]
    codes = {i: int(found[i]["fingerprint"], 16) for i in ids}
    root = {i: i for i in ids}
    for _ in range(10):
        root = {i: min(root[j] for j in ids if (codes[i] ^ codes[j]).bit_count() <= 2) for i in ids}
    assert root == {i: found[i]["component_id"] for i in ids}
    assert found[150]["fingerprint"] == "0" * 16 and found[152]["component_id"] == 150
    kept = {r["doc_id"] for r in drop_near_duplicates(docs).collect()}
    assert kept == {i for i in ids if root[i] == i} | {None}


def test_mix_meets_targets(docs):
    found = taken_words(docs, block_words=500).collect()
    assert len(found) == len(rows()) and all(r["taken"] <= 2 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert abs(sum(taken.values()) - 1.5 * total) <= 4
    mixed = mixed_documents(docs, block_words=500)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_pieces_match_the_library_and_decode(docs):
    model = model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    library = SentencePieceProcessor(model_proto=model)
    for r in decoded(encoded(docs, model), model).collect():
        assert r["piece_ids"] == library.encode(r["text"] or "") and r["decoded"] == (r["text"] or "")


def test_one_pass_gives_the_ids_and_texts_of_two(docs):
    model = model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    clashing = docs.withColumnRenamed("stats", "decoded").withColumnRenamed("slot", "piece_ids")
    once, twice = encoded_and_decoded(clashing, model), decoded(encoded(clashing, model), model)
    assert once.columns == twice.columns
    order = lambda r: (r["doc_id"] is None, r["doc_id"])
    assert sorted(once.collect(), key=order) == sorted(twice.collect(), key=order)


def test_unigram_paths_are_the_best():
    pieces = ["<unk>", *"abc", "ab", "bc", "abc", "ca"]
    scores = [0.0, -3.0, -3.1, -3.2, -4.0, -3.5, -8.0, -4.4]
    model = PieceModel(pieces, scores, merges=False, special=frozenset([0]), prefix=False)

    def best(text):
        return max(((scores[k] + best(text[len(p):])[0], [k, *best(text[len(p):])[1]])
                    for k, p in enumerate(pieces) if k and text.startswith(p)), default=(0.0, []))

    rng = random.Random(2)
    for _ in range(60):
        text = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        assert sum(scores[k] for k in model.encode(text)) == pytest.approx(best(text)[0])
    assert model.decode(model.encode("abcabcca" * 40)) == "abcabcca" * 40


def test_token_counts_add_up(docs):
    found = token_counts(docs, ["source", "text"], os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).collect()
    lines = Counter(r["doc_id"] for r in found)
    assert all(lines[r[0]] == 1 + len((r[1] or "").split("\n")) for r in rows())
    assert sum(r["n_chars"] for r in found if r["doc_id"] == 153 and r["field"] == "text") == 220_000


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "Ann é a.b@mail.example.com, 10.0.0.1 or 300.1.1.1, 4111 1111 1111 1111, +1 (403) 555-9312"
    assert [(KINDS[k], text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (403) 555-9312")]
    found = personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_email"] for r in found] == [1, 0, 0] and set(found[0]["base_spans"].split(",")) <= set(found[0]["spans"].split(","))


def test_written_out_addresses(spark):
    # Made-up addresses.
    forms = ["jane.doe(at)example.com", "jane.doe[AT]example.com", "jane.doe (at) example.com", "jane.doe{at}example[dot]com"]
    texts = [f"Ask {form}, not f(at) or us (at) noon" for form in forms] + ["a(at)b.io, c(at)d.io"]
    found = {r["doc_id"]: r["spans"] for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k] for k in range(4)] == [f"email:4:{4 + len(form)}" for form in forms]
    assert found[4] == "email:0:9,email:11:20"


def test_repeats_in_other_forms_are_found(spark):
    # Made-up addresses and numbers; each text names one in standard form and repeats it in others.
    repeats = {
        "+1 403 555 9312": ["403-555-9312", "403 555 9312", "403.555.9312", "14035559312"],
        "4111 1111 1111 1111": ["4111.1111.1111.1111", "4111/1111/1111/1111"],
        "10.20.30.40": ["10-20-30-40"],
        "jane.doe@example.com": ["jane.doe@example", "jane.doe(at)example.com"],
    }
    texts = [f"Take {first}; on 2024-05-12, for order 20240513-88712 of 88123 4455 1029, we " + "".join(f"wrote {form}, then " for form in forms) + "left 2024-05-12"
             for first, forms in repeats.items()]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, text, (first, forms) in zip(found, texts, repeats.items()):
        spans = [span.split(":") for span in row["spans"].split(",")]
        assert [text[int(a):int(b)] for _, a, b in spans] == [first, *forms] and len({kind for kind, _, _ in spans}) == 1


def test_evidence_reaches_every_repeat():
    # Made-up number, repeated far more often than messages would pass from one repeat to the next.
    text = "+1 403 555 9312; " + "word 403 555 9312, " * 500 + "12 " * 1000
    weights = fit_field(example_counts(" ".join(EXAMPLES)))
    assert len(added_spans([text], [pattern_spans(text)], weights)[0]) == 500


def test_rules_and_scores_find_junk(spark):
    made = rows(count=600)
    docs, labels = spark.createDataFrame(made, SCHEMA), labelled(spark, made)
    judged = {r["doc_id"]: r for r in judged_documents(docs, labels).collect()}
    scored = {r["doc_id"]: r for r in quality_scores(docs, labels).collect()}
    junk = [r[0] for r in made if "###" in (r[1] or "")]
    clean = [r[0] for r in made[:600] if r[0] not in junk]
    assert len(judged) == len(scored) == len(made)
    assert not any(judged[i]["kept"] for i in junk) and np.mean([judged[i]["kept"] for i in clean]) > 0.95
    assert np.mean([scored[i]["predicted"] == 0 for i in junk]) > 0.9 and np.mean([scored[i]["predicted"] for i in clean]) > 0.9
    assert drop_rejected(docs, labels).columns == docs.columns


def test_rules_find_rare_junk(spark):
    # Made-up features: 1 % of the rows are junk, told by their symbols alone.
    made = [(k, int(k % 100 == 0), (k % 7 + 1) / 50 if k % 100 == 0 else 0.0, float(k * 37 % 1000)) for k in range(6000)]
    labelled = spark.createDataFrame(made, "doc_id long, bad int, symbols double, words double")
    (name, side, cut), = learn_rules(labelled, ["symbols", "words"], "doc_id")[0]
    assert (name, side) == ("symbols", ">=") and 0 < cut <= 0.02


def test_toxicity(spark):
    # Made-up insults; the last two rows disguise one.
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=20)) + (" grobble" * 2 if k % 4 == 0 else "") for k in range(400)]
    texts += [" ".join(WORDS) + " gr0bble GRОBBLE", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity_scores(docs, labels).collect()}
    assert all(found[k] == (k % 4 == 0) for k in range(400)) and found[400] == 1 and found[401] == 0


def test_rare_insults_enter_the_lexicon(spark):
    # Made-up insults; one is in 8 of 1,000 toxic texts.
    texts = [("snarfle" if k < 8 else "grobble", 1) for k in range(1000)] + [("", 0)] * 9000
    labelled = spark.createDataFrame([(f"{WORDS[k % len(WORDS)]} {text}", toxic) for k, (text, toxic) in enumerate(texts)], "text string, toxic int")
    assert {" snarfle ", " grobble "} <= learn_lexicon(labelled).keys()


def test_main_text():
    page = ('<body><nav><a href="/">Home</a></nav><div class="cookie">We use cookies</div><article><h1>Storm &amp; sea</h1>'
            "<p>Boats   were\ngone.</p></article><footer>All rights reserved.</footer></body>")
    assert main_texts([page, None, ""], load_weights()) == ["Storm & sea\nBoats were gone.", "", ""]


def test_main_text_of_plain_pages():
    # Made-up pages: without class names, of one paragraph, without menus, and with a form inside the article.
    lines = [f"Line {k} tells more about the river and the town." for k in range(8)]
    body = "".join(f"<p>{line}</p>" for line in lines)
    pages = {f"<html><body><div>{body[:2 * (len(lines[0]) + 7)]}</div></body></html>": lines[:2], f"<p>{lines[0]}</p>": lines[:1],
             f"<div id=c1><h1>River rises</h1>{body}</div>": ["River rises", *lines],
             f"<article><p>{lines[0]}</p><form><textarea>typed</textarea></form><p>{lines[1]}</p></article>": lines[:2]}
    assert main_texts(list(pages), load_weights()) == ["\n".join(found) for found in pages.values()]


@pytest.mark.parametrize("broken", ["<a ", "<!--", "<![x[", "<div>a", "<b>x", "</b>", "<?"])
def test_broken_pages_take_linear_time(broken):
    start = time.perf_counter()
    blocks = page_blocks("<p>first</p>" + broken * 100_000 + "<p>last</p>")
    assert blocks[0].text == "first" and time.perf_counter() - start < 30


def test_long_runs_in_one_text():
    # Made-up numbers.
    zeros = "0" * 5000
    assert pattern_spans(f"at {zeros}10.0.0.1 or {zeros}300.1.1.1") == [(1, 3, 5003 + 8)]
    encoding, lengths = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    for text in ("a" + " " * 20_000 + "b c", "a" + "\n" * 20_000 + "b", " " * 20_000, "\u3000" * 15_000 + " x"):
        assert encoded_text(text, encoding).tolist() == encoding.encode(text)
    counts = section_counts(["a" + " " * 1_000_000 + "b"], encoding, lengths)
    assert [c[2] for c in counts] == [1_000_002] and counts[0][3] >= 3


def test_token_counts_equal_counting_token_by_token():
    encoding, lengths = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    rng = random.Random(8)
    for crossing in ("start", "end"):
        fields = ["".join(rng.choices(["word", " ", "\n", "\n\n", "é", "12", "  "], k=60)) for _ in range(3)]
        bounds = [(k, n) for k, text in enumerate(fields) for n, line in enumerate(text.split("\n")) for _ in range(len(line.encode()) + 1)]
        at, expected = 0, Counter()
        for token in encoding.encode("\n".join(fields)):
            size = len(encoding.decode_single_token_bytes(token))
            expected[bounds[at if crossing == "start" else at + size - 1]] += 1
            at += size
        assert {(k, n): c for k, n, _, c in section_counts(fields, encoding, lengths, crossing) if c} == expected


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), labelled(spark, rows())
    for result in (exact_duplicates(none), near_duplicates(none), taken_words(none), judged_documents(none, labels),
                   quality_scores(none, labels), toxicity_scores(none, labels), personal_data(none)):
        assert result.isEmpty()
