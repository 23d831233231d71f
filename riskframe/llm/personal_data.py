"""Personal data in texts: fixed patterns, and a skip-chain random field that adds further mentions.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in standard form. Other writings of the same data (a phone number
without its plus sign, a card number with dots) are left to a conditional
random field over mentions: each pattern span is one, and so is each other token
that holds a digit, an at sign or a bracketed "at" between a name and a domain.
Groups of digits that together repeat a number of the text are one mention.
Data written in words alone, such as "jane at example dot com", is not looked for.

Neighbouring mentions share a potential. Distant mentions that end in the same
digits or name the same mailbox are all linked to one shared node, which knows
the kind if a pattern found one of them. Loopy message passing runs until it
settles and gives one consistent labelling per document.

The weights are fitted on a bounded sample of the documents themselves and a few
standard examples: each pattern span is also written in other forms behind its
text, and the field learns to recognise these. Other numbers of the same forms are
written there too, as numbers that mean nothing, so a date or an order number is
not taken for personal data by its form alone.

Offsets count code points, ends are exclusive. Null text counts as empty.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import documents

KINDS = ("email", "ip", "card", "phone")
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[^0-9]+")
MARK = re.compile("[0-9@]")
TOKEN_END = re.compile(r"\S*")
WRITTEN_AT = re.compile(r"(?<=[A-Za-z0-9._%+-]) ?[(\[{](?i:at)[)\]}] ?(?=[A-Za-z0-9-]++(?:\.|[(\[{](?i:dot)[)\]}])[A-Za-z0-9])")
EDGES = ".,;:!?\"'()[]{}<>"
NUMBER = re.compile(r"\+?[0-9][0-9().-]*")
GAP = re.compile(r"[ ().-]{1,3}")

#: Examples of each kind from ranges set aside for documentation and tests; they count in each fit.
EXAMPLES = ("someone@example.com", "192.0.2.10", "198.51.100.27", "4111 1111 1111 1111", "+1 202 555 0143")
EXAMPLE_COUNT = 200
#: A number's last digits, by which its writings are linked, and the most groups of digits that one is written in.
KEY_DIGITS = 7
GROUPS = 8

SAMPLE_DOCS = 4000
MAX_ROUNDS = 1000
SETTLED = 1e-3
SURE = 0.9
SLICE_ROWS = 500

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all pattern matches, by kind and start."""
    spans, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        before = text[last:m.start()]
        size = len(before) - len(before.rstrip(MAILBOX))
        if size:
            spans.append((0, m.start() - size, m.end()))
            last = m.end()
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.sub("", m[0])) <= 15]
    return spans


def marked_tokens(text: str) -> list[tuple[int, int]]:
    """Spans of the white-space separated tokens with a digit or an at sign, also a written one, without punctuation around them."""
    text = WRITTEN_AT.sub(lambda m: "@" * len(m[0]), text)
    tokens, last = [], 0
    while m := MARK.search(text, last):
        at = m.start()
        before = text[last:at]
        start = at - len(before.split()[-1]) if before and not before[-1].isspace() else at
        last = TOKEN_END.match(text, at).end()
        token = text[start:last]
        left = len(token) - len(token.lstrip(EDGES))
        tokens.append((start + left, start + left + len(token.strip(EDGES))))
    return tokens


def shape(token: str) -> tuple[int, ...]:
    """Discrete features: at sign (2 if written out), letters, number of digits by range, dots, dashes or slashes, a card's check digit."""
    number = DIGITS.sub("", token)
    digits = len(number)
    return (2 if WRITTEN_AT.search(token) else int("@" in token), any(c.isalpha() for c in token), int(np.searchsorted([1, 3, 5, 8, 12, 16, 20], digits, "right")),
            min(token.count("."), 3), min(sum(map(token.count, "-/")), 3), 13 <= digits <= 19 and luhn(number))


SIZES = (3, 2, 8, 4, 4, 2)
LABELS = len(KINDS) + 1
CHAIN = sum(SIZES)
WIDTH = CHAIN + 3 * LABELS


def entity(mention: str) -> str:
    """What the mention names, in one writing: a mailbox, the four parts of an address, or a number's last digits; empty if nothing."""
    mailbox, at_sign, _ = WRITTEN_AT.sub("@", mention).lower().partition("@")
    if at_sign:
        return "@" + mailbox
    groups = DIGITS.sub(" ", mention).split()
    if len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups):
        return ".".join(groups)
    number = "".join(groups)
    return number[-KEY_DIGITS:] if len(number) >= KEY_DIGITS else ""


def common_end(a: str, b: str) -> int:
    """Length of the longest common ending."""
    return next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))


def mentions(text: str, spans: list[Span]) -> list[Span]:
    """(label, start, end) of all mentions by start: pattern spans with their kind plus one, other marked tokens with -1."""
    found: list[Span] = []
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if not found or start >= found[-1][2]:
            found.append((kind + 1, start, end))
    numbers = {digits[-KEY_DIGITS:]: digits for label, start, end in found if label > 2 for digits in [DIGITS.sub("", text[start:end])]}
    others: list[Span] = []
    run: list[tuple[int, str]] = []
    at, last = 0, 0
    for start, end in marked_tokens(text):
        while at < len(found) and found[at][2] <= start:
            at += 1
        if at < len(found) and found[at][1] < end:
            run = []
            continue
        if numbers and NUMBER.fullmatch(text, start, end):
            run = run[1 - GROUPS:] if run and GAP.fullmatch(text, last, start) else []
            run.append((start, DIGITS.sub("", text[start:end])))
            digits = "".join(group for _, group in run)
            if len(run) > 1 and (number := numbers.get(digits[-KEY_DIGITS:])):
                missing, groups = common_end(digits, number), 0
                while missing > 0:
                    groups += 1
                    missing -= len(run[-groups][1])
                start = run[-groups][0]
                del others[len(others) - groups + 1:]
                run = []
        else:
            run = []
        others.append((-1, start, end))
        last = end
    return sorted(found + others, key=lambda s: s[1])


class Graph:
    """Mentions of several documents and their links; label 0 is none, others are kinds plus one, -1 is open.

    ``chain`` links neighbours. ``member`` links a mention to the shared node of what it names; ``shared`` has
    these nodes' labels.
    """

    def __init__(self):
        self.doc, self.span, self.shape, self.label = [], [], [], []
        self.chain, self.member, self.shared = [], [], []

    def add(self, doc: int, text: str, spans: list[Span]) -> None:
        before, named = None, defaultdict(list)
        for label, start, end in mentions(text, spans):
            node, mention = len(self.doc), text[start:end]
            self.doc.append(doc)
            self.span.append((start, end))
            self.shape.append(shape(mention))
            self.label.append(label)
            if before is not None and start - before <= 3:
                self.chain.append((node - 1, node))
            before = end
            if key := entity(mention):
                named[key].append(node)
        for nodes in named.values():
            if len(nodes) > 1:
                self.member += [(node, len(self.shared)) for node in nodes]
                self.shared.append(next((self.label[node] for node in nodes if self.label[node] > 0), -1))


def other_forms(kind: int, text: str) -> list[str]:
    """The same data as people might write it outside the standard form."""
    if kind == 0:
        mailbox, _, domain = text.partition("@")
        return [f"{mailbox}(at){domain}", f"{mailbox}@{domain.partition('.')[0]}"]
    groups = DIGITS.sub(" ", text).split()
    if kind == 1:
        return ["-".join(groups), "[.]".join(groups)]
    if kind == 2:
        number = "".join(groups)
        groups = [number[k:k + 4] for k in range(0, len(number), 4)]
    local = groups[1:] if kind == 3 and len("".join(groups[1:])) >= KEY_DIGITS else groups
    return [mark.join(part) for mark in (".", "-", " ", "") for part in (groups, local)]


def unknown_like(kind: int, form: str, seed: str) -> str:
    """Another value of the same form, drawn by the seed."""
    drawn = random.Random(seed + form)
    return "".join(drawn.choices(ascii_lowercase, k=3)) + form if kind == 0 else re.sub("[0-9]", lambda _: drawn.choice(digits), form)


def example_counts(text: str) -> Counter:
    """How often each combination of shape, linked labels and own label occurs among the mentions of a text and of its spans' other forms."""
    spans = pattern_spans(text)
    parts, size = [text], len(text)
    for kind, start, end in list(spans):
        forms = [(kind, form) for form in other_forms(kind, text[start:end])]
        # Once far apart and once as a list, in which each sort follows itself and the other and unknown values are repeated.
        for mark in ("\n" * 4, ", "):
            unknown = [(-1, unknown_like(kind, form, f"{mark}{k}")) for k, (_, form) in enumerate(forms)]
            pairs = [pair if k % 2 else pair[::-1] for k, pair in enumerate(zip(forms, unknown))]
            for sort, form in [(-1, "\n" * 4), *[one for pair in pairs for one in pair], *(unknown if mark == ", " else [])]:
                parts += [mark, form]
                size += len(mark) + len(form)
                if sort >= 0:
                    spans.append((sort, size - len(form), size))
    graph = Graph()
    graph.add(0, "".join(parts), spans)
    # A written-out address is one wherever it stands.
    labels = [max(label, 0) or int(s[0] == 2) for label, s in zip(graph.label, graph.shape)]
    near = [[0, 0, 0] for _ in labels]
    for a, b in graph.chain:
        near[b][0], near[a][1] = labels[a] + 1, labels[b] + 1
    named = [0] * len(graph.shared)
    for node, shared in graph.member:
        named[shared] = max(named[shared], labels[node])
    for node, shared in graph.member:
        near[node][2] = named[shared] + 1
    return Counter((*map(int, s), *n, label) for s, n, label in zip(graph.shape, near, labels))


def training_counts(docs: DataFrame) -> dict[tuple[int, ...], int]:
    """The summed :func:`example_counts` of rows (text) and of the standard examples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0):
                counts.update(example_counts(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(k) for k in counts], pa.list_(pa.int32())), pa.array(list(counts.values()), pa.int64())], ["key", "n"])

    found = docs.mapInArrow(run, "key array<int>, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    counts = Counter({tuple(r["key"]): r["n"] for r in found})
    for text in EXAMPLES:
        counts.update({key: n * EXAMPLE_COUNT for key, n in example_counts(text).items()})
    return dict(sorted(counts.items()))


def indicator_rows(shapes: np.ndarray) -> np.ndarray:
    """One-hot encoding of token shapes."""
    rows = np.zeros((len(shapes), CHAIN))
    for k, offset in enumerate(np.cumsum((0, *SIZES[:-1]))):
        rows[np.arange(len(shapes)), offset + shapes[:, k]] = 1
    return rows


def fit_field(counts: dict[tuple[int, ...], int], steps: int = 400, ridge: float = 0.1) -> np.ndarray:
    """Weights (features by labels) that maximise the pseudo-likelihood of the counted tokens."""
    keys, n = np.array(list(counts)), np.array(list(counts.values()), float)
    x = np.zeros((len(keys), WIDTH))
    x[:, :CHAIN] = indicator_rows(keys[:, :len(SIZES)])
    for k in range(3):
        linked = np.flatnonzero(keys[:, len(SIZES) + k])
        x[linked, CHAIN + k * LABELS + keys[linked, len(SIZES) + k] - 1] = 1
    target = np.eye(LABELS)[keys[:, -1]]
    weights, scale = np.zeros((WIDTH, LABELS)), np.sqrt(((x * n[:, None]).T @ x).diagonal() + ridge)[:, None]
    speed = np.zeros_like(weights)
    for _ in range(steps):
        logits = x @ weights
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        gradient = x.T @ ((target - p) * n[:, None]) - ridge * weights
        speed = 0.9 * speed + 0.2 * gradient / scale ** 2
        weights += speed
    return weights


def beliefs(graph: Graph, weights: np.ndarray) -> np.ndarray:
    """Label probabilities of all mentions once loopy message passing has settled."""
    size = len(graph.doc)
    own = np.concatenate([indicator_rows(np.array(graph.shape, int)) @ weights[:CHAIN], np.zeros((len(graph.shared), LABELS))])
    labels = np.array(graph.label + graph.shared)
    fixed = np.flatnonzero(labels >= 0)
    own[fixed] = -1e9
    own[fixed, labels[fixed]] = 0.0
    before, after, alike = (weights[CHAIN + k * LABELS:CHAIN + (k + 1) * LABELS] for k in range(3))
    chain = np.array(graph.chain, int).reshape(-1, 2)
    member = np.array(graph.member, int).reshape(-1, 2) + (0, size)
    # Each link passes messages both ways; ``back`` names the one that runs against each.
    ways = [(chain, (before + after.T) / 2), (chain[:, ::-1], (before.T + after) / 2), (member, alike.T), (member[:, ::-1], alike)]
    source, target = np.concatenate([links for links, _ in ways]).T
    c, m = len(chain), len(member)
    back = np.r_[c:2 * c, :c, 2 * c + m:2 * (c + m), 2 * c:2 * c + m].astype(int)
    bounds = np.cumsum([len(links) for links, _ in ways])[:-1]
    messages, total = np.zeros((len(source), LABELS)), own
    for _ in range(MAX_ROUNDS if len(source) else 0):
        given = total[source] - messages[back]
        given = np.exp(given - given.max(1, keepdims=True))
        sent = np.log(np.concatenate([part @ np.exp(shared) for part, (_, shared) in zip(np.split(given, bounds), ways)]))
        change = (sent - sent.max(1, keepdims=True) - messages) / 2
        messages = messages + change
        total = own.copy()
        np.add.at(total, target, messages)
        if np.abs(change).max() < SETTLED:
            break
    p = np.exp(total[:size] - total[:size].max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def added_spans(texts: list[str], found: list[list[Span]], weights: np.ndarray) -> list[list[Span]]:
    """Per text, the spans that the random field adds to the pattern spans ``found``."""
    graph, added = Graph(), [[] for _ in texts]
    for doc, (text, spans) in enumerate(zip(texts, found)):
        graph.add(doc, text, spans)
    if not graph.doc:
        return added
    p = beliefs(graph, weights)
    for node in np.flatnonzero((np.array(graph.label) < 0) & (p[:, 1:].max(1) >= SURE)):
        added[graph.doc[node]].append((int(p[node, 1:].argmax()), *graph.span[node]))
    return added


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in sorted(spans))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Per row: id, pattern matches per kind, ``base_spans`` and all ``spans`` as ``kind:start:end`` lists.

    The random field is fitted on about ``sample_docs`` documents, drawn by a hash of the id.
    """
    share = min(1.0, sample_docs / max(docs.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit(11), id_col), F.lit(1_000_000)) < share * 1_000_000
    weights = fit_field(training_counts(docs.filter(drawn).select(text_col)))
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, *[f"n_{k}" for k in KINDS], "base_spans", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                texts = [text.as_py() or "" for text in rows.column(1)]
                found = [pattern_spans(text) for text in texts]
                more = added_spans(texts, found, weights)
                counts = [pa.array([sum(s[0] == k for s in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *counts, pa.array(map(span_text, found), pa.string()),
                     pa.array([span_text(a + b) for a, b in zip(found, more)], pa.string())], names)

    return docs.select(id_col, text_col).mapInArrow(
        run, f"{id_col} {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data(documents(spark, tables_dir))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
