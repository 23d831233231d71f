"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from riskframe.llm.piece_encoding import MODEL_FILE, decoded, model_bytes

WORDS = "red blue green apple river stone cloud seven light paper table winter music garden open small".split()


def corpus() -> dict[int, str | None]:
    """Made-up texts: 400 clean ones, then junk, exact copies, near copies, and texts without words."""
    rng = random.Random(4)
    texts: dict[int, str | None] = {k: " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(120)) for k in range(400)}
    texts |= {400 + k: " ".join(f"{w}###" for w in rng.choices(WORDS, k=60)) for k in range(60)}
    texts |= {500 + k: texts[k].replace(" ", "  ") for k in range(40)}
    texts |= {600 + k: texts[k] + " end" for k in range(40)}
    return texts | {700: None, 701: "", 702: "too short"}


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    texts = corpus()
    rows = [(k, text, "abc"[k % 3], len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(not 400 <= k < 500), 0) for k in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = corpus_pipeline.documents(spark, str(tmp_path)), {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        result = function(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        docs = corpus_pipeline.stage(result, "test")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept["quality rules"] == {k for k in texts if not 400 <= k < 500 and k < 700}
    assert kept["exact dedup"] == kept["quality rules"] - set(range(500, 540))
    near = kept["near dedup"]
    assert set(range(40, 400)) <= near and all((k in near) or (600 + k in near) for k in range(40)) and len(near) < len(kept["exact dedup"])
    assert kept["mixing"] <= near

    model = model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    parts = decoded(encoded, model).collect()
    assert {r["doc_id"] for r in parts} == kept["mixing"] and all(r["decoded"] == r["text"] for r in parts)
