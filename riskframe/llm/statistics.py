"""Per-document text statistics as native column expressions.

All statistics are of the whole text; null text counts as empty and gives
zeros. Windows of five words are compared by 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import SPACES

WINDOW = 5
SYMBOLS = "[#*$%&|<>]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words"]


def removed(text: Column, pattern: str) -> Column:
    """Number of characters of ``text`` that the pattern matches."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def repeated_words(windows: Column, ordered: Column) -> Column:
    """Words covered by windows that occur twice or more.

    ``ordered`` holds (hash, position) in sort order, so that equal windows
    are neighbours; each repeated window then adds the words up to the next.
    """
    n = F.size(ordered)
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    near = F.arrays_zip(ordered.alias("at"), F.concat(none, F.slice(ordered, 1, n - 1)).alias("before"),
                        F.slice(ordered, 2, n).alias("after"))
    same = F.filter(near, lambda x: (x["at"]["h"] == x["before"]["h"]) | (x["at"]["h"] == x["after"]["h"]))
    places = F.sort_array(F.transform(same, lambda x: x["at"]["i"]))
    steps = F.zip_with(places, F.slice(places, 2, n), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                  F.aggregate(steps, F.lit(0), lambda total, step: total + step)).otherwise(0).cast("long")


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct ``stats`` with the counts named in ``COUNTS``; other columns stay as they are.

    The counts: words, characters in words, symbols, lines with a word that
    equal an earlier line, words in repeated five-word windows, upper-case
    letters, sentence marks, and different words.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    held = F.struct(*[docs[c] for c in docs.columns]).alias("_doc")
    split = docs.select(held, docs[text_col].alias("_text")).select("_doc", text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    count = F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).withColumn("_count", count)
    shifted = F.arrays_zip(*[F.slice("_hashes", k + 1, F.col("_count")).alias(f"w{k}") for k in range(WINDOW)])
    windows = hashed.withColumn("_windows", F.transform(shifted, lambda z: F.xxhash64(*[z[f"w{k}"] for k in range(WINDOW)])))
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = windows.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(pairs)))
    stats = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        removed(F.col("_text"), SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_windows"), F.col("_ordered")).alias("n_repeat_words"),
        removed(F.col("_text"), r"\p{Lu}+").alias("n_upper"),
        removed(F.col("_text"), "[.!?]+").alias("n_marks"),
        F.size(F.array_distinct("_hashes")).cast("long").alias("n_distinct_words"),
    )
    # Leaving through a one-row generator keeps a later filter on the counts above
    # them; pushed below, it would count anew for each mention of a count.
    return ordered.select("_doc.*", F.explode(F.array(stats)).alias("stats"))


def ratios(stats: Column) -> dict[str, Column]:
    """Length-free features of the statistics, defined for empty texts too."""
    words = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    chars = F.greatest(stats["word_chars"], F.lit(1)).cast("double")
    return {
        "words": stats["n_words"].cast("double"),
        "chars_per_word": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "upper_share": stats["n_upper"] / chars,
        "marks_per_word": stats["n_marks"] / words,
        "distinct_share": stats["n_distinct_words"] / words,
        "repeat_share": stats["n_repeat_words"] / words,
        "dup_lines": stats["n_dup_lines"].cast("double"),
    }
