"""Quality rules learned as an ordered decision list.

Sequential covering: a rule that finds rejected documents grows one threshold
condition at a time, the one with the highest information gain; conditions
that do not help on rows held back are pruned from its end; then the rows that
it covers are set aside and the next rule is learned. Every value that occurs
can bound a condition, so junk is found however small its share. Spark compares
the thresholds; the driver sees the best one only. The finished list is one
chain of ``when`` expressions.

Documents with too few words, or too many of them in repeated passages, fail
whatever the learned rules say. Null text counts as empty. Without labelled
rows of both kinds no rule is learned.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.statistics import ratios, with_statistics
from riskframe.llm.tables import documents, stage
from riskframe.session import read_table

BINS = 32
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

Condition = tuple[str, str, float]


def condition(features: dict[str, Column], rule: list[Condition]) -> Column:
    """The conjunction of a rule's threshold conditions."""
    return reduce(and_, [features[name] >= t if side == ">=" else features[name] < t for name, side, t in rule])


def best_condition(rows: DataFrame, names: list[str]) -> Condition | None:
    """The threshold condition with the highest information gain, from rows with ``bad``, ``good``, features and their bins.

    Every gap between two neighbouring values of a feature is tried. The bins only spread the work: values
    are summed up inside their bin and the sums of the bins below are added.
    """
    places = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"bin_{n}").alias("bin"), F.col(n).alias("value")) for n in names]))
    counts = rows.select("bad", "good", places.alias("at")).groupBy("at.name", "at.bin", "at.value").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    feature = Window.partitionBy("name")
    below = feature.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = counts.groupBy("name", "bin").agg(F.sum("bad").alias("b"), F.sum("good").alias("g"), F.max("value").alias("top")).select(
        "name", "bin", F.sum("b").over(feature).alias("all_bad"), F.sum("g").over(feature).alias("all_good"),
        F.coalesce(F.sum("b").over(below), F.lit(0)).alias("bad_below"),
        F.coalesce(F.sum("g").over(below), F.lit(0)).alias("good_below"), F.max("top").over(below).alias("top_below"))
    earlier = Window.partitionBy("name", "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    gaps = counts.join(F.broadcast(bins), ["name", "bin"]).select(
        "name", "value", "all_bad", "all_good", F.coalesce(F.max("value").over(earlier), "top_below").alias("before"),
        *[(F.col(f"{c}_below") + F.coalesce(F.sum(c).over(earlier), F.lit(0))).alias(f"{c}_below") for c in ("bad", "good")])

    def choice(side: str, p: Column, n: Column) -> Column:
        gain = p * (F.log2(p / (p + n)) - F.log2(F.col("all_bad") / (F.col("all_bad") + F.col("all_good"))))
        return F.struct(F.when(p > 0, gain).otherwise(0.0).alias("gain"), "name", F.lit(side).alias("side"),
                        ((F.col("before") + F.col("value")) / 2).alias("cut"))

    bad, good = F.col("bad_below"), F.col("good_below")
    best = gaps.filter("before IS NOT NULL AND all_bad > 0").agg(F.max(F.greatest(
        choice(">=", F.col("all_bad") - bad, F.col("all_good") - good), choice("<", bad, good)))).first()[0]
    return (best["name"], best["side"], best["cut"]) if best and best["gain"] > 0 else None


def grow(rows: DataFrame, names: list[str]) -> list[Condition]:
    """One rule, from rows as ``best_condition`` takes them."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS and (best := best_condition(rows, names)):
        rule.append(best)
        rows = rows.filter(condition({n: F.col(n) for n in names}, [best]))
    return rule


def prune(rows: DataFrame, names: list[str], rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """The shortest start of the rule with the best precision on held-back rows, with the bad and good rows it finds."""
    features = {n: F.col(n) for n in names}
    hits = [condition(features, rule[: k + 1]).cast("int") for k in range(len(rule))]
    found = rows.agg(*[F.coalesce(F.sum(hit * F.col(c)), F.lit(0)).alias(f"{c}{k}") for k, hit in enumerate(hits)
                       for c in ("bad", "good")]).first()
    precision = lambda k: (found[f"bad{k}"] + 1) / (found[f"bad{k}"] + found[f"good{k}"] + 2)
    k = max(range(len(rule)), key=lambda k: (precision(k), -k))
    return rule[: k + 1], found[f"bad{k}"], found[f"good{k}"]


def learn_rules(labelled: DataFrame, names: list[str], key: str) -> list[list[Condition]]:
    """Ordered rules that find rows with ``bad`` = 1 by the features ``names``; every third key is held back for pruning."""
    # Cuts between different values, not rows: a feature that is mostly zero still gets even bins.
    values = labelled.select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])).alias("at"))
    found = values.select("at.*").distinct().groupBy("name").agg(
        F.percentile_approx("value", [k / BINS for k in range(1, BINS)], 10000).alias("cuts")).collect()
    cuts = dict.fromkeys(names, ()) | {r["name"]: sorted(set(r["cuts"] or [])) for r in found}
    if not all(cuts.values()):
        return []
    bins = [sum((F.col(n) >= cut).cast("int") for cut in cuts[n]).alias(f"bin_{n}") for n in names]
    rows = stage(labelled.select("bad", (1 - F.col("bad")).alias("good"), (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("held"),
                                 *names, *bins), "labelled-statistics")
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        rule = grow(rows.filter("NOT held"), names)
        if not rule:
            break
        rule, bad, good = prune(rows.filter("held"), names, rule)
        if bad < MIN_PRECISION * (bad + good + 1):
            break
        rules.append(rule)
        rows = rows.filter(~condition({n: F.col(n) for n in names}, rule))
    return rules


def verdict(stats: Column, rules: list[list[Condition]]) -> Column:
    """True for documents that no learned rule rejects."""
    features = ratios(stats)
    chain = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        chain = chain.when(condition(features, rule), F.lit(False))
    return chain.otherwise(F.lit(True))


def base_failure(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def rules_from(measured: DataFrame, labels: DataFrame, id_col: str) -> list[list[Condition]]:
    """Rules for documents whose ``quality`` label is 0, from rows with ``stats`` that pass the fixed rules."""
    features = ratios(F.col("stats"))
    labelled = measured.filter(~base_failure(F.col("stats"))).join(
        labels.filter("quality IS NOT NULL").select(id_col, (1 - F.col("quality")).alias("bad")), id_col)
    return learn_rules(labelled.select(id_col, "bad", *[c.alias(n) for n, c in features.items()]), list(features), id_col)


def judged_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its statistics, ``base_failed`` and ``kept``."""
    measured = stage(with_statistics(docs.select(id_col, text_col), text_col).select(id_col, "stats"), "statistics")
    stats = F.col("stats")
    failed = base_failure(stats)
    return measured.select(id_col, "stats.*", failed.alias("base_failed"),
                           (~failed & verdict(stats, rules_from(measured, labels, id_col))).alias("kept"))


def drop_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass the fixed and the learned rules, columns unchanged."""
    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("text"))
    # The texts are written with their statistics: reading them again costs far less than counting again.
    measured = stage(with_statistics(held).select("doc", "stats"), "measured-documents")
    rules = rules_from(measured.select(F.col("doc")[id_col].alias(id_col), "stats"), labels, id_col)
    stats = F.col("stats")
    return measured.filter(~base_failure(stats) & verdict(stats, rules)).select("doc.*")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the quality labels."""
    judged = judged_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
