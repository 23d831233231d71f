"""Data-quality operators over uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.csv_lines import checked_lines, reject_reasons
from riskframe.spec import HEART, RecordSpec


def rejected_row_summary(lines: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Per file: data lines, valid and rejected rows, and rejected lines per reason.

    The reason set is fixed by the spec, so one grouped pass counts every
    reason with a conditional count; reasons with no line are left out of
    the map.
    """
    reasons = reject_reasons(spec)
    grouped = checked_lines(lines, spec).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.size("reasons") == 0).alias("valid_rows"),
        F.count_if(F.size("reasons") > 0).alias("rejected_rows"),
        *[F.count_if(F.array_contains("reasons", r)).alias(f"r__{r}")
          for r in reasons],
    )
    entries = F.array(*[F.struct(F.lit(r).alias("key"), F.col(f"r__{r}").alias("value")) for r in reasons])
    by_reason = F.map_from_entries(F.filter(entries, lambda e: e["value"] > 0))
    return grouped.select("file_name", "data_lines", "valid_rows", "rejected_rows",
                          by_reason.alias("by_reason"))


def duplicate_upload_files(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat another file's lines exactly, under a different name.

    Each file gets an order-sensitive content signature (line count plus two
    independent 64-bit hash sums of ``(line_no, line)``) in one grouped pass,
    without collecting any file's lines. Files sharing a signature are then
    checked line by line against the group's first file, so the result is
    exact: a file joins the group only when every line matches.
    """
    hashed = lines.select(
        "file_name", "line_no", "line",
        F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("h1"),
        F.hash(F.col("line"), F.col("line_no")).cast("decimal(38,0)").alias("h2"),
    )
    signature = hashed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("h1").alias("s1"),
        F.sum("h2").alias("s2"),
    )
    sig_cols = ["lines", "s1", "s2"]
    candidates = signature.withColumn(
        "first_file", F.min("file_name").over(Window.partitionBy(*sig_cols)))
    candidates = candidates.filter(F.col("file_name") != F.col("first_file")).select(
        "file_name", "first_file", "lines")
    # Line-by-line check of each candidate against its group's first file.
    mine = lines.select("file_name", "line_no", F.col("line").alias("mine"))
    first_files = candidates.select(F.col("first_file").alias("file_name")).distinct()
    first = (lines.join(first_files, "file_name", "left_semi")
             .select(F.col("file_name").alias("first_file"), "line_no", F.col("line").alias("theirs")))
    check = (candidates.join(mine, "file_name")
             .join(first, ["first_file", "line_no"], "left")
             .groupBy("file_name", "first_file", "lines")
             .agg(F.count_if(F.col("theirs").isNull() | (F.col("mine") != F.col("theirs"))).alias("diff")))
    copies = check.filter(F.col("diff") == 0).select("file_name", "first_file", "lines")
    firsts = copies.select(F.col("first_file").alias("file_name"), "first_file", "lines").distinct()
    members = copies.unionByName(firsts)
    sizes = members.groupBy("first_file").agg(F.count(F.lit(1)).alias("files_in_group"))
    return members.join(sizes, "first_file").select("file_name", "first_file", "files_in_group", "lines")
