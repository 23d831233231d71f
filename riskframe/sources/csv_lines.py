"""Uploaded CSV files stored one row per physical line.

The upload table has ``line_id, file_name, line_no, line``; line 1 of each
file is its header. Files may order their columns differently, lack some, or
add others, so every data line is read by its own file's header: the header
is parsed once per file into the position of each standard column, and the
lines are joined to those positions on ``file_name``. The per-file header
table has one small row per file, so the join is a plain shuffle join that
adaptive execution may turn into a broadcast when its measured size allows;
a file holding a large share of the lines is split by adaptive skew-join
handling.

Cells are comma-separated; a double-quoted cell may hold commas and doubled
quotes and loses its quotes. Parsing uses built-in regular-expression and
array functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.values import fenced, strict_double, strict_int
from riskframe.spec import HEART, RecordSpec

# One cell after a leading comma: a quoted cell, or text up to the next comma.
# Possessive runs keep the match of a long quoted cell off the call stack.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

LINE_KEYS = ["line_id", "file_name", "line_no"]
LAYOUT_REASONS = ["short_row", "no_header"]


def _unquote(c: Column) -> Column:
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = c.substr(F.lit(2), F.length(c) - F.lit(2))
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(c)


def split_cells(line: Column) -> Column:
    """The cells of one CSV line as an array of text, quotes removed; only lines with a quote need the pattern."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    return F.when(F.contains(line, F.lit('"')), F.transform(raw, _unquote)).otherwise(F.split(line, ","))


def file_headers(lines: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """One row per file: its header cell count and the 1-based position of each standard name.

    A position is 0 when the header lacks the name. Names match exactly and
    case-sensitively, so a name carrying a byte-order mark matches nothing.
    """
    header = lines.filter(F.col("line_no") == 1).select(
        "file_name", split_cells(F.col("line")).alias("cells"))
    return header.select(
        "file_name",
        F.size("cells").alias("header_cells"),
        *[F.array_position("cells", f.csv_name).cast("int").alias(f"pos_{f.name}") for f in spec.fields],
    )


def _with_cells(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    data = lines.filter((F.col("line_no") > 1) & (F.length("line") > 0)).select(
        *LINE_KEYS, split_cells(F.col("line")).alias("cells"))
    return data.join(file_headers(lines, spec), "file_name", "left")


def _cell(pos: Column) -> Column:
    """The cell at a 1-based position; null when the header lacks it or the row is too short."""
    return F.when((pos > 0) & (pos <= F.size("cells")), F.element_at("cells", pos))


def csv_scan_raw(lines: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Every non-empty data line as one untrimmed text cell per standard column.

    A cell is null where the file's header lacks the column or the row has
    too few cells; extra cells are ignored.
    """
    rows = _with_cells(lines, spec)
    return rows.select(*LINE_KEYS, *[_cell(F.col(f"pos_{f.name}")).alias(f.csv_name) for f in spec.fields])


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by exact name; names absent from ``df`` are skipped."""
    mapping = HEART.rename_map if mapping is None else mapping
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def typed_lines(lines: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Every non-empty data line typed into a record, with what validation needs.

    Besides the record fields, rows carry ``short_row`` (fewer cells than the
    header), ``no_header`` (no header line of the file is there) and ``failed``
    (sorted names of number fields whose present cell did not parse).
    """
    rows = _with_cells(lines, spec)
    cells = {f.name: _cell(F.col(f"pos_{f.name}")) for f in spec.fields}
    read = {"int": strict_int, "double": strict_double}
    # Each number is read once, in a projection of its own, because its value is used twice below.
    rows = rows.select("*", *[read[f.kind](cells[f.name]).alias(f"read_{f.name}") for f in spec.fields if f.is_number])
    typed = []
    failed = []
    for f in spec.fields:
        cell = cells[f.name]
        value = F.col(f"read_{f.name}") if f.is_number else cell
        in_header = F.coalesce(F.col(f"pos_{f.name}") > 0, F.lit(False))
        if f.is_number:
            failed.append(F.when(cell.isNotNull() & value.isNull(), F.lit(f.name)))
        value = F.when(in_header, value).otherwise(F.lit(f.default).cast(f.spark_type))
        typed.append(value.cast(f.spark_type).alias(f.name))
    short = F.coalesce(F.size("cells") < F.col("header_cells"), F.lit(False))
    records = rows.select(
        *LINE_KEYS, *typed,
        short.alias("short_row"), F.col("header_cells").isNull().alias("no_header"),
        F.array_sort(F.array_compact(F.array(*failed))).alias("failed"),
    )
    return records.select(fenced(*records.columns))


def normalize_records(lines: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Type every non-empty CSV data line into a record.

    Numbers must be strict (see :mod:`riskframe.functions.values`); text cells
    are kept exactly. A column the file's header lacks takes its default; a
    cell missing because the row is short is null. ``complete`` is true when
    no field is null.
    """
    rows = typed_lines(lines, spec)
    complete = F.lit(True)
    for f in spec.fields:
        complete = complete & F.col(f.name).isNotNull()
    return rows.select(*LINE_KEYS, *spec.names, complete.alias("complete"))


def checked_lines(lines: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Typed lines with ``reasons`` and ``outcome`` (``valid`` or ``rejected``).

    A line is rejected when its file has no header, when it is shorter than
    its header, or when a number field present in the header failed to parse.
    ``reasons`` lists the failed fields, sorted, plus ``short_row`` or
    ``no_header``; it is empty for valid lines.
    """
    rows = typed_lines(lines, spec)
    layout = F.array(*[F.when(F.col(c), F.lit(c)) for c in LAYOUT_REASONS])
    reasons = F.array_sort(F.concat("failed", F.filter(layout, lambda r: r.isNotNull())))
    rows = rows.withColumn("reasons", reasons)
    outcome = F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    return rows.select(*LINE_KEYS, *spec.names, "reasons", outcome.alias("outcome"))


def valid_part(checked: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    return checked.filter(F.col("outcome") == "valid").select(*LINE_KEYS, *spec.names)


def rejected_part(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("outcome") == "rejected").select(*LINE_KEYS, "reasons")


def split_valid_rejected(lines: DataFrame, spec: RecordSpec = HEART) -> tuple[DataFrame, DataFrame]:
    """Split typed lines into valid records and rejected lines with their reasons.

    Valid and rejected rows together are exactly the non-empty data lines.
    """
    checked = checked_lines(lines, spec)
    return valid_part(checked, spec), rejected_part(checked)


def reject_reasons(spec: RecordSpec = HEART) -> list[str]:
    """Every reason a line can be rejected for."""
    return sorted([f.name for f in spec.number_fields] + LAYOUT_REASONS)


def csv_scan_inferred(lines: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Read the files by their headers and give each column one inferred type.

    A column is INT when every non-empty trimmed cell is a 32-bit integer,
    DOUBLE when every one is a decimal number, and text otherwise, as a CSV
    reader with schema inference would do. The inference is one aggregate
    pass returning a single row of flags.
    """
    raw = csv_scan_raw(lines, spec)
    checks = []
    for f in spec.fields:
        c = F.col(f.csv_name)
        present = c.isNotNull() & (F.length(F.trim(c)) > 0)
        checks.append(F.bool_and(~present | strict_int(c).isNotNull()).alias(f"{f.csv_name}__int"))
        checks.append(F.bool_and(~present | strict_double(c).isNotNull()).alias(f"{f.csv_name}__dbl"))
    flags = raw.agg(*checks).first()
    cols = []
    for f in spec.fields:
        c = F.col(f.csv_name)
        if flags[f"{f.csv_name}__int"]:
            cols.append(strict_int(c).alias(f.csv_name))
        elif flags[f"{f.csv_name}__dbl"]:
            cols.append(strict_double(c).alias(f.csv_name))
        else:
            cols.append(c)
    return raw.select(*LINE_KEYS, *cols)
