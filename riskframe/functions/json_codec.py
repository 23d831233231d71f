"""JSON message values: encoding typed records and decoding them with strict field types.

Decoding parses each value once into a Spark VARIANT and reads every field's
JSON type from it, so a wrong-typed field can be told from a missing one
without leaving the JVM:

* integer fields take a JSON integer within 32 bits;
* floating fields take any JSON number;
* text fields take a JSON string as is, or a number or boolean as its text;
* a JSON null or a missing field is null and not an error;
* any other value nulls that field and marks the record corrupt;
* a value that is not one complete JSON object nulls every field and is corrupt;
* a null or zero-byte value, or ``{}``, nulls every field and is not corrupt.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.values import WHITE_SPACE, fenced
from riskframe.spec import RecordSpec

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def encode_record(spec: RecordSpec) -> Column:
    """The record's fields as one UTF-8 JSON object, nulls written as JSON null, as BINARY."""
    body = F.struct(*[F.col(f.name) for f in spec.fields])
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def written_number(text: Column, name: str, value: Column) -> Column:
    """A number field as its digits stand in the JSON text, such as ``1.50`` or ``1e1``."""
    written = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda digits: digits.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), value)


def decode_record(df: DataFrame, value: str, spec: RecordSpec, keep: list[str]) -> DataFrame:
    """Decode the BINARY or STRING column ``value`` of ``df`` into the spec's fields.

    Returns ``keep`` columns, the fields, ``corrupt`` (the value breaks the
    schema), ``not_json`` (it is not one complete JSON object) and
    ``bad_fields`` (sorted names of the wrong-typed fields). The work is
    staged in separate projections so each value is parsed once and each
    field looked up once, whatever the number of fields.

    An object may repeat a key; its last value counts. Spark takes that from
    a session setting, which is switched on here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value).cast("string")
    # parse_json stops after the first value, so also require that the whole
    # text is exactly one JSON value: it must fit as the one element of an
    # array and as the one value of an object.
    stage1 = df.select(
        *keep,
        F.try_parse_json(text).alias("__v"),
        (text.isNull() | (F.length(text) == 0)).alias("__empty"),
        (F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
         & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()).alias("__whole"),
        text.alias("__text"),
    )
    stage2 = stage1.select(
        *keep, "__empty", "__text",
        (F.col("__v").isNotNull() & F.ltrim("__text", F.lit(WHITE_SPACE)).startswith("{") & F.col("__whole"))
        .alias("__object"),
        *[F.try_variant_get("__v", f"$.{f.name}", "variant").alias(f"__f_{f.name}") for f in spec.fields],
    )
    stage3 = stage2.select(
        *keep, "__empty", "__object", "__text",
        *[F.col(f"__f_{f.name}") for f in spec.fields],
        *[F.schema_of_variant(f"__f_{f.name}").alias(f"__t_{f.name}") for f in spec.fields],
    )
    # Integers are read as BIGINT, the type they are stored in, and narrowed afterwards.
    read_as = {"int": "bigint", "double": "double", "text": "string"}
    stage4 = stage3.select("*", *[
        F.try_variant_get(f"__f_{f.name}", "$", read_as[f.kind]).try_cast(f.spark_type).alias(f"__p_{f.name}")
        for f in spec.fields])
    is_object = F.col("__object")
    values = []
    bad_flags = []
    for f in spec.fields:
        kind, value_read = F.col(f"__t_{f.name}"), F.col(f"__p_{f.name}")
        absent = kind.isNull() | (kind == "VOID")
        number = kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        if f.kind == "int":
            ok = kind.isin(*_INTEGRAL) & value_read.isNotNull()
        elif f.kind == "double":
            ok = number
        else:
            value_read = F.when(number, written_number(F.col("__text"), f.name, value_read)).otherwise(value_read)
            ok = (kind == "STRING") | number | (kind == "BOOLEAN")
        values.append(F.when(is_object & ~absent & ok, value_read).alias(f.name))
        bad_flags.append((is_object & ~absent & ~ok).alias(f"__b_{f.name}"))
    stage5 = stage4.select(*keep, *values, *bad_flags, (~F.col("__empty") & ~is_object).alias("not_json"))
    # The names are only put together for the few records that have a wrong-typed field.
    bad = [F.col(f"__b_{f.name}") for f in spec.fields]
    any_bad = reduce(or_, bad, F.lit(False))
    names = F.array_sort(F.array_compact(F.array(*[F.when(flag, F.lit(f.name)) for flag, f in zip(bad, spec.fields)])))
    decoded = stage5.select(
        *keep, *spec.names, "not_json",
        F.when(any_bad, names).otherwise(F.array().cast("array<string>")).alias("bad_fields"),
        (F.col("not_json") | any_bad).alias("corrupt"))
    # Later plans then refer to plain generator outputs: the optimizer neither repeats the parse for a filter
    # on a decoded column nor copies the field expressions into other operators.
    return decoded.select(fenced(*decoded.columns))
