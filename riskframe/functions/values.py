"""Scalar column expressions: strict number parsing, rounding, labels and time text.

Everything here builds a :class:`~pyspark.sql.Column` from built-in Spark
functions, so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits: the accepted form of an integer cell.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with at most one point and at least one digit, optional exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

WHITE_SPACE = " \t\n\x0b\f\r"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fenced(*columns: str) -> Column:
    """The named columns, unchanged, through a one-row generator.

    Later filters stay above it, so they do not compute the columns a second
    time. The columns are to be computed in a projection before: a generator
    evaluates expressions without generated code.
    """
    return F.inline(F.array(F.struct(*columns)))


def trim_space(c) -> Column:
    """Strip leading and trailing white space (space, tab, line breaks, form feed, vertical tab)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strict_int(c) -> Column:
    """Text to INT when the trimmed text is an optional sign and ASCII digits within 32 bits, else null."""
    t = trim_space(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def strict_double(c) -> Column:
    """Text to DOUBLE for plain decimal or exponent notation; nan, inf, 1d and 1,5 give null."""
    t = trim_space(c)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def round_half_up(c, digits: int) -> Column:
    """Round half up in doubles: floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10 ** digits)
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def risk_label(c, positive: str = "riesgo", negative: str = "sin_riesgo") -> Column:
    """1 gives the positive label; anything else, null included, the negative one."""
    return F.when(_col(c) == 1, F.lit(positive)).otherwise(F.lit(negative))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_timestamp_text(c) -> Column:
    """Zone-less ISO-8601 text of a timestamp in UTC; the fraction is left out when it is zero.

    Built from epoch arithmetic so it does not depend on the session time zone.
    """
    micros = F.unix_micros(_col(c))
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    of_day = micros - day * F.lit(_MICROS_PER_DAY)
    seconds = F.floor(of_day / F.lit(_MICROS_PER_SECOND))
    fraction = of_day - seconds * F.lit(_MICROS_PER_SECOND)
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("int"),
        F.floor((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )
    text = F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"), clock)
    return F.when(
        micros.isNotNull(),
        F.when(fraction == 0, text).otherwise(
            F.concat(text, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))),
    )
