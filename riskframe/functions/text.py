"""Text helpers: white-space tokenising and the Spanish stop-word preset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE_RUN = r"[ \t\n\r\f\x0B]+"

# The saved sentiment model's stop words are Spark's bundled Spanish list with
# these words added ...
SPANISH_ADDED = ["ser", "si", "sido", "siendo", "vosotras", "vosotros"]
# ... and these words left out.
SPANISH_REMOVED = ["sentid", "sentida", "sentidas", "sentido", "sentidos", "siente", "sintiendo",
                   "vosostras", "vosostros"]


def spanish_stop_words() -> list[str]:
    """The 310-word Spanish stop-word list of the saved sentiment model, in sorted order."""
    from pyspark.ml.feature import StopWordsRemover

    words = set(StopWordsRemover.loadDefaultStopWords("spanish"))
    words = (words | set(SPANISH_ADDED)) - set(SPANISH_REMOVED)
    return sorted(words)


def tokens(text) -> Column:
    """Lower-case the text and split it on white-space runs, dropping empty tokens.

    Null text gives an empty array.
    """
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), WHITE_SPACE_RUN)
    return F.filter(parts, lambda t: t != "")
