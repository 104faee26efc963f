"""Plain-text rendering of result rows.

Reports are written the way the city's analysts read them: values joined by
commas with no quoting or escaping, so a park name holding a comma stays as
it is, and a missing value is written as ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How a missing value is written in a text line.
NULL_TEXT = "None"


def format_line(*cols: Column | str) -> Column:
    """Join the columns as text with commas, unquoted, nulls written as ``None``.

    Strings are kept as stored and integers in decimal. ``concat_ws`` would
    silently skip nulls, so every value is coalesced first.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_TEXT))
             for c in cols]
    return F.concat_ws(",", *parts)
