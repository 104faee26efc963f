"""Text values that common CSV tools read as "no value".

Some consumers of the yearly lists load them with tools that turn these
markers into missing values. Counting with the same list lets our figures be
compared with theirs. Matching is exact: case and spaces matter.
"""

from __future__ import annotations

# The missing-value markers of the pandas CSV reader's default list, in its order.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
