"""Column expressions: the CSV dialect, missing-value markers and text lines."""

from ashgrove.functions.csv_dialect import (
    BOM,
    clean_line,
    csv_fields,
    ends_inside_quotes,
    ends_inside_quotes_when_continued,
    field_tokens,
    unquote,
)
from ashgrove.functions.markers import NULL_MARKERS
from ashgrove.functions.text import NULL_TEXT, format_line

__all__ = [
    "BOM",
    "NULL_MARKERS",
    "NULL_TEXT",
    "clean_line",
    "csv_fields",
    "ends_inside_quotes",
    "ends_inside_quotes_when_continued",
    "field_tokens",
    "format_line",
    "unquote",
]
