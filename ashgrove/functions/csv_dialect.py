"""Column expressions for the delivered CSV dialect.

The city's files use a comma separator and double-quote quoting: a field that
starts with a quote runs to the next quote that is not doubled, a doubled quote
inside stands for one quote, and backslash is an ordinary character. A quote
inside a field that does not start with one is an ordinary character, and any
text after a closing quote up to the next comma belongs to the same field.

Everything here is a built-in Spark expression (regular expressions, string
and array functions), so it runs inside whole-stage code generation with no
Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-order mark that some files carry before their header.
BOM = "\ufeff"

# One CSV field with the comma before it. The tokenizer reads the record with
# one comma put in front, so every field, the first included, follows a comma
# and every match is non-empty. A quoted field consumes quoted content (any
# character but a lone quote; a doubled quote is content), an optional closing
# quote (absent when the quote is left open, so the field runs to the end) and
# any unquoted tail up to the next comma. Otherwise the field is every
# character up to the next comma, possibly none. Possessive quantifiers keep
# the match linear and its reading unique.
FIELD_TOKEN_PATTERN = r',("(?:[^"]|"")*+"?[^,]*+|[^,]*+)'

# A record that, read from its start, is still inside an open quoted field at
# its end: complete fields with their commas, then a quote whose content runs
# to the end without a closing quote.
ENDS_IN_QUOTES_PATTERN = r'^(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+$'

# Parts of a quoted token: its quoted content and the unquoted tail.
QUOTED_TOKEN_PARTS_PATTERN = r'(?s)^"((?:[^"]|"")*+)"?(.*)$'


def without_mark(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.when(F.startswith(line, F.lit(BOM)), line.substr(F.lit(2), F.length(line))).otherwise(line)


def without_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return without_return(without_mark(line))


def field_tokens(text: Column) -> Column:
    """Raw field tokens of one CSV record, quotes still in place.

    Text without a double quote is split on commas directly; only quoted
    text needs the tokenizer.
    """
    tokenized = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_TOKEN_PATTERN), 1)
    return F.when(F.contains(text, F.lit('"')), tokenized).otherwise(F.split(text, ",", -1))


def unquote(token: Column) -> Column:
    """The value a raw token stands for: quoted content with doubled quotes
    collapsed, followed by any unquoted tail. Unquoted tokens are kept as is."""
    content = F.regexp_extract(token, QUOTED_TOKEN_PARTS_PATTERN, 1)
    tail = F.regexp_extract(token, QUOTED_TOKEN_PARTS_PATTERN, 2)
    return F.when(
        F.startswith(token, F.lit('"')),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), tail),
    ).otherwise(token)


def csv_fields(text: Column) -> Column:
    """Field values of one CSV record, an empty field being the empty string.
    Text without a double quote needs no unquoting, only a split."""
    return F.when(F.contains(text, F.lit('"')), F.transform(field_tokens(text), unquote)).otherwise(
        F.split(text, ",", -1)
    )


def ends_inside_quotes(text: Column) -> Column:
    """True when a record read from the start of ``text`` is still inside an
    open quoted field at its end, so the next physical line continues it.
    Text without a double quote never opens one."""
    return F.contains(text, F.lit('"')) & text.rlike(ENDS_IN_QUOTES_PATTERN)


def ends_inside_quotes_when_continued(text: Column) -> Column:
    """Like :func:`ends_inside_quotes`, for a line that starts inside a quoted
    field opened on an earlier line. Being inside an open quoted field is the
    same state as having just read its opening quote, so the line is read
    with one quote put in front of it."""
    return ~F.contains(text, F.lit('"')) | ends_inside_quotes(F.concat(F.lit('"'), text))


def stays_in_field(text: Column) -> Column:
    """True when a line that starts inside a quoted field lies in that field as a
    whole: every quote in it is doubled."""
    return text.rlike(r'\A(?:[^"]|"")*+\z')
