"""Column expressions for tokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.functions.columns import ColumnOrName, column

# Any character other than an ASCII letter, digit or underscore separates tokens.
SEPARATOR = r"\W+"


def lower_case(text: ColumnOrName) -> Column:
    """Convert ``text`` to lowercase using Unicode rules."""
    return F.lower(text)


def drop_empty_strings(parts: ColumnOrName) -> Column:
    """Remove empty strings from an array."""
    return F.array_remove(parts, "")


def split_text(text: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Split ``text`` on the ``separator`` regex, which must consume consecutive delimiters in one match."""
    return F.split(text, separator)


def drop_trailing_empty_strings(parts: ColumnOrName) -> Column:
    """Remove trailing empty strings from the result of ``split_text``, unless the input text was empty.

    For example, ``"> a b,"`` yields ``["", "a", "b"]``, ``"=="`` yields ``[]`` and ``""`` yields ``[""]``.
    """
    parts = column(parts)
    return (
        F.when((F.element_at(parts, -1) != "") | (F.array_size(parts) == 1), parts)
        .when(parts == F.array(F.lit(""), F.lit("")), F.array())
        .otherwise(F.slice(parts, 1, F.array_size(parts) - 1))
    )


def tokens(text: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Split ``text`` into an array of lowercase tokens, preserving order. Return null for null input."""
    return drop_empty_strings(split_text(lower_case(text), separator))


def token_count(text: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Count the tokens in ``text``. Return 0 for null input."""
    return F.coalesce(F.array_size(tokens(text, separator)), F.lit(0))


def strip_trailing_cr(line: ColumnOrName) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    line = column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_token(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains a token under the default separator, stopping at the first match."""
    return lower_case(text).rlike("[a-z0-9_]")
