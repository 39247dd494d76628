"""String expressions and identifier quoting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote a SQL identifier, which may be a keyword or contain spaces and dots."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return F.col(quote_name(name))


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, keeping empty lines."""
    return F.split(text, r"\r?\n")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring case."""
    return is_full_match(text, "(?iu)" + re.escape(expected))
