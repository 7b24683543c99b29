"""Whitespace stripping, case folding and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    upper,
)

from layerflow.functions.basic import ColumnOrName

# The 29 code points that Python's str.strip() removes: Unicode White_Space and U+001C-001F.
# Spark's trim() removes only U+0020, and the regex class \s misses most of the others.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Matches a line and its terminator. The lookahead prevents an extra empty match at end of file.
_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n)?"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace exactly as ``str.strip()`` does, preserving nulls."""
    return btrim(text, lit(WHITESPACE))


def normalize_name(name: ColumnOrName) -> Column:
    """Strip whitespace and uppercase with the full Unicode mapping (sharp s becomes ``SS``)."""
    return upper(strip_whitespace(name))


def tokens(text: ColumnOrName) -> Column:
    """Split text into uppercase alphanumeric tokens. Null input yields an empty array."""
    return regexp_extract_all(upper(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def split_lines(content: ColumnOrName) -> Column:
    """Split content on LF, CRLF or CR, keeping blank lines and removing any byte order mark."""
    without_bom = regexp_replace(content, r"\A\ufeff", "")
    return regexp_extract_all(without_bom, lit(_LINE_PATTERN), 1)
