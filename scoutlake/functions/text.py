"""Text predicates and clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typographic characters and their plain replacements.  Eleven map to one
# character; the ellipsis expands to three periods.
#   U+202F narrow no-break space, U+00A0 no-break space  -> ' '
#   U+2010 hyphen, U+2011 non-breaking hyphen, U+2013 en dash, U+2014 em dash -> '-'
#   U+2018, U+2019 single quotes -> "'"
#   U+201C, U+201D double quotes -> '"'
#   U+00B7 middle dot -> '.'
#   U+2026 ellipsis -> '...'
TYPOGRAPHIC_FROM = "\u202f\u00a0\u2010\u2011\u2013\u2014\u2018\u2019\u201c\u201d\u00b7"
TYPOGRAPHIC_TO = "  ----''\"\"."
ELLIPSIS = "\u2026"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize(c) -> Column:
    """Map the twelve typographic characters to plain ones; nulls stay null."""
    return F.replace(F.translate(col_(c), TYPOGRAPHIC_FROM, TYPOGRAPHIC_TO), F.lit(ELLIPSIS), F.lit("..."))


def is_blank(c) -> Column:
    """Null, empty, or only white space (Unicode-aware)."""
    c = col_(c)
    return c.isNull() | c.rlike(r"^(?U)\s*$")


def strip_ws(c) -> Column:
    """Remove outer white space of any kind (tabs and newlines included)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def is_empty_text(c) -> Column:
    """Null or the empty string: the 'no error' test of the logs."""
    c = col_(c)
    return c.isNull() | (c == "")


def digits_key(c) -> Column:
    """A key given as text, trimmed, as a 64-bit integer when all ASCII digits."""
    t = strip_ws(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def empty_to_null(c) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def null_to_empty(c) -> Column:
    return F.coalesce(col_(c), F.lit(""))
