"""Text cleaning expressions for free-text result fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  trim() alone drops only U+0020.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(c: Column) -> Column:
    """Remove Unicode white space from both ends (a linear, codegen'd btrim)."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trim Unicode white space; an empty result becomes null."""
    return F.nullif(trim_unicode(c), F.lit(""))


def normalize_text(c: Column) -> Column:
    """Single-line, trimmed text.

    LF, CR and tab become a space; the other characters U+0000..U+001F are
    deleted; runs of U+0020 collapse to one; Unicode white space is trimmed
    from both ends.  U+007F, U+FEFF and letter case are kept; null stays null.
    """
    one_line = F.translate(c, "\n\r\t", "   ")
    no_controls = F.regexp_replace(one_line, r"[\x00-\x1F]", "")
    collapsed = F.regexp_replace(no_controls, " {2,}", " ")
    return trim_unicode(collapsed)


def strip_control_chars(c: Column) -> Column:
    """Drop one leading byte-order mark, then C0 controls other than tab,
    LF and CR, and DEL.  Nothing else changes; null stays null."""
    no_bom = F.regexp_replace(c, "^﻿", "")
    return F.regexp_replace(no_bom, r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]", "")


def ensure_text(c: Column) -> Column:
    """Text with null replaced by the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))
