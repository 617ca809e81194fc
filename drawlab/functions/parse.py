"""Typed parsing of the text fields found in result files.

Every parser returns null instead of failing, so a malformed field never
aborts a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drawlab.functions.text import blank_to_null

# Integer text: digits, optionally followed by '.' and zeros ("7", "07", "7.0").
INTEGER_TEXT = r"^[0-9]+(\.0*)?$"

# Last day a spreadsheet day serial may name (9999-12-31 counted from 1899-12-30).
_MAX_DAY_SERIAL = 2958465


def integer_text(c: Column, to: str = "bigint", trimmed: bool = False) -> Column:
    """Parse integer text after trimming Unicode white space; else null.

    Values too large for the target type are null as well.  Pass
    ``trimmed=True`` for a column that is already trimmed.
    """
    t = c if trimmed else blank_to_null(c)
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(INTEGER_TEXT), digits.try_cast(to))


def draw_date(c: Column, trimmed: bool = False) -> Column:
    """A date as dd/mm/yyyy, yyyy-mm-dd or a whole number of days after
    1899-12-30 (spreadsheet serial); anything else is null."""
    t = c if trimmed else blank_to_null(c)
    serial = integer_text(t, "int", trimmed=True)
    return F.coalesce(
        F.try_to_date(t, "dd/MM/yyyy"),
        F.try_to_date(t, "yyyy-MM-dd"),
        F.when(serial <= _MAX_DAY_SERIAL, F.date_add(F.lit("1899-12-30").cast("date"), serial)),
    )


# Money: optional "R$", then either the Brazilian form (dots group thousands,
# comma before the cents) or plain digits with an optional '.' decimal part.
_BRAZILIAN_MONEY = r"^[0-9]{1,3}(\.[0-9]{3})*,[0-9]+$|^[0-9]{1,3}(\.[0-9]{3})+$"
_PLAIN_MONEY = r"^[0-9]+(\.[0-9]+)?$"


def money(c: Column) -> Column:
    """Parse a money field to decimal(18,2); empty, '-' or malformed is null."""
    t = blank_to_null(c)
    amount = F.regexp_replace(t, r"(?U)^R\$\s*", "")
    brazilian = F.regexp_replace(F.regexp_replace(amount, r"\.", ""), ",", ".")
    return (
        F.when(amount.rlike(_PLAIN_MONEY), amount.try_cast("decimal(18,2)"))
        .when(amount.rlike(_BRAZILIAN_MONEY), brazilian.try_cast("decimal(18,2)"))
    )


def leading_integer(c: Column) -> Column:
    """parseInt-style read: skip leading white space, take an optional sign
    and the longest run of digits ('12abc' is 12, '1e3' is 1); else null."""
    lead = F.regexp_extract(c, r"(?U)^\s*([+-]?[0-9]+)", 1)
    return F.when(lead != "", lead.try_cast("int"))
