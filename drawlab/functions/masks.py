"""Number sets as long bitmasks: number x in 1..pool is bit x-1.

Masks make set membership, intersection size (bit_count of an AND) and
subset identity cheap, codegen-friendly expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_left(value: Column, bits: Column) -> Column:
    """value << bits, with the shift amount itself a column."""
    return F.call_function("shiftleft", value, bits)


def shift_right(value: Column, bits: Column) -> Column:
    """value >> bits, with the shift amount itself a column."""
    return F.call_function("shiftright", value, bits)


def full_mask(pool: int | Column) -> Column:
    """The mask with every number of 1..pool set."""
    pool = pool if isinstance(pool, Column) else F.lit(pool)
    return shift_left(F.lit(1).cast("long"), pool) - 1


def bit_of(x: Column, pool: int | Column) -> Column:
    """The mask bit of one number, 0 for null or values outside 1..pool."""
    pool = pool if isinstance(pool, Column) else F.lit(pool)
    return F.when(x.between(F.lit(1), pool), shift_left(F.lit(1).cast("long"), x - 1)).otherwise(
        F.lit(0).cast("long")
    )


def mask_numbers(mask: Column, pool: int | Column) -> Column:
    """Ascending array of the numbers set in a mask."""
    pool = pool if isinstance(pool, Column) else F.lit(pool)
    return F.filter(
        F.sequence(F.lit(1), pool),
        lambda x: shift_right(mask, x - 1).bitwiseAND(F.lit(1).cast("long")) == 1,
    )
