"""Game definitions.

A game draws ``n`` distinct numbers from ``1..pool``.  The wide draw store
keeps one column per ball position; staged result files carry the game's
fields by position.  Set operations encode a number set as a ``long`` bitmask
(number x is bit x-1), so a pool may hold at most 63 numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GameSpec:
    key: str
    n: int
    pool: int
    draws_table: str
    contest_column: str
    ball_columns: tuple[str, ...]
    staging_table: str
    staging_fields: tuple[str, ...]
    ball_fields: tuple[str, ...]
    prize_tiers: tuple[int, ...]
    workbook_prefix: str
    combination_sizes: tuple[int, ...]

    def __post_init__(self):
        if self.pool > 63:
            raise ValueError("pool sizes above 63 do not fit a long bitmask")
        if len(self.ball_columns) != self.n or len(self.ball_fields) != self.n:
            raise ValueError("ball column count must equal n")

    @property
    def lowest_tier(self) -> int:
        return min(self.prize_tiers)


# Field order of the 6-ball result files, as published by the game operator.
SIX_FIELDS = (
    "concurso", "dta", "b1", "b2", "b3", "b4", "b5", "b6", "g6", "local", "rt6",
    "g5", "rt5", "g4", "rt4", "ac6", "atot", "estima", "acummegavirada", "obs",
)

# Field order of the 15-ball result files.
FIFTEEN_FIELDS = (
    "concurso", "dta", "b01", "b02", "b03", "b04", "b05", "b06", "b07", "b08",
    "b09", "b10", "b11", "b12", "b13", "b14", "b15", "g15", "local", "rt15",
    "g14", "rt14", "g13", "rt13", "g12", "rt12", "g11", "rt11", "ac15", "atot",
    "estima", "acumindependencia", "obs",
)

SIX = GameSpec(
    key="six",
    n=6,
    pool=60,
    draws_table="six_draws",
    contest_column="nummega",
    ball_columns=tuple(f"bl{i}" for i in range(1, 7)),
    staging_table="six_staging",
    staging_fields=SIX_FIELDS,
    ball_fields=tuple(f"b{i}" for i in range(1, 7)),
    prize_tiers=(6, 5, 4),
    workbook_prefix="Six-Draws",
    combination_sizes=(1, 2, 3, 4),
)

FIFTEEN = GameSpec(
    key="fifteen",
    n=15,
    pool=25,
    draws_table="fifteen_draws",
    contest_column="numfacil",
    ball_columns=tuple(f"bl{i:02d}" for i in range(1, 16)),
    staging_table="fifteen_staging",
    staging_fields=FIFTEEN_FIELDS,
    ball_fields=tuple(f"b{i:02d}" for i in range(1, 16)),
    prize_tiers=(15, 14, 13, 12, 11),
    workbook_prefix="Fifteen-Draws",
    combination_sizes=tuple(range(1, 15)),
)

GAMES: tuple[GameSpec, ...] = (SIX, FIFTEEN)

# Fields that every game's result files share.
COMMON_FIELDS = ("concurso", "dta", "local", "obs")


def game_spec(key: str) -> GameSpec:
    for spec in GAMES:
        if spec.key == key:
            return spec
    raise ValueError(f"unknown game {key!r}; expected one of {[g.key for g in GAMES]}")


def per_game(column: Column, attr: str, specs=GAMES) -> Column:
    """CASE expression mapping a game-key column to a GameSpec attribute."""
    expr = None
    for spec in specs:
        value = F.lit(getattr(spec, attr))
        expr = F.when(column == spec.key, value) if expr is None else expr.when(column == spec.key, value)
    return expr
