"""How many numbers each stored ticket shares with each past draw.

Plan shape: number sets are 8-byte masks.  Draws are gathered into blocks of
about ``DRAWS_PER_BLOCK`` masks and tickets into chunks of at most
``TICKETS_PER_CHUNK``, both on executors.  Every chunk meets every block of
its game in an equi-join.  Up to ``DRAWS_BROADCAST`` draws are broadcast, so the
tickets stay where they are.  A longer history is joined by shuffle in ``COPIES``
copies, each for a share of the chunks, so no task gets all tickets of a game.
Each joined row is one fixed-size tile, read from Arrow without a Python value for
any number: numpy counts the hits of 64 draws at a time, and only histograms leave
the task.  No ticket-draw pair ever becomes a row,
and no step holds more than a few tiles however long the history is.

Values outside the pool have no mask bit.  Where they count, tickets and draws
also carry their few such values, and a tile adds the hits on those that both hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.functions.masks import bit_of
from drawlab.operators.tickets import valid_tickets
from drawlab.sources.tables import spread
from drawlab.spec import GAMES, per_game

TICKETS_PER_CHUNK = 4096
DRAWS_PER_BLOCK = 8192
DRAWS_BROADCAST = 1_000_000
COPIES = 256

# Words of 64 draws that numpy works on at a time, few enough for a core's cache.
WORDS_AT_ONCE = 16_384


def _others(numbers: Column, pool: Column, wanted: bool) -> Column:
    """The distinct values outside the pool; empty if there are none or none are wanted.
    Never null: in a batch for Python, each null list costs time for all rows before it."""
    empty = F.array().cast("array<int>")
    if not wanted:
        return empty
    strange = (F.array_min(numbers) < 1) | (F.array_max(numbers) > pool)
    return F.when(strange, F.array_distinct(F.filter(numbers, lambda x: ~x.between(F.lit(1), pool)))).otherwise(empty)


def _mask(numbers: Column, specs) -> Column:
    """The mask of the distinct numbers of the game's pool."""
    mask = F.lit(None).cast("long")
    for spec in specs:
        own = F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(bit_of(x, spec.pool)))
        mask = F.when(F.col("game") == spec.key, own).otherwise(mask)
    return mask


def ticket_masks(bets: DataFrame, specs=GAMES, any_number: bool = False) -> DataFrame:
    """Valid tickets with the mask of their distinct in-pool numbers, and with
    ``any_number`` also their values outside the pool."""
    pool = per_game(F.col("game"), "pool", specs)
    return valid_tickets(spread(bets), specs=specs).select(
        "bet_id", "game", _mask(F.col("numeros"), specs).alias("tmask"), _others(F.col("numeros"), pool, any_number).alias("others")
    )


def ticket_chunks(tickets: DataFrame, size: int) -> DataFrame:
    """Tickets of one game side by side, at most ``size`` in a row; values outside
    the pool follow as ``ticket_others``, with their tickets' places in ``ticket_rows``."""
    columns = ["game", "bets", "tickets", "ticket_rows", "ticket_others"]

    def chunks(batches):
        for batch in batches:
            for game in batch["game"].unique():
                whole = batch.filter(pc.equal(batch["game"], game))
                for i in range(0, len(whole), size):
                    part = whole.slice(i, size)
                    places = pc.list_parent_indices(part["others"]).cast(pa.int32())
                    lists = [part["bet_id"], part["tmask"], places, pc.list_flatten(part["others"])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([game.as_py()]), *[pa.ListArray.from_arrays([0, len(x)], x) for x in lists]], columns
                    )

    return tickets.mapInArrow(
        chunks, "game string, bets array<bigint>, tickets array<bigint>, ticket_rows array<int>, ticket_others array<int>"
    )


class Tile(NamedTuple):
    """A chunk of tickets and a block of draws; ``draws`` is null if there is none."""

    game: str
    bets: pa.Array
    tickets: np.ndarray
    ticket_rows: np.ndarray
    ticket_others: np.ndarray
    draws: np.ndarray | None
    draw_rows: np.ndarray | None
    draw_others: np.ndarray | None


def read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for batch in batches:
        for i in range(len(batch)):
            lists = [batch[name][i].values for name in Tile._fields[1:]]
            numbers = [None if x is None else x.to_numpy(zero_copy_only=False) for x in lists[1:]]
            yield Tile(batch["game"][i].as_py(), lists[0], *numbers)


def draw_blocks(draws: DataFrame, size: int, specs=GAMES, any_number: bool = False) -> tuple[DataFrame, int]:
    """The number masks of each game's draws, about ``size`` in a row, numbered by
    ``block``, with the values outside the pool as in a ticket chunk; and how many
    block numbers there are."""
    pool = per_game(F.col("game"), "pool", specs)
    mask = F.aggregate("balls", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(bit_of(x, pool)))
    n_blocks = max(1, -(-draws.count() // size))
    block = F.pmod(F.xxhash64("contest", "balls"), F.lit(n_blocks)).alias("block")
    held = F.coalesce(_others(F.col("balls"), pool, any_number), F.array().cast("array<int>"))
    gathered = draws.groupBy("game", block).agg(F.collect_list(F.struct(mask.alias("mask"), held.alias("others"))).alias("d"))
    places = F.transform("d", lambda x, i: F.array_repeat(i, F.size(x["others"])))
    return gathered.select(
        "game",
        "block",
        F.col("d.mask").alias("draws"),
        F.flatten(places).alias("draw_rows"),
        F.flatten("d.others").alias("draw_others"),
    ), n_blocks


def _histograms(tile, n: int) -> np.ndarray:
    """For each ticket (row), the draws with 0, 1, .. n hits (column).

    Each number has a row of bits, one for each draw that may hold it.  The rows of a
    ticket's numbers are added bit by bit, ``digits`` being the binary digits of the
    sums, so that one operation counts the hits of 64 draws.
    """
    counts = np.zeros((len(tile.tickets), n + 1), np.int64)
    if tile.draws is None:
        return counts

    def bits(held: np.ndarray) -> np.ndarray:
        packed = np.packbits(held, axis=-1)
        return np.pad(packed, [(0, 0)] * (held.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)

    def add(digits: list[np.ndarray], row: np.ndarray, most: int) -> None:
        """Add a row to sums that are then at most ``most``."""
        for digit in digits[:most.bit_length()]:
            carry = digit & row
            digit ^= row
            row = carry

    # The last row belongs to no number.
    holders = bits(np.vstack([(tile.draws >> np.arange(63)[:, None] & 1).astype(bool), np.zeros(len(tile.draws), bool)]))
    shared = np.intersect1d(tile.ticket_others, tile.draw_others)
    other_holders = {x: bits(np.isin(np.arange(len(tile.draws)), tile.draw_rows[tile.draw_others == x])) for x in shared}
    step = max(1, WORDS_AT_ONCE // holders.shape[1])
    for start in range(0, len(counts), step):
        rest = tile.tickets[start:start + step]
        digits = [np.zeros((len(rest), holders.shape[1]), np.uint64) for _ in range(n.bit_length())]
        for most in range(1, n + 1):
            if not rest.any():
                break
            lowest = rest & -rest
            add(digits, holders[np.where(rest == 0, 63, np.bitwise_count(lowest - 1))], most)
            rest = rest ^ lowest
        for x in shared:
            rows = tile.ticket_rows[tile.ticket_others == x] - start
            holds = np.isin(np.arange(len(rest)), rows)
            add(digits, np.where(holds[:, None], other_holders[x], np.uint64(0)), n)
        either = [(~digit, digit) for digit in digits]
        for hits in range(1, n + 1):
            found = reduce(np.bitwise_and, [digit[hits >> i & 1] for i, digit in enumerate(either)])
            counts[start:start + step, hits] = np.bitwise_count(found).sum(axis=1, dtype=np.uint32)
    counts[:, 0] = len(tile.draws) - counts.sum(axis=1)
    return counts


def _tiles(
    bets: DataFrame, draws: DataFrame, specs, tickets_per_chunk: int, draws_per_block: int,
    any_number: bool = False, how: str = "inner",
) -> DataFrame:
    chunks = ticket_chunks(ticket_masks(bets, specs, any_number), tickets_per_chunk)
    blocks, n_blocks = draw_blocks(draws, draws_per_block, specs, any_number)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block")
    if n_blocks * draws_per_block <= DRAWS_BROADCAST:
        return chunks.select("*", every).join(F.broadcast(blocks), ["game", "block"], how)
    share = F.pmod(F.xxhash64("bets"), F.lit(COPIES)).cast("int").alias("share")
    copies = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("share"))
    return chunks.select("*", share, every).join(copies.hint("merge"), ["game", "block", "share"], how)


def score_tickets(
    bets: DataFrame, draws: DataFrame, specs=GAMES,
    tickets_per_chunk: int = TICKETS_PER_CHUNK, draws_per_block: int = DRAWS_PER_BLOCK,
) -> DataFrame:
    """Per valid ticket and hit count of at least the lowest prize tier: the
    number of past draws of its game with exactly that many hits."""
    sizes = {s.key: (s.n, s.lowest_tier) for s in specs}

    def score(batches):
        for tile in read_tiles(batches):
            n, lowest = sizes[tile.game]
            counts = _histograms(tile, n)[:, lowest:]
            ticket, tier = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "bet_id": tile.bets.take(pa.array(ticket)), "hits": (tier + lowest).astype(np.int32), "n_draws": counts[ticket, tier],
            })

    tiles = _tiles(bets, draws, specs, tickets_per_chunk, draws_per_block)
    partial = tiles.mapInArrow(score, "bet_id bigint, hits int, n_draws bigint")
    return partial.groupBy("bet_id", "hits").agg(F.sum("n_draws").alias("n_draws"))


def hit_distribution(
    bets: DataFrame, draws: DataFrame, specs=GAMES,
    tickets_per_chunk: int = TICKETS_PER_CHUNK, draws_per_block: int = DRAWS_PER_BLOCK, any_number: bool = False,
) -> DataFrame:
    """Per game and hit count 0..n: pairs of valid ticket and past draw with
    exactly that many hits; values outside the pool hit only with ``any_number``.  Each task emits one histogram per game, so the
    final sum shuffles a few rows per task."""
    sizes = {s.key: s.n for s in specs}

    def count(batches):
        totals = {}
        for tile in read_tiles(batches):
            counts = _histograms(tile, sizes[tile.game]).sum(axis=0)
            totals[tile.game] = totals.get(tile.game, 0) + counts
        for game, counts in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"game": [game] * len(counts), "hits": np.arange(len(counts), dtype=np.int32), "n_pairs": counts}
            )

    tiles = _tiles(bets, draws, specs, tickets_per_chunk, draws_per_block, any_number)
    summed = tiles.mapInArrow(count, "game string, hits int, n_pairs bigint").groupBy("game", "hits").agg(
        F.sum("n_pairs").alias("n_pairs")
    )
    grid = bets.sparkSession.createDataFrame(
        [(s.key, h) for s in specs for h in range(s.n + 1)], "game string, hits int"
    )
    return grid.join(summed, ["game", "hits"], "left").select(
        "game", "hits", F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs")
    )


def rate_ticket_combinations(
    bets: DataFrame, draws: DataFrame, specs=GAMES,
    tickets_per_chunk: int = TICKETS_PER_CHUNK, draws_per_block: int = DRAWS_PER_BLOCK,
) -> DataFrame:
    """Per valid ticket and subset size k of its game: how often the ticket's
    k-subsets have been drawn together, in all and on average.

    A draw with h of the ticket's numbers holds comb(h, k) of its k-subsets, so the
    totals follow from the ticket's hits, and no subset is ever listed or looked up.
    Any value counts, in the pool or not.  Without draws the totals are 0.
    """
    sizes = {s.key: s.n for s in specs}
    n_max, k_max = max(sizes.values()), max(k for s in specs for k in s.combination_sizes)
    ways = np.array([[comb(h, k) for k in range(1, k_max + 1)] for h in range(n_max + 1)], np.int64)
    totals = [f"total_{k}" for k in range(1, k_max + 1)]

    def rate(batches):
        for tile in read_tiles(batches):
            n = sizes[tile.game]
            others = np.bincount(tile.ticket_rows, minlength=len(tile.tickets))
            size = (np.bitwise_count(tile.tickets) + others).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {"bet_id": tile.bets, "game": [tile.game] * len(size), "size": size}
                | dict(zip(totals, np.ascontiguousarray((_histograms(tile, n) @ ways[:n + 1]).T)))
            )

    tiles = _tiles(bets, draws, specs, tickets_per_chunk, draws_per_block, any_number=True, how="left")
    partial = tiles.mapInArrow(rate, "bet_id bigint, game string, size int, " + ", ".join(f"{t} bigint" for t in totals))
    summed = partial.groupBy("bet_id", "game", "size").agg(*[F.sum(t).alias(t) for t in totals])
    subsets = [F.element_at(F.array(*[F.lit(comb(m, k)) for m in range(n_max + 1)]), F.col("size") + 1) for k in range(1, k_max + 1)]
    rows = [
        F.struct(F.lit(k).alias("k"), F.col(t).alias("total_frequency"), F.try_divide(t, count).alias("mean_frequency"))
        for k, (t, count) in enumerate(zip(totals, subsets), start=1)
    ]
    wanted = F.lit(False)
    for spec in specs:
        wanted = wanted | ((F.col("game") == spec.key) & F.col("k").isin(list(spec.combination_sizes)))
    possible = F.slice(F.array(*rows), F.lit(1), F.col("size"))
    return summed.select("bet_id", "game", F.inline(possible)).where(wanted)
