"""Coverage cycles: runs of draws by whose end every pool number has appeared.

Walking draws in contest order, a cycle closes at the first draw after which
all numbers are seen, and the next one starts empty.  Each boundary depends on
the previous one, so no fixed window frame finds them; instead the history
is cut into contest blocks that are processed in parallel:

1. Per block (``applyInPandas``), summarise the block as a transfer function
   of the incoming seen-set.  With incoming set S the first closure is at the
   latest first-occurrence among the numbers missing from S, so at most
   ``pool`` candidate positions exist; for each, the number of further
   closures in the block, the last closure and the outgoing set are
   precomputed with vectorised next-occurrence scans.
2. Per game, fold the block summaries in order (a few numbers per block) to
   get each block's incoming cycle number, seen-set and position offset.
3. Per block again, label every draw starting from its incoming state.

No task holds more than one block of draws; only the per-block summaries
(O(pool) values each) meet in one task per game.

A store that grows keeps the summaries (``block_summaries``) and what each block
holds of each cycle (``cycle_parts``).  Both name the draws they come from, so a
refresh works through new and changed blocks only, and through later ones whose
first cycle now begins with other numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.functions.masks import bit_of, full_mask, mask_numbers
from drawlab.spec import GAMES, per_game

BLOCK_SIZE = 4096

_SUMMARY_SCHEMA = (
    "game string, block bigint, n_rows bigint, block_union bigint, first_seen array<int>, "
    "cand_pos array<int>, cand_count array<bigint>, cand_last array<int>, cand_tail array<bigint>"
)
_START_SCHEMA = "game string, block bigint, in_cycle bigint, in_mask bigint, in_offset bigint"
_LABEL_SCHEMA = (
    "game string, contest bigint, cycle bigint, position_in_cycle bigint, missing_after int, mask bigint"
)


def _block(block_size: int) -> Column:
    return F.floor(F.col("contest") / F.lit(block_size)).cast("bigint").alias("block")


def draw_masks(draws: DataFrame, block_size: int = BLOCK_SIZE, specs=GAMES) -> DataFrame:
    """game, contest, block and the draw's in-pool number mask."""
    pool = per_game(F.col("game"), "pool", specs)
    mask = F.aggregate("balls", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(bit_of(x, pool)))
    return draws.select("game", "contest", _block(block_size), mask.alias("mask"))


def _summarize(pools: dict[str, int]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("contest")
        game = pdf["game"].iloc[0]
        pool = pools[game]
        masks = pdf["mask"].to_numpy(dtype=np.int64)
        n_rows = len(masks)
        inf = n_rows
        bits = ((masks[:, None] >> np.arange(pool, dtype=np.int64)) & 1).astype(bool)
        where = np.where(bits, np.arange(n_rows)[:, None], inf)
        next_seen = np.minimum.accumulate(where[::-1], axis=0)[::-1]  # first row >= s holding x
        close_at = next_seen.max(axis=1)  # first closure when starting empty at row s
        suffix = np.bitwise_or.accumulate(masks[::-1])[::-1]
        count = np.zeros(n_rows + 1, dtype=np.int64)
        last = np.full(n_rows + 1, -1, dtype=np.int64)
        tail = np.zeros(n_rows + 1, dtype=np.int64)
        for s in range(n_rows - 1, -1, -1):
            c = close_at[s]
            if c >= inf:
                tail[s] = suffix[s]
            else:
                count[s] = 1 + count[c + 1]
                last[s] = last[c + 1] if last[c + 1] >= 0 else c
                tail[s] = tail[c + 1]
        first_seen = np.where(next_seen[0] >= inf, -1, next_seen[0])
        cands = sorted({int(c) for c in first_seen if c >= 0})
        return pd.DataFrame(
            {
                "game": [game],
                "block": [int(pdf["block"].iloc[0])],
                "n_rows": [n_rows],
                "block_union": [int(suffix[0])],
                "first_seen": [first_seen.astype(np.int32).tolist()],
                "cand_pos": [cands],
                "cand_count": [[int(count[c + 1]) for c in cands]],
                "cand_last": [[int(last[c + 1]) if last[c + 1] >= 0 else c for c in cands]],
                "cand_tail": [[int(tail[c + 1]) for c in cands]],
            }
        )

    return run


def _fold(pools: dict[str, int]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        pool = pools[pdf["game"].iloc[0]]
        cycle, seen, offset = 1, 0, 0
        out = []
        for r in pdf.itertuples(index=False):
            out.append((r.game, r.block, cycle, seen, offset))
            missing = [x for x in range(pool) if not (seen >> x) & 1]
            firsts = [r.first_seen[x] for x in missing]
            if not missing or min(firsts) < 0:
                seen |= int(r.block_union)
                offset += int(r.n_rows)
                continue
            i = list(r.cand_pos).index(max(firsts))
            cycle += 1 + int(r.cand_count[i])
            seen = int(r.cand_tail[i])
            offset = int(r.n_rows) - 1 - int(r.cand_last[i])
        return pd.DataFrame(out, columns=["game", "block", "in_cycle", "in_mask", "in_offset"])

    return run


def _label(pools: dict[str, int]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("contest")
        pool = pools[pdf["game"].iloc[0]]
        full = (1 << pool) - 1
        cycle = int(pdf["in_cycle"].iloc[0])
        seen = int(pdf["in_mask"].iloc[0])
        offset = int(pdf["in_offset"].iloc[0])
        cycles, positions, missing = [], [], []
        for m in pdf["mask"].to_numpy(dtype=np.int64):
            seen |= int(m)
            offset += 1
            cycles.append(cycle)
            positions.append(offset)
            missing.append(pool - seen.bit_count())
            if seen == full:
                cycle, seen, offset = cycle + 1, 0, 0
        return pd.DataFrame(
            {
                "game": pdf["game"].to_numpy(),
                "contest": pdf["contest"].to_numpy(),
                "cycle": cycles,
                "position_in_cycle": positions,
                "missing_after": np.asarray(missing, dtype=np.int32),
                "mask": pdf["mask"].to_numpy(),
            }
        )

    return run


def cycle_labels(draws: DataFrame, block_size: int = BLOCK_SIZE, specs=GAMES) -> DataFrame:
    """Every draw with its cycle, 1-based position in the cycle, the number
    of pool numbers still missing after it, and its mask."""
    pools = {s.key: s.pool for s in specs}
    masks = draw_masks(draws, block_size, specs)
    summaries = masks.groupBy("game", "block").applyInPandas(_summarize(pools), _SUMMARY_SCHEMA)
    starts = summaries.groupBy("game").applyInPandas(_fold(pools), _START_SCHEMA)
    return masks.join(starts, ["game", "block"]).groupBy("game", "block").applyInPandas(_label(pools), _LABEL_SCHEMA)


def cycle_draw_labels(draws: DataFrame, block_size: int = BLOCK_SIZE, specs=GAMES) -> DataFrame:
    return cycle_labels(draws, block_size, specs).drop("mask")


def coverage_cycles(draws: DataFrame, block_size: int = BLOCK_SIZE, specs=GAMES) -> DataFrame:
    """One row per cycle: start and end contest, draws, whether it closed,
    and the pool numbers it still misses (empty when closed)."""
    per_cycle = cycle_labels(draws, block_size, specs).groupBy("game", "cycle").agg(*_spans())
    return _with_missing(per_cycle, specs)


def _spans() -> list[Column]:
    """What a group of labelled draws of one cycle adds up to."""
    return [
        F.min("contest").alias("start_contest"),
        F.max("contest").alias("end_contest"),
        F.count(F.lit(1)).alias("n_draws"),
        (F.min("missing_after") == 0).alias("closed"),
        F.bit_or("mask").alias("seen"),
    ]


def _with_missing(per_cycle: DataFrame, specs) -> DataFrame:
    pool = per_game(F.col("game"), "pool", specs)
    return per_cycle.select(
        "game",
        "cycle",
        "start_contest",
        "end_contest",
        "n_draws",
        "closed",
        mask_numbers(full_mask(pool).bitwiseAND(F.bitwise_not(F.col("seen"))), pool).alias("missing"),
    )


def block_summaries(masks: DataFrame, stored: DataFrame | None = None, specs=GAMES) -> DataFrame:
    """The summary of every contest block, with ``content``, a digest of its draws.
    Blocks with the same draws as in ``stored`` keep their summary."""
    draw = F.concat_ws(":", "contest", "mask")  # at most a block's contests meet in one digest
    contents = masks.groupBy("game", "block").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(draw)), ","), 256).alias("content")
    )
    changed = contents
    if stored is not None:
        kept = stored.join(contents, ["game", "block", "content"], "left_semi")
        changed = contents.join(kept, ["game", "block"], "left_anti")
        masks = masks.join(changed, ["game", "block"], "left_semi")
    made = masks.groupBy("game", "block").applyInPandas(_summarize({s.key: s.pool for s in specs}), _SUMMARY_SCHEMA)
    made = made.join(changed, ["game", "block"])
    return made if stored is None else kept.unionByName(made)


def block_starts(summaries: DataFrame, specs=GAMES) -> DataFrame:
    """The cycle that is open when a block begins, and the numbers it has seen."""
    return summaries.groupBy("game").applyInPandas(_fold({s.key: s.pool for s in specs}), _START_SCHEMA)


def cycle_parts(
    masks: DataFrame, summaries: DataFrame, stored: DataFrame | None = None, block_size: int = BLOCK_SIZE, specs=GAMES
) -> DataFrame:
    """What each block holds of each cycle; ``turn`` counts cycles from the one that is
    open when the block begins.  Blocks with the same draws and the same open cycle as
    in ``stored`` keep their parts."""
    same = ["game", "block", "content", "in_mask"]
    changed = block_starts(summaries, specs).join(summaries.select("game", "block", "content"), ["game", "block"])
    if stored is not None:
        kept = stored.join(changed, same, "left_semi")
        changed = changed.join(kept, same, "left_anti")
    labels = masks.join(changed.withColumn("in_cycle", F.lit(0).cast("bigint")), ["game", "block"]).groupBy(
        "game", "block"
    ).applyInPandas(_label({s.key: s.pool for s in specs}), _LABEL_SCHEMA)
    made = labels.groupBy("game", _block(block_size), F.col("cycle").alias("turn")).agg(*_spans())
    made = made.join(changed.select(*same), ["game", "block"])
    return made if stored is None else kept.unionByName(made)


def join_parts(parts: DataFrame, summaries: DataFrame, specs=GAMES) -> DataFrame:
    """The cycles that the parts of all blocks make up, as in ``coverage_cycles``."""
    numbered = parts.join(block_starts(summaries, specs).select("game", "block", "in_cycle"), ["game", "block"])
    per_cycle = numbered.groupBy("game", (F.col("in_cycle") + F.col("turn")).alias("cycle")).agg(
        F.min("start_contest").alias("start_contest"),
        F.max("end_contest").alias("end_contest"),
        F.sum("n_draws").alias("n_draws"),
        F.bool_or("closed").alias("closed"),
        F.bit_or("seen").alias("seen"),
    )
    return _with_missing(per_cycle, specs)
