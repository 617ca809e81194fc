"""Mixing overlapping sources to target weights as a min-cost flow.

Documents are summed up by membership pattern, the set of sources that they
may count for.  Words flow from patterns to source quotas; using a pattern's
words a second or third time costs more each time, so the cheapest flow repeats
nothing while unread words can serve.  The flow decides how often each pattern
is used and for which source.  Documents are then selected by a seeded hash: a
cell of the mix comes down to a number of full uses, a hash up to which
documents are used once more, and a few documents that fill the last gap.
Deciding about a document is thus a comparison, without a shuffle of texts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096  # hash ranges in which a cell's sizes are summed before single documents are looked at
FILLS = 3  # documents that may fill a cell's last gap
MOST_PATTERNS = 100_000  # combinations of sources; each takes about 1 kB where the job is started


def word_count(text: Column) -> Column:
    """Words of a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], most_uses: int) -> list[float]:
    """Split the total of all sizes by weight, none above ``most_uses`` times
    its size; what is above goes to the others by weight."""
    target, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if rest * weights[i] > most_uses * sizes[i] * total}
        for i in full or free:
            target[i] = float(most_uses * sizes[i]) if full else rest * weights[i] / total
        if not full:
            break
        rest -= sum(target[i] for i in full)
        free -= full
    return target


def route(sizes: Sequence[int], members: Sequence[Sequence[int]], demand: Sequence[int], most_uses: int) -> list[dict[int, int]]:
    """Words of each pattern that go to each source at the least cost.

    A use costs more than all uses before it and nothing else has a cost, so
    the flow is cheapest when the capacity of one use after the other is opened
    and filled to the most it can carry, moving earlier words between sources
    where that makes room.
    """
    flow: list[dict[int, int]] = [{} for _ in sizes]
    need = list(demand)
    of_source: dict[int, list[int]] = {}
    for p, own in enumerate(members):
        for s in own:
            of_source.setdefault(s, []).append(p)
    for _ in range(most_uses):
        for start, left in enumerate(sizes):
            while left > 0:
                came: dict[tuple[str, int], tuple[str, int] | None] = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, x = node = queue.popleft()
                    if kind == "s" and need[x] > 0:
                        end = node
                        break
                    after = [("s", s) for s in members[x]] if kind == "p" else [("p", p) for p in of_source[x] if flow[p].get(x, 0) > 0]
                    for other in after:
                        if other not in came:
                            came[other] = node
                            queue.append(other)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                steps = list(zip(path[::-1], path[-2::-1]))
                amount = min([left, need[end[1]], *(flow[b[1]][a[1]] for a, b in steps if a[0] == "s")])
                for a, b in steps:
                    p, s, sign = (a[1], b[1], 1) if a[0] == "p" else (b[1], a[1], -1)
                    flow[p][s] = flow[p].get(s, 0) + sign * amount
                need[end[1]] -= amount
                left -= amount
    return flow


def mix_sources(docs: DataFrame, members: Column, weigh: Callable[[list[str | None]], list[float]], most_uses: int = 3,
                id_column: str = "doc_id", text_column: str = "text", mix_column: str = "mix") -> DataFrame:
    """Decide how often each document is used in a mix of all sources.

    ``members`` is an array with the sources that a document may count for (a
    null element is a source of its own; a null or empty array is the null
    source).  ``weigh`` gets all sources, sorted by code point with null last,
    and returns their weights.  There may be MOST_PATTERNS different arrays at
    most; more raise an error.

    Returns ``docs`` with the struct ``mix_column``, which replaces a column of
    that name: ``size`` (words), ``source`` (that the document is used for),
    ``source_size``, ``target`` (of that source), ``uses`` and ``taken`` (words,
    repeats counted).  A source's taken words miss its target by less than a
    short document wherever its documents have enough different sizes.
    Documents are used whole.  Equal rows are used alike, and reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    pattern = F.coalesce(F.array_sort(F.array_distinct(members.cast("array<string>"))), F.array(F.lit(None).cast("string")))
    pattern = F.when(F.size(pattern) == 0, F.array(F.lit(None).cast("string"))).otherwise(pattern)
    size = word_count(F.col(text_column))
    seed = F.xxhash64(F.col(id_column).cast("string"), size)
    sized = scratch.table("sized", docs.select(pattern.alias("pattern"), size.alias("size"), seed.alias("seed")))

    patterns = sized.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").limit(MOST_PATTERNS + 1).collect()
    if len(patterns) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources")
    sources = sorted({s for row in patterns for s in row.pattern}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(sources)}
    own = [[place[s] for s in row.pattern] for row in patterns]
    source_size = [sum(row["size"] for row, mine in zip(patterns, own) if i in mine) for i in range(len(sources))]
    target = share_targets(source_size, weigh(sources), most_uses)
    flow = route([row["size"] for row in patterns], own, [round(x) for x in target], most_uses)

    # A pattern's documents go to its sources by hash, in proportion to the flow.
    cells = []
    for row, mine, given in zip(patterns, own, flow):
        given = {s: given.get(s, 0) for s in mine}
        total, begin = sum(given.values()), 0.0
        for k, (s, words) in enumerate(given.items()):
            share = words / total if total else 1 / len(given)
            end = 1.0 if k == len(given) - 1 else begin + share
            cells.append((len(cells), row.pattern, begin, end, words, sources[s], source_size[s], target[s]))
            begin = end
    spark = docs.sparkSession
    cells = spark.createDataFrame(
        cells, "cell int, cell_pattern array<string>, from_part double, to_part double, quota long, source string, source_size long, target double"
    )

    def in_cell(pattern: Column, seed: Column) -> Column:
        part = F.pmod(F.shiftrightunsigned(seed, 4), F.lit(1 << 20)) / (1 << 20)
        return (pattern == F.col("cell_pattern")) & (part >= F.col("from_part")) & (part < F.col("to_part"))

    dealt = sized.join(F.broadcast(cells.select("cell", "cell_pattern", "from_part", "to_part", "quota")), in_cell(F.col("pattern"), F.col("seed")))
    slot = F.shiftright("seed", 52)
    slots = dealt.groupBy("cell", "quota", slot.alias("slot")).agg(F.sum("size").alias("size"))
    in_order = "over (partition by cell order by slot rows unbounded preceding)"
    slots = slots.selectExpr("cell", "slot", "size", "sum(size) over (partition by cell) as whole", f"sum(size) {in_order} as upto", "quota")
    slots = slots.selectExpr(
        "cell", "slot", "size", "upto", "whole",
        f"case when whole = 0 then 0 else least({most_uses}, quota div whole) end as uses", "quota",
    ).selectExpr("*", f"case when whole = 0 or uses = {most_uses} then 0 else quota - uses * whole end as rest")
    # The slot in which a cell's extra uses end, and what is left for it.
    edge = slots.where("rest > 0 and upto >= rest and upto - size < rest").selectExpr("cell", "slot", "rest - (upto - size) as rest")
    last = dealt.select("cell", "seed", "size", slot.alias("slot")).join(F.broadcast(edge), ["cell", "slot"]).selectExpr(
        "cell", "seed", "size", "rest", "sum(size) over (partition by cell, slot order by seed, size rows unbounded preceding) as upto"
    ).groupBy("cell").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("seed"))).alias("seed"),
        F.min("rest").alias("rest"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))), F.lit(0)).alias("got"),
    )
    plan = slots.groupBy("cell").agg(F.max("uses").alias("uses")).join(edge.select("cell", "slot"), "cell", "left").join(last, "cell", "left")
    chosen = {row.cell: row for row in plan.collect()}
    lowest = -(1 << 63)
    decided = {c: [int(r.uses), lowest if r.slot is None else r.seed if r.seed is not None else (r.slot << 52) - 1 if r.slot > -2048 else lowest,
                   int((r.rest or 0) - (r.got or 0)), []] for c, r in chosen.items()}
    for _ in range(FILLS):
        gaps = [(c, upto, gap, fills) for c, (_, upto, gap, fills) in decided.items() if gap > 0]
        if not gaps:
            break
        gaps = F.broadcast(spark.createDataFrame(gaps, "cell int, upto long, gap long, fills array<long>"))
        best = dealt.join(gaps, "cell").where("seed > upto and size > 0 and size < 2 * gap and not array_contains(fills, seed)")
        best = best.select("cell", F.struct(F.abs(F.col("size") - F.col("gap")).alias("miss"), "size", "seed").alias("best"))
        for row in best.groupBy("cell").agg(F.min("best").alias("best")).select("cell", "best.*").collect():
            decided[row.cell][2] -= row["size"]
            decided[row.cell][3].append(row.seed)

    final = cells.join(spark.createDataFrame([(c, *x) for c, x in decided.items()], "cell int, full_uses int, upto long, gap long, fills array<long>"), "cell")
    final = final.select(F.struct(*final.columns).alias("_cell_of_mix"))
    cell = F.col("_cell_of_mix")
    rule = (pattern == cell["cell_pattern"]) & (F.pmod(F.shiftrightunsigned(seed, 4), F.lit(1 << 20)) / (1 << 20) >= cell["from_part"]) & (
        F.pmod(F.shiftrightunsigned(seed, 4), F.lit(1 << 20)) / (1 << 20) < cell["to_part"]
    )
    kept = [c for c in docs.columns if c != mix_column]
    more = ((seed <= cell["upto"]) & (cell["upto"] > lowest)) | F.array_contains(cell["fills"], seed)
    uses = (cell["full_uses"] + more.cast("int")).cast("int")
    return docs.select(*kept).join(F.broadcast(final), rule).select(
        *kept,
        F.struct(size.alias("size"), cell["source"].alias("source"), cell["source_size"].alias("source_size"), cell["target"].alias("target"),
                 uses.alias("uses"), (uses * size).alias("taken")).alias(mix_column),
    )
