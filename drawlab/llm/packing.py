"""Packing documents into training sequences of several permitted lengths.

Documents are dealt into packing groups by a seeded hash; each group is packed
by one task that holds nothing but lengths.  Within a group, the longest piece
left opens the next sequence.  Every permitted length that can hold it is tried:
its remaining room is filled with the best-fitting pieces left, and it is then
cut down to the shortest permitted length that holds its contents.  The length
with the least cost for each packed word wins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.llm.scratch import Scratch

GROUP = 50_000  # pieces that a task packs, about


class _Stock:
    """Counts of pieces by length; finds the longest that fits a room."""

    def __init__(self, lengths: np.ndarray, most: int):
        self.count = np.bincount(lengths, minlength=most + 1).tolist()
        self.below = [n if self.count[n] else n - 1 for n in range(most + 1)]

    def fitting(self, room: int, taken: dict[int, int]) -> int:
        """The greatest length up to ``room`` of which a piece is left besides
        those ``taken``; 0 if there is none."""
        while room > 0:
            top = room
            while top > 0 and self.below[top] != top:
                top = self.below[top]
            while room > top:
                self.below[room], room = top, self.below[room]
            if top <= 0 or self.count[top] > taken.get(top, 0):
                return max(top, 0)
            room = top - 1
        return 0

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.below[length] = length - 1


def pack(lengths: np.ndarray, capacities: Sequence[int], overhead: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of 1 to ``max(capacities)`` words.

    A sequence costs its length and ``overhead``.  Returns for every piece its
    sequence's number, the sequence's length and the piece's place in it.
    """
    capacities = sorted(capacities)
    stock = _Stock(lengths, capacities[-1])
    fit = np.searchsorted(capacities, np.arange(capacities[-1] + 1)).tolist()
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacities[-1] + 1), "right").tolist()
    number, capacity, place = (np.zeros(len(lengths), np.int64) for _ in range(3))
    left, made = len(lengths), 0
    while left:
        longest = stock.fitting(capacities[-1], {})
        best = None
        for size in capacities[fit[longest] :]:
            taken, contents, room = {longest: 1}, [longest], size - longest
            while room and (more := stock.fitting(room, taken)):
                taken[more] = taken.get(more, 0) + 1
                contents.append(more)
                room -= more
            used = size - room
            cost = (capacities[fit[used]] + overhead) / used
            if best is None or cost < best[0]:
                best = cost, contents, capacities[fit[used]]
        for spot, length in enumerate(best[1]):
            stock.take(length)
            ends[length] -= 1
            piece = order[ends[length]]
            number[piece], capacity[piece], place[piece] = made, best[2], spot
        left -= len(best[1])
        made += 1
    return number, capacity, place


def pack_documents(docs: DataFrame, length: Column, capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192), overhead: float = 32,
                   id_column: str = "doc_id") -> DataFrame:
    """Pack whole documents of ``length`` words (or tokens) into sequences.

    A document longer than the greatest capacity fills sequences of its own
    with its leading parts; its last part is packed like a short document.
    Returns one row for each part: the id, ``part`` (from 0), ``first_word`` and
    ``words`` (which words it holds), ``sequence_id``, ``capacity`` (length of
    the sequence) and ``place`` (of the part within it, from 0).  Lengths of
    null or 0 give one row without a sequence.  Repeated rows and rows without
    an id are documents of their own.  Other columns are not read.
    """
    scratch, most = Scratch(docs.sparkSession, "pack"), int(max(capacities))
    words = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    sized = scratch.table("sized", docs.select(F.col(id_column).alias("id"), words.alias("n")))
    rows = sized.withColumn("row", F.monotonically_increasing_id())
    groups = max(1, -(-sized.where("n > 0").count() // GROUP))

    full = rows.where(f"n > {most}").selectExpr("id", "n", "row", f"explode(sequence(0L, (n - 1) div {most} - 1)) as part").selectExpr(
        "id", "part", f"part * {most} as first_word", f"{most}L as words",
        f"concat('w-', row, '-', part) as sequence_id", f"{most}L as capacity", "0L as place",
    )
    rest = rows.where("n > 0").selectExpr(
        "id", f"(n - 1) div {most} as part", f"(n - 1) div {most} * {most} as first_word", f"(n - 1) % {most} + 1 as words",
        f"cast(pmod(xxhash64(row), {groups}) as int) as team",
    )
    id_type = docs.schema[id_column].dataType.simpleString()

    def pack_group(key: tuple, team: pd.DataFrame) -> pd.DataFrame:
        number, capacity, place = pack(team["words"].to_numpy(), capacities, overhead)
        names = np.char.add(f"m-{key[0]}-", number.astype(str))
        return team[["id", "part", "first_word", "words"]].assign(sequence_id=names, capacity=capacity, place=place)

    packed = rest.groupBy("team").applyInPandas(
        pack_group, f"id {id_type}, part long, first_word long, words long, sequence_id string, capacity long, place long"
    )
    empty = sized.where("n = 0").selectExpr(
        "id", "0L as part", "0L as first_word", "0L as words", "cast(null as string) as sequence_id", "cast(null as long) as capacity", "cast(null as long) as place"
    )
    return packed.union(full).union(empty).withColumnRenamed("id", id_column)
