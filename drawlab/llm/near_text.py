"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every whole text becomes its set of word shingles, a digest of that set and
   a MinHash sketch.  Texts with one digest are copies; the smallest id stands
   for them from here on, so a group of a million copies costs one comparison.
2. Sketch bands put similar texts into common buckets.  A bucket proposes only
   its members with its first and last one, never all pairs.
3. Proposed pairs compare their sketches a batch at a time and stop as soon as
   the posterior probability of reaching the threshold falls below the chosen
   miss probability.  Pairs that last the whole sketch are confirmed on full
   shingle sets.
4. Pairs that lasted join texts into families.  Within a family, texts outside
   its main component meet the other components' texts in bounded tiles, with
   the same sequential test and confirmation, so that no link that would join
   two components is lost.
5. Confirmed links give the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlab.llm.components import Groups, connected_components
from drawlab.llm.scratch import Scratch
from drawlab.llm.words import hash_words, shingle_sets, text_slices

BANDS, ROWS = 25, 4  # a pair at similarity 0.8 shares no bucket once in 500,000 times
SKETCH = BANDS * ROWS
BATCH = 20  # sketch values compared before each look at the posterior
TILE = 1_000  # texts on either side of a tile

_random = np.random.default_rng(20_013)
_FLIP = _random.integers(0, 2**32, (SKETCH, 1), np.uint32)
_SCALE = _random.integers(0, 2**32, (SKETCH, 1), np.uint32) | np.uint32(1)
_BAND = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [((short[i : i + 4096] ^ _FLIP) * _SCALE).min(1) for i in range(0, len(short), 4096)]
    return parts[0] if len(parts) == 1 else np.minimum.reduce(parts)


def fewest_matches(threshold: float, miss: float) -> list[int]:
    """For each number n of compared values (a multiple of BATCH), the fewest
    matches with which a pair stays.

    With a uniform prior, the similarity after m matches in n has a
    Beta(m + 1, n - m + 1) posterior, which exceeds the threshold with the
    probability that a Binomial(n + 1, threshold) is at most m.
    """
    out = []
    for n in range(BATCH, SKETCH + 1, BATCH):
        total, m = 0.0, 0
        while (total := total + comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)) < miss:
            m += 1
        out.append(m)
    return out


def lasting(left: np.ndarray, right: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Positions of the row pairs of two sketch arrays that pass every look."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for turn, least in enumerate(fewest):
        part = slice(turn * BATCH, (turn + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(1)
        stay = matches >= least
        alive, matches = alive[stay], matches[stay]
    return alive


def similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Whether two sorted shingle sets reach the Jaccard threshold."""
    small, large = sorted((len(left), len(right)))
    percent = round(threshold * 100)
    if 100 * small < percent * large:
        return False
    both = np.concatenate((left, right))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (small + large - common)


def _digest(shingles: np.ndarray | bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


PROFILE = "id long, n_shingles long, digest binary, sketch binary, buckets array<long>"


def _profiler(shingle_words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, last, data, offsets in text_slices(batch.column(1)):
                sizes, digests, sketches, buckets = [], [], [], []
                for shingles in shingle_sets(hash_words(data, offsets), shingle_words):
                    sizes.append(len(shingles))
                    if len(shingles):
                        digests.append(_digest(shingles))
                        values = sketch(shingles)
                        sketches.append(values.astype(np.uint16).tobytes())
                        mixed = (values.reshape(BANDS, ROWS).astype(np.uint64) * _BAND).sum(1, dtype=np.uint64)
                        buckets.append((mixed ^ (mixed >> np.uint64(31))).view(np.int64))
                    else:
                        digests.append(None)
                        sketches.append(None)
                        buckets.append(np.zeros(0, np.int64))
                ends = np.cumsum([0] + [len(x) for x in buckets]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, last - row),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(sketches, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(buckets))),
                    ],
                    ["id", "n_shingles", "digest", "sketch", "buckets"],
                )

    return profile


def _set_maker(shingle_words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, last, data, offsets in text_slices(batch.column(1)):
                sets = [x.tobytes() for x in shingle_sets(hash_words(data, offsets), shingle_words)]
                wanted = batch.column(2).slice(row, last - row).to_pylist()
                made = pa.RecordBatch.from_arrays([batch.column(0).slice(row, last - row), pa.array(sets, pa.binary())], ["id", "shingles"])
                yield made.filter(pa.array([_digest(x) == y for x, y in zip(sets, wanted)], pa.bool_()))

    return make


def _stack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), SKETCH)


def _pruner(fewest: list[int]):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stay = lasting(_stack(batch.column(2)), _stack(batch.column(3)), fewest)
                yield batch.select(["a", "b"]).take(pa.array(stay))

    return prune


def _confirmer(threshold: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            good = [
                similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), threshold)
                for x, y in zip(left, right)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return confirm


def _tile_linker(threshold: float, fewest: list[int]):
    def link(tile: pd.DataFrame) -> pd.DataFrame:
        """Links between components of one tile, one for each union at most."""
        names, component = np.unique(tile["component"].to_numpy(), return_inverse=True)
        groups, found = Groups(len(names)), []
        sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint16).reshape(len(tile), SKETCH)
        sets = [np.frombuffer(x, np.uint64) for x in tile["shingles"]]
        probe = tile["probe"].to_numpy()
        base = np.flatnonzero(~probe)
        for p in np.flatnonzero(probe).tolist():
            own = groups.find(int(component[p]))
            others = base[groups.roots()[component[base]] != own]
            if not len(others):
                continue
            others = others[lasting(np.broadcast_to(sketches[p], (len(others), SKETCH)), sketches[others], fewest)]
            closest = np.argsort(-(sketches[others] == sketches[p]).sum(1), kind="stable")
            for q in others[closest].tolist():
                x, y = int(component[p]), int(component[q])
                if groups.find(x) != groups.find(y) and similar(sets[p], sets[q], threshold):
                    groups.union(x, y)
                    found.append((names[x], names[y]))
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return link


def _bucket_pairs(unique: DataFrame) -> DataFrame:
    """Each bucket's members with its first and its last member."""
    members = unique.select("id", F.explode("buckets").alias("bucket"))
    ends = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    return (
        members.join(ends, "bucket")
        .select(F.col("id").alias("a"), F.explode(F.array("first", "last")).alias("b"))
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _with_both(pairs: DataFrame, of: DataFrame, column: str) -> DataFrame:
    return pairs.join(of.select(F.col("id").alias("a"), F.col(column).alias("of_a")), "a").join(
        of.select(F.col("id").alias("b"), F.col(column).alias("of_b")), "b"
    ).select("a", "b", "of_a", "of_b")


def _tiles(families: DataFrame, of: DataFrame) -> DataFrame:
    """Rows of the tiles in which a family's components still meet.

    Every text of a family with several components is on the base side; those
    outside its largest component are probes as well.  Both sides are cut into
    chunks of about TILE texts, and each chunk of probes meets each of the base.
    """
    sizes = families.groupBy("family", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("family").agg(
        F.count("*").alias("components"), F.sum("n").alias("texts"), F.max_by("component", "n").alias("main"), F.max("n").alias("most")
    ).where("components > 1")
    rows = families.join(mixed, "family").selectExpr(
        "family", "component", "id", "component <> main as outside",
        f"cast(ceil(texts / {TILE}) as int) as bases", f"cast(ceil((texts - most) / {TILE}) as int) as probes",
    )
    own = rows.selectExpr("*", "cast(pmod(xxhash64(id), bases) as int) as base", "cast(pmod(xxhash64(id, 1), probes) as int) as chunk")
    bases = own.selectExpr("family", "component", "id", "false as probe", "base", "explode(sequence(0, probes - 1)) as chunk")
    probes = own.where("outside").selectExpr("family", "component", "id", "true as probe", "explode(sequence(0, bases - 1)) as base", "chunk")
    return bases.union(probes).join(of, "id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    threshold: float = 0.8, miss: float = 1e-5) -> DataFrame:
    """Group documents whose word shingles reach a Jaccard similarity.

    Returns, for every row of ``docs``: the id, ``n_shingles`` (size of the
    text's set of distinct shingles), ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether the id is that one).
    ``threshold`` counts in whole percent.  ``miss`` is the probability with
    which the sequential test may drop a pair that reaches it.

    Words end at ASCII white space and A-Z count as a-z.  A text with fewer
    words than a shingle is one shingle.  Null and empty texts, and rows with a
    null id, have no links and stay.  Rows that repeat an id are one
    document: they share a component, found by one of their texts.  Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-text")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profile = scratch.table("profile", texts.mapInArrow(_profiler(shingle_words), PROFILE))
    classes = profile.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("first"))
    standing = classes.groupBy(F.col("first").alias("id")).agg(F.min("digest").alias("digest"))
    unique = scratch.table("unique", profile.join(standing, ["id", "digest"], "left_semi").dropDuplicates(["id"]))

    fewest = fewest_matches(threshold, miss)
    pairs = _with_both(_bucket_pairs(unique), unique, "sketch").mapInArrow(_pruner(fewest), "a long, b long")
    pairs = scratch.table("pairs", pairs)
    needed = unique.select("id", "digest").join(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id", "left_semi")
    sets = texts.join(needed, "id").mapInArrow(_set_maker(shingle_words), "id long, shingles binary").dropDuplicates(["id"])
    sets = scratch.table("sets", sets)
    links = scratch.table("links", _with_both(pairs, sets, "shingles").mapInArrow(_confirmer(threshold), "a long, b long"))

    layered = pairs.selectExpr("0 as layer", "a", "b").union(links.selectExpr("1 as layer", "a", "b"))
    labels = connected_components(layered, scratch, "families")
    families = labels.where("layer = 0").selectExpr("node as id", "component as family").join(
        labels.where("layer = 1").selectExpr("node as id", "component"), "id", "left"
    ).selectExpr("id", "family", "coalesce(component, id) as component")
    families = scratch.table("family", families)
    tiles = _tiles(families, sets.join(unique.select("id", "sketch"), "id"))
    more = tiles.groupBy("family", "base", "chunk").applyInPandas(_tile_linker(threshold, fewest), "a long, b long")
    merged = connected_components(more.selectExpr("0 as layer", "a", "b"), scratch, "merged")

    final = families.join(merged.selectExpr("node as component", "component as top"), "component", "left").selectExpr(
        "id as first", "coalesce(top, component) as component_id"
    )
    by_digest = classes.join(final, "first", "left").selectExpr("digest", "coalesce(component_id, first) as component_id")
    return profile.select("id", "n_shingles", "digest").join(by_digest, "digest", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
