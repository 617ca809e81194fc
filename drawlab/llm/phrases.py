"""Word collocations: phrases that occur far more often than their parts suggest.

Texts are cut into chunks, one language each.  Frequent words get numbers by
frequency over the whole corpus, so that the words of most neighbours have small
numbers.  A chunk counts its pairs of neighbours by direct address: the plane of
(left, right) numbers is split into tiles, a tile with many pairs is a dense array of
counters, and the pairs of all others are sorted and run-length counted.  Only
distinct pairs with their counts leave the chunk, to be summed over the corpus.
Frequent pairs then get numbers by frequency themselves, and the same step counts
them with the word that follows; so phrases grow by a word each round.

The words and pairs of a chunk get their numbers by joins, never from a table that
every task would have to hold.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.llm.scratch import Scratch

CHUNK_BYTES = 4_000_000  # of text, about; a longer text is a chunk of its own
TILE = 1_024  # words on each side of a tile
DENSE = 16  # a tile is dense if it has a pair for so many of its counters
BREAK = "\n"  # stands between pieces; no word holds a line end


def _words(texts: pa.Array) -> pa.DictionaryArray:
    """The words of texts in order, with a BREAK after every piece."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n\v\f\r]+", " \n ")
    words = pc.split_pattern_regex(pc.binary_join_element_wise(marked, BREAK, " "), r"[ \t]+").flatten()
    return words.filter(pc.not_equal(words, "")).dictionary_encode()


def _cutter(batches):
    """One row for each chunk: its words with their counts, and the text as places in them."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        for lang in pc.unique(rows["lang"]):
            texts = rows.filter(pc.equal(rows["lang"], lang))["text"].combine_chunks()
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
                words = _words(texts[begin:end])
                places = words.indices.to_numpy(zero_copy_only=False).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang.as_py()]),
                        pa.array([words.dictionary.to_pylist()], pa.list_(pa.string())),
                        pa.array([np.bincount(places, minlength=len(words.dictionary))], pa.list_(pa.int64())),
                        pa.array([places.tobytes()], pa.binary()),
                    ],
                    ["lang", "words", "counts", "places"],
                )


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs."""
    if not len(left):
        return left, right, left
    across = int(right.max()) // TILE + 1
    tile = left // TILE * across + right // TILE
    numbers, sizes = np.unique(tile, return_counts=True)
    found, sparse = [], np.ones(len(left), bool)
    for number in numbers[sizes * DENSE >= TILE * TILE].tolist():
        own = np.flatnonzero(tile == number)
        sparse[own] = False
        counts = np.bincount(left[own] % TILE * TILE + right[own] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(counts)
        found.append((number // across * TILE + cell // TILE, number % across * TILE + cell % TILE, counts[cell]))
    left, right = left[sparse], right[sparse]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(left)])
    found.append((left[first], right[first], np.diff(np.append(first, len(left)))))
    return tuple(np.concatenate(x) for x in zip(*found))


def _neighbours(phrases: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Where a numbered phrase of ``size`` words is followed by a numbered word."""
    return np.flatnonzero((phrases[: max(0, len(words) - size)] >= 0) & (words[size:] >= 0))


def _pairs(chunk: int, phrases: np.ndarray, words: np.ndarray, size: int) -> pa.Table:
    """How often every numbered phrase is followed by every numbered word."""
    at = _neighbours(phrases, words, size)
    left, right, counts = count_pairs(phrases[at].astype(np.int64), words[at + size].astype(np.int64))
    return pa.table({"chunk": np.full(len(left), chunk, np.int64), "left": left, "right": right, "n": counts.astype(np.int64)})


def _counter(width: str):
    def count(batches):
        for batch in batches:
            for chunk, words in zip(batch.column(0), batch.column(1)):
                words = np.frombuffer(words.as_buffer(), width)
                yield from _pairs(chunk.as_py(), words, words, 1).to_batches()

    return count


def _number_words(width: str):
    def number(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
        """A chunk's text as word numbers, -1 for rare words and breaks."""
        texts = []
        for places in chunk["places"]:
            places = np.frombuffer(places.as_buffer(), "<i4")
            table = np.full(int(places.max(initial=-1)) + 1, -1, width)
            table[numbers["place"].to_numpy()] = numbers["number"].to_numpy()
            texts.append(table[places].tobytes())
        return pa.table({"chunk": chunk["chunk"], "words": pa.array(texts, pa.binary())})

    return number


def _longer(phrases: np.ndarray, words: np.ndarray, size: int, numbers: pa.Table) -> np.ndarray:
    """The numbers of phrases that are a word longer than before, -1 for rare ones."""
    left, right, new = (numbers[c].to_numpy() for c in ("left", "right", "number"))
    longer = np.full(len(words), -1, np.int64)
    if not len(left):
        return longer
    at = _neighbours(phrases, words, size)
    lefts, rights = np.unique(left), np.unique(right)
    code = np.searchsorted(lefts, left) * len(rights) + np.searchsorted(rights, right)
    order = np.argsort(code)
    i, j = (np.minimum(np.searchsorted(x, y), len(x) - 1) for x, y in ((lefts, phrases[at]), (rights, words[at + size])))
    own = order[np.minimum(np.searchsorted(code[order], i * len(rights) + j), len(code) - 1)]
    same = (left[own] == phrases[at]) & (right[own] == words[at + size])
    longer[at[same]] = new[own[same]]
    return longer


def _pair_counter(width: str, sizes: int):
    def count(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
        """Number a chunk's phrases from their first two words on, then count the
        longest ones with the word that follows."""
        out = [_pairs(0, np.zeros(0, np.int64), np.zeros(0, np.int64), 1)]
        for number, words in zip(chunk["chunk"], chunk["words"]):
            words = np.frombuffer(words.as_buffer(), width)
            phrases = words
            for size in range(1, sizes):
                phrases = _longer(phrases, words, size, numbers.filter(pc.equal(numbers["size"], size)))
            out.append(_pairs(number.as_py(), phrases, words, sizes))
        return pa.concat_tables(out)

    return count


def _by_frequency(items: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Number the rows of ``items`` from 0, highest ``n`` first.

    Rows are sorted in ranges; each range starts at the sum of the sizes of those before.
    """
    placed = scratch.table(f"{name}-sorted", items.repartitionByRange(F.desc("n")).sortWithinPartitions(F.desc("n")).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    sizes = placed.groupBy(part).count()  # a row for each range
    starts = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("start"))
    numbered = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    number = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return scratch.table(name, numbered.withColumn("number", number).drop("part", "start", "place"))


_PAIRS = "chunk long, left long, right long, n long"


def collocations(
    docs: DataFrame, longest: int = 3, least_count: int = 10, covered_percent: int = 50, most: int = 2_000,
    lang_column: str = "lang", text_column: str = "text",
) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words of every language.

    A-Z count as a-z.  Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces
    into words at spaces and tabs.  A phrase with a = ``least_count`` or more occurrences
    can be cut after any of its words but the last into parts with l and r
    occurrences; its score is the least floor(1000000 * a * a / (l * r)), at the
    earliest such cut.  It is dropped if its words stand together in a
    longer such phrase with at least ``covered_percent`` of its occurrences.

    Returns ``lang, rank`` (from 1), ``phrase, a, l, r, n`` (all words of the language)
    and ``score``, best first; ties go to the greater ``a``, then to the phrase in byte
    order.  A null language is ``und``, a null text is empty, and repeated rows count
    each.  Arithmetic is exact up to 10**15 occurrences.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    read = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    cut = read.mapInArrow(_cutter, "lang string, words array<string>, counts array<long>, places binary")
    chunks = scratch.table("chunks", cut.withColumn("chunk", F.monotonically_increasing_id()))

    entries = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
    entries = entries.select("chunk", "lang", "place", "word.words", F.col("word.counts").alias("n")).where(F.col("words") != BREAK)
    totals = entries.groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("n").alias("n"))
    totals = scratch.table("words", totals)
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("all_words"))
    found = [_by_frequency(totals.where(F.col("n") >= least_count), scratch, "frequent-1")]
    numbers = entries.drop("n").join(found[0].selectExpr("lang", "phrase as words", "number"), ["lang", "words"]).select("chunk", "place", "number").toDF("chunk", "place", "number")
    width = "<i4" if found[0].count() < 2**31 else "<i8"
    texts = chunks.select("chunk", "places").groupBy("chunk").cogroup(numbers.groupBy("chunk")).applyInArrow(_number_words(width), "chunk long, words binary")
    texts, known = scratch.table("texts", texts), None
    scratch.drop("chunks")

    for size in range(1, longest):
        if size == 1:
            pairs = texts.mapInArrow(_counter(width), _PAIRS)
        else:
            pairs = texts.groupBy("chunk").cogroup(known.toDF(*known.columns).groupBy("chunk")).applyInArrow(_pair_counter(width, size), _PAIRS)
        pairs = scratch.table(f"pairs-{size}", pairs)
        frequent = pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
        found.append(_by_frequency(frequent, scratch, f"frequent-{size + 1}"))
        if size + 1 < longest:
            numbers = pairs.drop("n").join(found[-1].drop("n"), ["left", "right"]).select("chunk", F.lit(size).alias("size"), "left", "right", "number")
            known = scratch.table(f"known-{size}", numbers if known is None else numbers.union(known))
        scratch.drop(f"pairs-{size}")
    scratch.drop("texts")
    return _best(_with_parts(found), sizes, covered_percent, most)


def _with_parts(found: list[DataFrame]) -> list[DataFrame]:
    """Phrases of each length as text, with their count and the numbers of the words in them."""
    words = found[0].select("lang", "phrase", "n", F.array("number").alias("ids"), "number")
    out = [words]
    for longer in found[1:]:
        left = out[-1].select(F.col("number").alias("left"), "lang", F.col("phrase").alias("head"), F.col("ids").alias("head_ids"))
        right = words.select(F.col("number").alias("right"), F.col("phrase").alias("tail"), F.col("ids").alias("tail_ids"))
        out.append(longer.join(left, "left").join(right, "right").select(
            "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "n", F.concat("head_ids", "tail_ids").alias("ids"), "number"
        ))
    return out


def _best(phrases: list[DataFrame], sizes: DataFrame, covered_percent: int, most: int) -> DataFrame:
    every = reduce(DataFrame.union, [p.select("lang", "phrase", "n", "ids") for p in phrases])
    longer = every.where(F.size("ids") > 1)
    known = every.select("ids", "n")
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "ids", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(ids, 1, k)"), "rest": F.expr("slice(ids, k + 1, size(ids) - k)")})
    cuts = cuts.join(known.toDF("first", "l"), "first").join(known.toDF("rest", "r"), "rest")
    wide = lambda c: f"cast({c} as decimal(16,0))"
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    scored = cuts.withColumn("score", score).groupBy("ids").agg(
        F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    inside = longer.where(F.size("ids") > 2).select("n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), m -> transform(sequence(1, size(ids) - m + 1), i -> slice(ids, i, m))))"
    )).alias("ids"))
    covering = inside.groupBy("ids").agg(F.max("n").alias("covering"))
    kept = scored.join(covering, "ids", "left").where(F.coalesce(F.col("covering") * 100 < F.col("a") * covered_percent, F.lit(True)))
    # The best of each of 64 parts first: no task gets all phrases of a common language.
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(64)), F.lit(0)):
        order = Window.partitionBy("lang", part).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return kept.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"
    )
