"""Stupid-backoff language-model scores from the corpus's own n-gram counts.

Documents are dealt by hash into chunks of bounded size.  Each chunk sends every
distinct n-gram once, with its count, to the count table, which is partitioned by
the n-gram's hash; however common an n-gram is, a partition gets one entry for it
from a chunk.  The table returns each chunk's n-grams with their counts in the
whole corpus.  The chunk looks up the n-grams of its documents, subtracts what
each document holds itself, so that none vouches for itself, and sums the scores.

N-grams travel as sorted 48-bit places within their table partition, each written
as its distance from the one before.  As a table partition is bounded, two n-grams in it are taken for each
other less than once in ten million times, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlab.llm.words import hash_words, mix, text_slices

CHUNK_BYTES = 8_000_000  # of text, about
BACKOFF = 0.4
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)
_ALL = np.uint64(1)  # stands for the number of words
_HALF = np.uint64(32)


def _ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams of 1 to ``order`` words that end at each word, and
    the rows' first words.  Where a text has too few words before, the entry
    belongs to two texts and must not be used."""
    found = [hash_words(data, offsets) for _, _, data, offsets in text_slices(texts)]
    words = np.concatenate([w.hashes for w in found]) if found else np.zeros(0, np.uint64)
    counts = np.concatenate([np.diff(w.rows) for w in found]) if found else np.zeros(0, np.int64)
    grams = [words]
    for _ in range(1, order):
        longer = grams[-1].copy()
        longer[1:] = mix(grams[-1][:-1] * _NEXT + words[1:])
        grams.append(longer)
    return grams, np.concatenate(([0], np.cumsum(counts))).astype(np.int64)


def _inside(rows: np.ndarray, size: int, before: int) -> np.ndarray:
    """Whether each word has ``before`` words of its own text before it."""
    first = np.repeat(rows[:-1], np.diff(rows))
    return np.arange(size) - first >= before


def _distinct(grams: list[np.ndarray], rows: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct n-grams in the order of the table's partitions: partition, place
    in it, count, and where those of each length are found."""
    size = len(grams[0])
    valid = [_inside(rows, size, n) for n in range(len(grams))]
    flat = np.concatenate([np.full(1, _ALL), *(g[v] for g, v in zip(grams, valid))])
    # Hash times partitions, a number of 128 bits: the upper word is the partition, the lower one the
    # place in it, and both are in the order of the sorted hashes.
    unique, at, counts = np.unique(flat, return_inverse=True, return_counts=True)
    counts[at[0]] += size - 1
    places, begin = [], 1
    for v in valid:
        own = np.zeros(size, np.int64)
        own[v] = at[begin : begin + int(v.sum())]
        begin += int(v.sum())
        places.append(own)
    times = np.uint64(parts)
    part = ((unique >> _HALF) * times + ((unique & np.uint64(0xFFFFFFFF)) * times >> _HALF)) >> _HALF
    return part.astype(np.int64), (unique * times) >> np.uint64(16), counts, places


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of 48 bits, all lowest bytes first: the zeros at the top of small
    numbers then stand together and take no room once compressed."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :6].T).tobytes()


def _unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    low = np.frombuffer(packed, np.uint8).reshape(6, -1)
    wide = np.zeros((low.shape[1], 8), np.uint8)
    wide[:, :6] = low.T
    return wide.view(np.int64).ravel()


def _counter(order: int, parts: int):
    def count(chunk: pa.Table) -> pa.Table:
        """A chunk's distinct n-grams, a row for each partition of the table."""
        chunk = chunk.combine_chunks()
        part, grams, counts, _ = _distinct(*_ngrams(_column(chunk, 1), order), parts)
        ends = np.searchsorted(part, np.arange(parts + 1))
        full = [p for p in range(parts) if ends[p + 1] > ends[p]]
        number = chunk.column(2)[0].as_py()
        return pa.table({
            "part": pa.array(full, pa.int32()),
            "chunk": pa.array([number] * len(full), pa.int32()),
            "grams": pa.array([_pack(np.diff(grams[ends[p] : ends[p + 1]], prepend=np.uint64(0))) for p in full], pa.binary()),
            "counts": pa.array([_pack(counts[ends[p] : ends[p + 1]]) for p in full], pa.binary()),
        })

    return count


def _column(table: pa.Table, number: int) -> pa.Array:
    column = table.column(number)
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def _look_up(entries: pa.Table) -> pa.Table:
    """One partition of the count table: the counts of every chunk's n-grams
    in all chunks together."""
    grams = [np.cumsum(_unpack(x.as_buffer())) for x in entries.column("grams")]
    counts = np.concatenate([_unpack(x.as_buffer()) for x in entries.column("counts")])
    unique, at = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(at, counts, len(unique))[at]
    ends = np.cumsum([0] + [len(x) for x in grams])
    return pa.table({
        "chunk": entries.column("chunk"),
        "part": entries.column("part"),
        "counts": pa.array([_pack(totals[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
    })


def _elsewhere(known: np.ndarray, places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often the n-gram at each word occurs in other texts than the word's own."""
    _, at, own = np.unique(text * len(known) + places, return_inverse=True, return_counts=True)
    return known[places] - own[at]


def _scorer(order: int, parts: int):
    def score(docs: pa.Table, counted: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        grams, rows = _ngrams(_column(docs, 1), order)
        places = _distinct(grams, rows, parts)[3]
        blobs = counted.sort_by("part").column("counts").to_pylist()
        known = np.concatenate([_unpack(x) for x in blobs])
        size, words = len(grams[0]), np.diff(rows)
        text = np.repeat(np.arange(len(words)), words)
        whole = np.maximum(known[0] - words, 1)  # the number of words has the smallest hash
        seen = _elsewhere(known, places[0], text)
        log = np.log(np.maximum(seen, 0.5) / whole[text])
        for n in range(1, order):
            inside = _inside(rows, size, n)
            more = np.where(inside, _elsewhere(known, places[n], text), 0)
            before = np.concatenate(([1.0], seen[:-1])) if size else seen
            found = more > 0
            log = np.where(found, np.log(np.where(found, more / np.maximum(before, 1), 1)), log + np.where(inside, np.log(BACKOFF), 0))
            seen = more
        sums = np.bincount(text, log, len(words))  # each text by itself, so equal texts score alike
        return pa.table({
            "id": docs.column(0),
            "n_words": pa.array(words, pa.int64()),
            "log_score": pa.array(sums, pa.float64()),
            "mean_log_score": pa.array(np.where(words > 0, sums / np.maximum(words, 1), np.nan), pa.float64(), mask=words == 0),
        })

    return score


def score_documents(docs: DataFrame, order: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts with n-grams of up to ``order`` words.

    A word scores the share of its n-gram among those that continue the same
    words; an n-gram unseen in all other texts backs off to the
    next shorter one at BACKOFF times its score, and an unseen word counts as
    half of one seen.  Returns the id, ``n_words``, ``log_score`` (natural
    logarithms summed over the text) and ``mean_log_score`` (for each word; null
    for a text without words).  Null texts are empty, repeated rows are texts of
    their own, and other columns are not read.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    whole = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(2, -(-whole // CHUNK_BYTES))
    id_type = docs.schema[id_column].dataType.simpleString()
    chunk = F.pmod(F.xxhash64(F.col(id_column), text), F.lit(chunks)).cast("int")
    dealt = docs.select(F.col(id_column).alias("id"), text.alias("text"), chunk.alias("chunk"))
    grams = dealt.groupBy("chunk").applyInArrow(_counter(order, chunks), "part int, chunk int, grams binary, counts binary")
    counted = grams.groupBy("part").applyInArrow(_look_up, "chunk int, part int, counts binary")
    scored = dealt.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        _scorer(order, chunks), f"id {id_type}, n_words long, log_score double, mean_log_score double"
    )
    return scored.withColumnRenamed("id", id_column)
