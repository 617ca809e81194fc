"""Toxicity of whole texts: a support vector machine with a string kernel.

The kernel compares two words by the subsequences of three letters that they
share, each weighted down for every letter it skips, so a word still resembles
an insult that has letters inserted, dropped or replaced.  Punctuation
inside a word is passed over and digits are read as the letters they stand for,
which undoes the commonest disguises.

Training reads a bounded sample of labelled texts.  A clean text makes all of
its sentences clean; a toxic text is so because of at least one sentence, and
which words give it away is found by turns: the machine is fitted, each toxic
text names its most suspicious words, and the machine is fitted again.
A Nystroem map over landmark words makes the machine linear.  As the kernel is
an inner product over letter triples, the fitted landmarks add up to one weight
for each triple; scoring needs no landmark and takes one pass over the text.
A sentence scores as its worst word, and a text as its worst sentence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.llm.words import text_slices

LETTERS = 64  # symbols of the kernel's alphabet; other bytes share the last ones
DECAY = 0.5  # for each letter that a subsequence spans beyond its own
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]  # offsets of a triple's second and third letter

# 0: passed over, 1: between words, 2-27: a-z and characters written for them, 28-63: bytes of other letters.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[[0x20, *range(0x09, 0x0E)]] = 1
_SYMBOL[0x61:0x7B] = np.arange(2, 28)
_SYMBOL[0x41:0x5B] = np.arange(2, 28)
for _written, _meant in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}.items():
    _SYMBOL[ord(_written)] = _SYMBOL[ord(_meant)]
_SYMBOL[0x80:] = 28 + np.arange(0x80) % 36


@dataclass
class Triples:
    """Letter triples of words: word index, triple code and weight of each."""

    word: np.ndarray
    code: np.ndarray
    weight: np.ndarray
    words: int


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a slice with one mark before each word, each symbol's word,
    and the first word of every row (a row has one word more than it has marks)."""
    symbols = _SYMBOL[data]
    kept = np.flatnonzero(symbols)
    symbols = symbols[kept]
    rows = np.searchsorted(kept, offsets)
    # Every row begins with a mark of its own, so that no word spans two rows.
    symbols = np.insert(symbols, rows[:-1], 1)
    marks = symbols == 1
    rows = rows + np.arange(len(rows))
    word = np.cumsum(marks) - 1
    first = np.append(word, word[-1] + 1 if len(word) else 0)[rows]
    return symbols, word, first


def word_triples(symbols: np.ndarray, word: np.ndarray, words: int) -> Triples:
    """Every triple whose letters lie in one word, the mark before it included."""
    parts = []
    wide = symbols.astype(np.int32)
    for second, third in GAPS:
        size = len(wide) - third
        if size <= 0:
            continue
        inside = np.flatnonzero(word[:size] == word[third:])
        code = (wide[inside] * LETTERS + wide[inside + second]) * LETTERS + wide[inside + third]
        parts.append((word[inside], code, np.full(len(inside), DECAY ** (third - 2), np.float32)))
    if not parts:
        return Triples(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32), words)
    return Triples(*(np.concatenate(x) for x in zip(*parts)), words)


def _norms(triples: Triples) -> np.ndarray:
    """Length of every word's feature vector, its repeated triples counted apart."""
    squares = np.bincount(triples.word, triples.weight.astype(np.float64) ** 2, triples.words)
    return np.sqrt(np.maximum(squares, 1e-12))


@dataclass
class ToxicityModel:
    """A weight for each letter triple, a bias and the slope of the score."""

    weights: np.ndarray
    bias: float
    slope: float

    def word_margins(self, symbols: np.ndarray, word: np.ndarray, words: int) -> np.ndarray:
        """The machine's margin for every word of a slice, in one pass."""
        total, squares = np.zeros(words), np.zeros(words)
        wide = symbols.astype(np.int32)
        for second, third in GAPS:
            size = len(wide) - third
            if size <= 0:
                continue
            decay = DECAY ** (third - 2)
            inside = np.flatnonzero(word[:size] == word[third:])
            code = (wide[inside] * LETTERS + wide[inside + second]) * LETTERS + wide[inside + third]
            own = word[inside]
            total += decay * np.bincount(own, self.weights[code], words)
            squares += decay * decay * np.bincount(own, minlength=words)
        return total / np.sqrt(np.maximum(squares, 1e-12)) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores of whole texts from 0 to 1; a text without words has that of
        a word without letters."""
        out = np.zeros(len(texts))
        for row, last, data, offsets in text_slices(texts):
            symbols, word, first = _letters(data, offsets)
            margins = self.word_margins(symbols, word, int(first[-1]))
            worst = np.maximum.reduceat(margins, first[:-1])
            out[row:last] = 1 / (1 + np.exp(-np.clip(self.slope * worst, -30, 30)))
        return out


def untrained() -> ToxicityModel:
    """Rejects nothing: every text has the same score, below 0.5."""
    return ToxicityModel(np.zeros(LETTERS**3, np.float32), -1.0, 1.0)


STEM = 5  # symbols of the word parts whose labels choose the first suspects


def _stems(symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code and the word of every part of STEM symbols that lies in one word."""
    size = max(0, len(symbols) - STEM + 1)
    code = np.zeros(size, np.int32)
    for i in range(STEM if size else 0):
        code = code * LETTERS + symbols[i : i + size]
    inside = np.flatnonzero(word[:size] == word[STEM - 1 :])
    return code[inside], word[inside]


def _stem_suspicion(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], toxic: np.ndarray, words: int) -> np.ndarray:
    """For every distinct word, how much likelier its most telling part is in
    toxic texts: the log of the ratio of the shares of texts that hold it.

    ``parts`` has the slices' symbols, the distinct word at each place, and its text.
    """
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for symbols, _, text in parts:
        code, own = _stems(symbols, np.cumsum(symbols == 1) - 1)
        once = np.unique(text[own] << 30 | code)
        bad = toxic[once >> 30]
        for label in held:
            held[label].append((once[bad == label] & (1 << 30) - 1).astype(np.int32))
    counts = {label: np.unique(np.concatenate(x), return_counts=True) for label, x in held.items()}

    def share(code: np.ndarray, label: bool) -> np.ndarray:
        codes, often = counts[label]
        at = np.minimum(np.searchsorted(codes, code), max(0, len(codes) - 1))
        return (np.where(codes[at] == code, often[at], 0) + 0.2 if len(codes) else 0.2) / (toxic == label).sum()

    out = np.full(words, -10.0)
    for symbols, found, _ in parts:
        code, own = _stems(symbols, np.cumsum(symbols == 1) - 1)
        np.maximum.at(out, found[own], np.log(share(code, True) / share(code, False)))
    return out


def _kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T


def _fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine by Newton steps on the violators."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(30):
        xa, wa = x[active], weight[active]
        w = np.linalg.solve(ridge + (xa * wa[:, None]).T @ xa, (xa * wa[:, None]).T @ y[active])
        now = y * (x @ w) < 1
        if np.array_equal(now, active):
            break
        active = now
    return w[:-1], float(w[-1])


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 400, negatives: int = 6_000, rounds: int = 6,
        seed: int = 7) -> ToxicityModel:
    """Fit on whole labelled texts held in memory.

    Without texts of both labels nothing can be told apart, and the model is
    ``untrained``.
    """
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        return untrained()
    # Distinct words: which texts hold them, and in how many of either label.
    keys: dict[bytes, int] = {}
    held, parts = [], []
    for row, last, data, offsets in text_slices(pa.array(texts, pa.string())):
        symbols, word, first = _letters(data, offsets)
        starts = np.flatnonzero(symbols == 1).tolist() + [len(symbols)]
        raw = symbols.tobytes()
        found = [keys.setdefault(raw[a:b], len(keys)) for a, b in zip(starts, starts[1:])]
        held += [np.unique(found[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        text = np.repeat(np.arange(row, last), np.diff(first))
        parts.append((symbols, np.array(found, np.int32), text))
    words = list(keys)
    in_toxic = np.zeros(len(words))
    in_clean = np.zeros(len(words))
    for own, bad in zip(held, toxic):
        (in_toxic if bad else in_clean)[own] += 1
    suspicion = _stem_suspicion(parts, toxic, len(words))
    suspicion += np.log((in_toxic + 1) / (in_clean + 1)) - 10 * (in_clean > 0)

    # Dense features of the words that training looks at.
    random = np.random.default_rng(seed)
    clean = np.flatnonzero(in_clean > 0)
    near = clean[np.argsort(-in_clean[clean], kind="stable")[: negatives // 2]]
    clean = np.union1d(near, random.choice(clean, min(len(clean), negatives), False))
    top = [own[np.argsort(-suspicion[own], kind="stable")[:8]] for own, bad in zip(held, toxic) if bad]
    used = np.union1d(clean, np.concatenate(top))
    place = {int(w): i for i, w in enumerate(used)}
    symbols = np.frombuffer(b"".join(words[i] for i in used), np.uint8)
    word = np.cumsum(symbols == 1) - 1
    triples = word_triples(symbols, word, len(used))
    codes, column = np.unique(triples.code, return_inverse=True)
    norms = _norms(triples)

    def features(rows: np.ndarray) -> np.ndarray:
        spot = np.full(len(used), -1)
        spot[rows] = np.arange(len(rows))
        own = spot[triples.word] >= 0
        out = np.zeros((len(rows), len(codes)), np.float32)
        np.add.at(out, (spot[triples.word[own]], column[own]), triples.weight[own] / norms[triples.word[own]])
        return out

    options = [np.array([place[int(w)] for w in own]) for own in top]
    doubt = suspicion[used]
    # A toxic text that shares no suspicious word with another teaches nothing, unless all are so.
    shared = in_toxic[used] > 1
    options = [own[shared[own]] for own in options if shared[own].any()] or options
    witness = np.concatenate([own[doubt[own] >= doubt[own].max() - 1.2] for own in options])
    negative = np.array([place[int(w)] for w in clean])
    for _ in range(rounds):
        ranked, often = np.unique(witness, return_counts=True)
        chosen = np.concatenate([ranked[np.argsort(-often, kind="stable")[: landmarks // 2]], random.choice(negative, min(len(negative), landmarks // 2), False)])
        chosen = np.unique(chosen)
        marks = features(chosen)
        values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
        good = values > 1e-6 * values[-1]
        whiten = vectors[:, good] / np.sqrt(values[good])
        rows = np.concatenate([ranked, negative])
        y = np.concatenate([np.ones(len(ranked)), -np.ones(len(negative))])
        weight = np.concatenate([often / often.sum(), np.full(len(negative), 1 / len(negative))]) * len(rows)
        x = np.concatenate([_kernel(features(part), marks) for part in np.array_split(rows, len(rows) // 200 + 1)]) @ whiten
        w, bias = _fit_linear(x, y, weight, penalty=1.0)
        weights = np.zeros(LETTERS**3, np.float32)
        weights[codes] = (whiten @ w) @ marks
        model = ToxicityModel(weights, bias, 1.0)
        margins = model.word_margins(symbols, word, len(used))
        chosen_now = np.concatenate([own[margins[own] >= margins[own].max() - 0.3] for own in options])
        if np.array_equal(chosen_now, witness):
            break
        witness = chosen_now
    return _calibrated(model, texts, toxic)


def _calibrated(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Move the bias to where whole training texts are told apart best, in the
    middle of the gap between the texts on either side."""
    odds = model.score(pa.array(texts, pa.string()))
    margins = np.log(odds / (1 - odds))
    order = np.argsort(-margins, kind="stable")
    right = np.cumsum(np.where(toxic[order], 1, -1))
    best = int(np.argmax(right)) if right.max() > 0 else 0
    cut = (margins[order[best]] + margins[order[min(best + 1, len(order) - 1)]]) / 2
    return ToxicityModel(model.weights, model.bias - float(cut), 4.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, most_chars: int) -> DataFrame:
    """At most ``per_label`` labelled texts of either label, chosen by a hash of
    the id, each of at most ``most_chars`` characters."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.where(F.col("text").isNotNull() & (F.length("text") <= most_chars)).select("doc_id", "text")
    parts = [
        short.join(known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_label), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(per_label)
        for label in (0, 1)
    ]
    return parts[0].union(parts[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2_500, most_chars: int = 6_000) -> ToxicityModel:
    """Fit on a bounded sample of ``labels(doc_id, toxic)`` and their texts.

    ``per_label`` bounds the sampled texts of each label and ``most_chars``
    their length; both bound the one task that fits.  Labels other than 0 and 1
    and texts without a label are not used.  Without any, the
    model is ``untrained``.
    """
    sample = labelled_sample(docs, labels, per_label, most_chars).select("text", "toxic")

    def fit_sample(rows: pd.DataFrame) -> pd.DataFrame:
        model = fit(rows["text"].tolist(), rows["toxic"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias], "slope": [model.slope]})

    fitted = sample.groupBy().applyInPandas(fit_sample, "weights binary, bias double, slope double").first()
    if fitted is None:
        return untrained()
    return ToxicityModel(np.frombuffer(fitted.weights, np.float32), fitted.bias, fitted.slope)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text (null: empty).

    A column that already has the score's name is replaced.  Equal texts score
    alike whatever the other columns hold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != score_column]
    frame = docs.select(*kept)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(texts, pa.string(), from_pandas=True)))

    return frame.withColumn(score_column, score(F.col(text_column).cast("string")))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fifth, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))
