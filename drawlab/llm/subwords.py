"""Encoding and decoding of whole texts with merge-type SentencePiece vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbours
whose join is a piece of the vocabulary, best score first and leftmost among
equals; the best pair is joined and its new neighbours are offered in turn until
the agenda is empty.  Characters that are no piece become the pieces of their
bytes.  No piece of such a vocabulary continues a word past a space, so every word
is merged by itself, and words that were merged before are remembered.  A batch's
new words are merged side by side: each step joins the best pair of every word.
Very long words have an agenda of their own, a heap.

Each Arrow batch is also encoded and decoded by the ``sentencepiece`` library, and
a column says for every text whether both agree.
"""

from __future__ import annotations

import codecs
import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
ID = np.dtype("<u4")
REMEMBERED = 1_000_000  # words whose merges a task keeps at a time
LONG = 48  # characters from which a word is merged by itself
SLICE = 1_000_000  # characters of text handled at once; a longer text is a slice of its own
_NEVER = np.iinfo(np.int64).max


def _replace_bytes(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for every byte that belongs to no character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_bytes)


class MergeVocabulary:
    """A SentencePiece model whose pieces come from merges, given as its file's bytes."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        normal = {library.id_to_piece(i): i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        spelled = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]  # the pieces of single bytes
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in normal):
            raise ValueError("a piece that goes on after a space is not supported")
        if any(library.is_unused(i) for i in every) or not all(library.is_byte(i) for i in spelled):
            raise ValueError("a vocabulary with unused pieces or without byte pieces is not supported")
        packed = [i.to_bytes(4, "little") for i in every]
        self.pieces = {piece: packed[i] for piece, i in normal.items()}
        self.scores = {piece: -library.get_score(i) for piece, i in normal.items()}
        self.bytes = [packed[i] for i in spelled]
        self.begin, self.end = packed[library.bos_id()], packed[library.eos_id()]
        self.plain = [b"" if library.is_control(i) else library.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        self.plain[library.unk_id()] = library.decode([library.unk_id()]).encode()
        self.spaced = {i for piece, i in normal.items() if piece.startswith(SPACE)}
        for value, i in enumerate(spelled):
            self.plain[i] = bytes([value])
        # Line ends and tabs are in no longer piece of most vocabularies: words then end there too.
        alone = "".join(c for c in "\n\r\t" if not any(c in piece and len(piece) > 1 for piece in self.pieces))
        self.words = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else ""))
        self.known: dict[str, bytes] = {}
        self._number_pairs(packed, normal)

    def _number_pairs(self, packed: list[bytes], normal: dict[str, int]) -> None:
        """Tables for merging side by side: symbols are pieces or single characters,
        and every two symbols whose join is a piece are a pair."""
        symbols = {text: i for i, text in enumerate(sorted(set(normal).union(*normal)))}
        order = {piece: i for i, piece in enumerate(sorted(normal, key=self.scores.get))}
        self.symbol_ids = [self.pieces.get(text) or self.unlisted(text) for text in symbols]
        singles = sorted((ord(text), i) for text, i in symbols.items() if len(text) == 1)
        self.letters, self.letter_symbols = np.array(singles, np.int64).T
        pairs = []
        for piece in normal:
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * len(symbols) + right, order[piece], symbols[piece]))
        self.pairs, self.pair_order, self.pair_joined = np.array(sorted(pairs) or [(-1, 0, 0)], np.int64).T

    def _offers(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the agenda and join of pairs of symbols; _NEVER if they have none."""
        key = np.where((left < 0) | (right < 0), -2, left * len(self.symbol_ids) + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_order[at], _NEVER), self.pair_joined[at]

    def merge_all(self, words: list[str]) -> list[bytes]:
        """The ids of many short words."""
        found: list[bytes] = [b""] * len(words)
        if not words:
            return found
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        symbols = np.where(self.letters[at] == letters, self.letter_symbols[at], -1 - letters)  # strangers are below 0
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        place, joined = self._offers(symbols, np.append(symbols[1:], -1))
        place[np.append(word[1:] != word[:-1], True)] = _NEVER
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(place, starts)
            done = best == _NEVER
            for i in np.flatnonzero(done).tolist():
                own = symbols[starts[i] : starts[i] + sizes[i]].tolist()
                found[word[starts[i]]] = b"".join([self.symbol_ids[x] if x >= 0 else self.unlisted(chr(-1 - x)) for x in own])
            hits = np.flatnonzero((place == np.repeat(best, sizes)) & (place < _NEVER))
            left = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])] if len(hits) else hits
            symbols[left] = joined[left]
            place[left] = place[left + 1]  # no pair yet, but a word's last symbol stays its last
            stay = np.repeat(~done, sizes)
            stay[left + 1] = False
            new = np.cumsum(stay)[left] - 1
            symbols, word, place, joined = symbols[stay], word[stay], place[stay], joined[stay]
            near = np.concatenate((new, new[new > 0] - 1))
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            place[near], joined[near] = self._offers(symbols[near], symbols[near + 1])
        return found

    def merge(self, word: str) -> bytes:
        """The ids of one word by the agenda."""
        parts, score = list(word), self.scores.get
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(found, i, joined) for i in range(end - 1) if (found := score(joined := parts[i] + parts[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if right == end or not parts[left] or parts[left] + parts[right] != joined:
                continue  # one of the two has been joined with another since
            parts[left], parts[right] = joined, ""
            after[left] = after_both = after[right]
            if after_both < end:
                before[after_both] = left
                if (found := score(longer := joined + parts[after_both])) is not None:
                    heapq.heappush(agenda, (found, left, longer))
            if (ahead := before[left]) >= 0 and (found := score(longer := parts[ahead] + joined)) is not None:
                heapq.heappush(agenda, (found, ahead, longer))
        pieces = self.pieces
        return b"".join([pieces.get(part) or self.unlisted(part) for part in parts if part])

    def unlisted(self, character: str) -> bytes:
        """The byte pieces of a character that is no piece itself."""
        return b"".join([self.bytes[b] for b in character.encode()])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts between the begin and the end id, 4 bytes each."""
        split = [self.words.findall(self.library.normalize(text)) for text in texts]
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        known = self.known
        new = {word for words in split for word in words if word not in known}
        short = [word for word in new if len(word) < LONG]
        known.update(zip(short, self.merge_all(short)))
        known.update((word, self.merge(word)) for word in new if len(word) >= LONG)
        return [b"".join([self.begin, *[known[word] for word in words], self.end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of a sequence of ids, less the space put before its first word."""
        numbers, plain = np.frombuffer(ids, ID).tolist(), self.plain
        text = b"".join([plain[i] for i in numbers]).decode("utf-8", "replace-each-byte")
        first = next((i for i in numbers if plain[i]), None)
        return text[1:] if first in self.spaced else text


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> MergeVocabulary:
    """A worker's vocabulary, kept from task to task with the words it has seen."""
    return MergeVocabulary(model)


def _slices(texts: list[str]):
    """Runs of texts of about SLICE characters."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield texts[begin:i]
            begin, size = i, 0
        size += len(text)
    yield texts[begin:]


def _coder(model: bytes, check: bool):
    def code(batches):
        vocabulary = _vocabulary(model)
        library = vocabulary.library
        for batch in batches:
            ids, decoded, agrees = [], [], []
            for texts in _slices(batch.column(1).to_pylist()):
                found = vocabulary.encode(texts)
                back = [vocabulary.decode(x) for x in found]
                ids += found
                decoded += back
                for text, mine, own in zip(texts, found, back):
                    known = library.encode(text, add_bos=True, add_eos=True) if check else None
                    agrees.append(known == np.frombuffer(mine, ID).tolist() and library.decode(known) == own if check else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string()), pa.array(agrees, pa.bool_())],
                ["id", "ids", "decoded", "agrees"],
            )

    return code


def encode_texts(docs: DataFrame, model_file: str, check: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts with a vocabulary and decode the ids again.

    ``model_file`` is read once where the job is started.  Returns for every row its
    id, ``ids`` (with begin and end id, each as 4 bytes, lowest first), ``decoded``
    and ``agrees``: whether the library gives the same ids and the same text (null
    without ``check``).  A null text is an empty one, repeated rows are coded each by
    itself, and other columns are not read.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    coded = texts.mapInArrow(_coder(model, check), f"id {id_type}, ids binary, decoded string, agrees boolean")
    return coded.withColumnRenamed("id", id_column)
