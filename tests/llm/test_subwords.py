"""Subword coding against the sentencepiece library on small made-up texts."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from drawlab.llm import subwords

TEXTS = [
    "", " ", "the  quick\tbrown fox\r\njumps 1234567 times.", " leading and trailing ", "▁x ▁▁", "a\x00b", "日本語の文 です。",
    "😀👩‍👩‍👧 é é", "<s></s><unk> <0x41>", "﻿x　y", "a" * 3000, "ab" * 700, "word " * 2000, "Schö­nheit, ñandú; œuvre",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, "no id", "x"), (99, None, "x")], "doc_id long, text string, ids string")
    got = subwords.encode_texts(rows, model_file).collect()
    assert len(got) == len(TEXTS) + 3 and all(r.agrees for r in got)
    by_id = {r.doc_id: r for r in got}
    for i, text in [*enumerate(TEXTS), (99, "")]:
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(by_id[i].ids, "<u4").tolist() == want
        assert by_id[i].decoded == library.decode(want)
    assert subwords.encode_texts(rows.limit(0), model_file).count() == 0


def test_words_merged_alone_and_side_by_side_agree(model_file):
    with open(model_file, "rb") as file:
        vocabulary = subwords.MergeVocabulary(file.read())
    draw = random.Random(3)
    words = ["".join(draw.choice("aabetnshio▁é日\n") for _ in range(draw.randrange(1, 30))) for _ in range(2000)]
    assert vocabulary.merge_all(words) == [vocabulary.merge(word) for word in words]


def test_any_ids_decode_as_in_the_library(model_file):
    with open(model_file, "rb") as file:
        vocabulary = subwords.MergeVocabulary(file.read())
    draw = random.Random(1)
    for _ in range(2000):
        ids = [draw.choice([draw.randrange(3, 259), draw.randrange(32_000)]) for _ in range(8)]
        assert vocabulary.decode(np.array(ids, subwords.ID).tobytes()) == vocabulary.library.decode(ids)
