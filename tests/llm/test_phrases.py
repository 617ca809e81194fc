"""Collocations against brute force on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from drawlab.llm import phrases


def brute_force(rows, longest, most):
    texts = {}
    for lang, text in rows:
        texts.setdefault("und" if lang is None else lang, []).append(text or "")
    want = []
    for lang, own in texts.items():
        counts = Counter()
        for text in own:
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
        total = sum(v for p, v in counts.items() if len(p) == 1)
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 50 * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            want.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(want)


def made(seed):
    draw = random.Random(seed)
    words = ["The", "of", "new", "york", "city", "é", "École", "x", "y\x0cz", "don't", "日本", "a\x00b"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n", ","]) for _ in range(draw.randrange(60)))
        rows.append((draw.choice(["en", "fr", None]), text + draw.choice(["", " new york city", " NEW york"])))
    return rows + [("en", None), ("en", ""), ("xx", "one two"), ("yy", "")] + rows[:5]


def test_equal_to_brute_force(spark, monkeypatch):
    for longest, chunk in ((3, 8_000_000), (4, 500)):
        monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
        rows = made(longest)
        docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
        got = phrases.collocations(docs, longest=longest, most=50)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, longest, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 16)
    random = np.random.default_rng(2)
    left, right = (np.minimum(random.geometric(0.02, 5000), 400) for _ in range(2))
    got = {(a, b): n for a, b, n in zip(*(x.tolist() for x in phrases.count_pairs(left, right)))}
    assert got == Counter(zip(left.tolist(), right.tolist()))
