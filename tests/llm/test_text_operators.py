"""Text operators against brute force on small made-up rows, odd ones included."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from drawlab.llm import language, licenses, mixing, packing, toxicity
from drawlab.llm.extraction import extract_text, main_text, parse
from drawlab.llm.language import BACKOFF, score_documents
from drawlab.llm.near_text import near_duplicates
from drawlab.llm.toolcalls import link_tool_calls

DOCS = "doc_id long, text string, source string, kept string, mix int"


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label, [len(s) for s in sets]


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(1)
    base = [str(x) for x in random.integers(0, 10**6, 300)]
    texts = [None, "", " \t", "one", "ONE", "two words", "é É"]
    for changes in [0, 1, 2, 3, 5, 8, 12, 16, 20] * 4:
        copy = list(base)
        for at in random.integers(0, 300, changes):
            copy[at] = "x" + str(random.integers(10**6))
        texts.append(" ".join(copy))
    texts += [" ".join(base).upper(), " ".join(base[:40] * 400)]
    rows = [(i, t, "s", "clash", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=4).collect()}
    label, sizes = brute_components(texts, 4, 80)
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].kept for i in range(len(texts))] == [x == i for i, x in enumerate(label)]


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c", None, None, None), (3, "a b c", None, None, None), (3, "a b c", None, None, None)]
    assert [r.kept for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()] == [True] * 3


def test_shares_stop_at_the_cap_and_flow_moves_words_between_sources():
    assert mixing.share_targets([10, 90], [3, 1], 3) == [30, 70]
    assert mixing.share_targets([0, 0], [1, 2], 3) == [0, 0]
    # The shared pattern must serve the second source, as the first has words of its own.
    flow = mixing.route([10, 10], [[0], [0, 1]], [10, 10], 3)
    assert flow[0][0] == 10 and flow[1].get(1) == 10 and not flow[1].get(0)
    # Repeats start only when nothing unread is left.
    assert mixing.route([10, 10], [[0], [0]], [25], 3) in ([{0: 15}, {0: 10}], [{0: 10}, {0: 15}])


def test_many_sources_are_mixed(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 5 as int)) as text", "concat('s', id % 20000) as source")
    mixed = mixing.mix_sources(docs, F.array("source"), lambda s: [1.0 + i % 3 for i in range(len(s))]).select("doc_id", "mix.*")
    total = mixed.agg(F.count("*"), F.sum("size"), F.sum("taken"), F.max("uses"), F.countDistinct("source")).first()
    assert total[0] == 40_000 and total[3] <= 3 and total[4] == 20_000
    assert abs(total[2] - total[1]) < 0.1 * total[1]


def test_mix_meets_targets_with_whole_documents(spark):
    random = np.random.default_rng(2)
    rows = [(i, " ".join("w" * (1 + i % 3) for _ in range(int(random.integers(0, 60)))), ["a", "b", None][int(i % 7 > 3) + int(i % 7 > 5)], "x", 1) for i in range(600)]
    rows += [(None, None, "a", None, None), (5, "dup", "b", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, F.array("source"), lambda s: [1.0 + i for i in range(len(s))])
    assert mixed.columns == ["doc_id", "text", "source", "kept", "mix"] and mixed.count() == len(rows)
    for r in mixed.groupBy("mix.source").agg(F.sum("mix.taken").alias("taken"), F.first("mix.target").alias("target"), F.max("mix.uses").alias("uses")).collect():
        assert abs(r.taken - r.target) <= 3 and r.uses <= 3
    assert mixing.mix_sources(docs.limit(0), F.array("source"), lambda s: [1.0] * len(s)).count() == 0


def test_packing_holds_every_word_once(spark):
    lengths = [None, 0, 1, 5, 5, 8, 9, 17, 40, 3, 3, 2, 7, 16]
    rows = spark.createDataFrame([(i % 12, n) for i, n in enumerate(lengths)], "doc_id long, n long")
    got = packing.pack_documents(rows, F.col("n"), capacities=(4, 8, 16), overhead=1).toPandas()
    assert got["words"].sum() == sum(n or 0 for n in lengths)
    bins = got.dropna(subset=["sequence_id"]).groupby("sequence_id").agg(capacity=("capacity", "first"), words=("words", "sum"))
    assert (bins["words"] <= bins["capacity"]).all() and set(bins["capacity"]) <= {4, 8, 16}
    assert not ((bins["words"] <= 8) & (bins["capacity"] == 16)).any()  # cut down to the contents


def test_toxicity_learns_words_and_their_disguises():
    # Made-up sentences; the insult stands for any word that only toxic texts hold.
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdefghilmnorstu"), 6)) for _ in range(400)]
    texts = [" ".join(random.choice(words, 30)) for _ in range(400)]
    toxic = np.arange(400) % 5 == 0
    texts = [f"{t} you blockhead {t}" if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.fit(texts, toxic)
    asked = ["A Blockhead!", "a b.l.o.c.k.h.e.a.d", "a blockkhead", " ".join(words[:50]), "", None]
    assert (model.score(pa.array(asked)) >= 0.5).tolist() == [True, True, True, False, False, False]
    assert toxicity.fit(["a", "b"], np.array([0, 0])).score(pa.array(["c"]))[0] < 0.5


@pytest.mark.parametrize("labels", [[], [(99, 1)], [(1, 1)], [(1, None), (2, 7)]])
def test_corpus_keeps_all_documents_without_usable_labels(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "s", "x", 1) for i, t in enumerate(["a clean text", "another", "", None])], DOCS)
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 4


def test_license_places_and_suppression():
    found = licenses.scan("Under the MIT-license; under the mit license. GNU Lesser General Public License v3")
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (2, 0, 4, ["mit"])
    assert found["labels"] == ["lgpl-3", "mit"]  # the shorter names within are suppressed
    assert licenses.scan(None)["n_words"] == 0 and licenses.scan("permitted")["labels"] == []
    assert 200 < len(licenses.rules()) < 1000


def phrases(parsed):
    """The texts that a parsed pattern matches, with one character for each set."""
    out = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                more = [chr(value)]
            case "IN":
                more = [chr(value[0][1]) if str(value[0][0]) == "LITERAL" else "1"]
            case "BRANCH":
                more = [x for branch in value[1] for x in phrases(branch)]
            case "SUBPATTERN":
                more = phrases(value[-1])
            case "MAX_REPEAT":
                more = [""] * (value[0] == 0) + phrases(value[2])
        out = [a + b for a in out for b in more]
    return out


def test_every_license_name_passes_the_keyword_tests():
    named = [(label, name) for label, _, name in licenses.LICENSES] + [(label, name) for label, _, _, name in licenses.NOTICES]
    missed = [(label, x) for label, name in named for x in phrases(re._parser.parse(name)) if label not in licenses.scan(x)["labels"]]
    assert not missed
    short = {"AGPLv3": "agpl-3", "GPLv3": "gpl-3", "GPL-2.0-only": "gpl-2", "GNU GPL": "gpl", "LGPL": "lgpl", "LGPLv2.1+": "lgpl-2.1", "PSF license": "python"}
    assert {x: licenses.scan(x)["labels"] for x in short} == {x: [label] for x, label in short.items()}


def test_sentences_of_license_texts():
    opening = "Permission is hereby granted, free of charge, to any person obtaining a copy\n of this software and associated files"
    assert licenses.scan(opening)["labels"] == ["mit"]
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    assert licenses.scan(bsd)["labels"] == ["bsd"]
    free = licenses.scan("This is free and unencumbered software released into the public domain.")
    assert free["labels"] == ["unlicense"] and free["detections"][0]["end"] == 11


def test_detections_equal_a_comparison_with_every_earlier_span():
    random = np.random.default_rng(4)
    names = ["GNU GPL", "licensed under the", "Lesser General Public License", "v3", "MIT license", "cc by nc", "nd", "word", "\u00e9t\u00e9", "BSD license"]
    for _ in range(40):
        text = " ".join(random.choice(names, 30))
        words = text.lower().split()
        line, kept = f" {' '.join(words)} ", []
        for rule in licenses.rules():
            for m in rule.pattern.finditer(line) if rule.keyword in line else ():
                if not any(a <= m.start() and m.end() <= b for a, b, _ in kept):
                    kept.append((m.start(), m.end(), rule))
        want = [(r.label, line.count(" ", 0, a) - 1, line.count(" ", 0, b)) for a, b, r in kept]
        assert sorted((d["label"], d["start"], d["end"]) for d in licenses.scan(text)["detections"]) == sorted(want)


def test_page_text_without_template(spark):
    page = "<nav>menu</nav><article><h1>T &amp; {0}</h1><p>One <b>bo</b>ld<br>two {0}<p>three&nbsp;4<p>Read our terms</p></article><script>'<p>'</script>"
    assert main_text(parse(page.format(1))) == "T & 1\nOne bold two 1\nthree 4\nRead our terms"
    rows = [(i, f"http://a.example/{i}", page.format(i), "x") for i in range(12)] + [(12, None, None, "x"), (13, "http://b.example/", page.format(9), "x")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[3] == "T & 3\nOne bold two 3" and got[12] == "" and got[13].endswith("Read our terms")


def test_copied_article_is_no_template(spark):
    page = "<html><body><p>Menu {1}</p><article><p>Story {0}</p><p>Read our terms</p></article></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format("copied" if i < 20 else i, i % 2)) for i in range(32)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(20)} == {"Story copied"} and got[25] == "Story 25"


def test_language_scores_back_off(spark):
    rows = [(i, t, None, None, None) for i, t in enumerate(["a b a b", "a b c", "b a", "", None, "z"] * 3)]
    got = score_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows) and all((r.mean_log_score is None) == (r.n_words == 0) for r in got)
    assert all(r.log_score <= 0 for r in got) and 0 < BACKOFF < 1
    assert score_documents(spark.createDataFrame([], DOCS)).count() == 0


def brute_language_scores(texts, order):
    """Every text against the n-gram counts of all others."""
    runs = lambda words, n: Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    split, out = [(t or "").split() for t in texts], []
    for own, words in enumerate(split):
        counts = Counter()
        for other, theirs in enumerate(split):
            for n in range(1, order + 1) if other != own else ():
                counts += runs(theirs, n)
        whole, total = sum(c for gram, c in counts.items() if len(gram) == 1), 0.0
        for at in range(len(words)):
            grams = [tuple(words[at - n + 1 : at + 1]) for n in range(min(order, at + 1), 0, -1)]
            used = next((i for i, gram in enumerate(grams) if counts[gram]), len(grams) - 1)
            below = counts[grams[used][:-1]] if len(grams[used]) > 1 else max(whole, 1)
            total += used * np.log(BACKOFF) + np.log(max(counts[grams[used]], 0.5) / below)
        out.append(total)
    return out


def test_language_scores_count_all_other_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "CHUNK_BYTES", 60)
    random = np.random.default_rng(4)
    texts = [" ".join(random.choice(list("abcde"), int(n))) for n in random.integers(0, 12, 30)]
    texts += ["only here twice", "only here twice", "never seen", None]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r.log_score for r in score_documents(spark.createDataFrame(rows, DOCS), order=2).collect()}
    assert np.allclose([got[i] for i in range(len(texts))], brute_language_scores(texts, 2))
    assert got[30] == got[31]
    got = {r.doc_id: r.log_score for r in score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert np.allclose([got[i] for i in range(len(texts))], brute_language_scores(texts, 3))


def test_tool_calls_link_in_order(spark):
    # Calls made up for this test.
    calls = spark.createDataFrame(
        [(1, 1, "a", "f", '{"y": 1.5, "x": {"b": 1, "a": [1, 2]}}', None), (1, 2, "b", "f", '{"x":{}}', ["a", "gone"]), (1, 3, "c", "f", "no", ["b"]),
         (2, 1, "a", "f", "{}", ["b"]), (2, 2, "b", "f", "{}", ["a"]), (3, 1, "a", "f", '{"x":1}', []), (3, 1, "a", "f", '{"x":1}', []), (None, 1, "a", "f", "{}", [])],
        "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 'say "hi"'), (1, "x", None)], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("f", "x", "object", True), ("f", "y", "number", False)], "tool string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "no result"), (1, "c"): (2, "bad json"), (1, "x"): (None, "no call"),
        (2, "a"): (None, "cycle"), (2, "b"): (None, "cycle"), (3, "a"): (0, "wrong type")}
    assert got[1, "a"].message == '{"arguments":{"x":{"a":[1,2],"b":1},"y":1.5},"content":"say \\"hi\\"","id":"a","name":"f"}'
