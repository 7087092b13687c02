"""Benchmark passages in documents against a search window by window."""

import random
import re

from adlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(text, items, window=10):
    words, hit, found = _words(text), set(), set()
    for key, item in items:
        parts = _words(item)
        size = min(window, len(parts))
        wanted = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(key))
    return len(words), len(hit), sorted(found)


def test_passages_match_a_search_of_every_window(spark):
    rng = random.Random(3)
    few = ["a", "b", "É", "é", "7"]  # made-up words; so few that windows repeat and hashes tie
    many = [f"word{i}" for i in range(500)]
    text = lambda words, n: " ".join(rng.choices(words, k=n))
    items = [(i, text(rng.choice([few, many]), n)) for i, n in enumerate([60, 40, 12, 10, 9, 5, 3, 1, 30, 30])]
    items += [(10, None), (11, " .-"), (2, items[2][1]), (None, text(many, 20)), (12, items[0][1]), (13, "Word1, WORD2; word3!")]
    texts = [None, "", "...", "a", "x" * 2_000_000, text(few, 400), "word1 word2-word3"]
    for _ in range(80):
        words = _words(rng.choice(items[:10])[1])
        at = rng.randrange(len(words))
        texts.append(" ".join([text(many, rng.randint(0, 20)), *words[at:at + rng.randint(1, 25)], text(many, rng.randint(0, 20))]))
    texts += texts[-2:]
    docs = spark.createDataFrame([(i % 80, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [(k, t) for k, t in items if k is not None]
    found = decontamination.find_benchmark_passages(docs, bench).collect()
    expected = [(i % 80, *_expected(t, known)) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)
    assert any(hit for _, _, hit, _ in expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_benchmark_passages(docs, none).collect()] == [(1, 3, 0, [], [])]
    assert decontamination.find_benchmark_passages(docs.limit(0), none).count() == 0
