"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

from adlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def _ranked(docs, queries, most):
    counts = [(key, Counter(_terms(text))) for key, text in docs]
    size, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders, out = Counter(t for _, c in counts for t in c), []
    for query in {k for k, _ in queries if k is not None}:
        asked = {t for k, text in queries if k == query for t in _terms(text)} & set(holders)
        scored = []
        for key, c in counts:
            m = 50 + 50 * sum(c.values()) * size // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score > 0 and key is not None:
                scored.append((-score, key))
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_ranks_match_scores_of_every_document(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"t{i}" for i in range(300)] + ["Été", "été", "ÉTÉ", "The", "the"]  # made-up words, a few of them common
    text = lambda n: " ".join(rng.choices(words, [1 / (i % 300 + 1) for i in range(len(words))], k=n))
    docs = [(i, text(int(rng.paretovariate(0.8) * 5) % 3000)) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "-- ."), (903, docs[0][1]), (3, docs[3][1]), (None, text(50)), (904, "long " * 300_000)]
    queries = [(i, text(rng.randint(1, 30))) for i in range(25)] + [(25, None), (26, "unseen"), (1, "t7 more"), (None, "t1"), (27, "long")]
    table = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 100)  # several blocks of queries
    found = lexical_search.rank_documents(table, asked, most=20)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, queries, 20)


def test_empty_tables(spark):
    docs, asked = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0
