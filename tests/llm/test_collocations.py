"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from adlens.llm import collocations


def _expected(rows, least, most, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for n in range(1, min(longest, len(words) - i) + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in hidden:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_phrases_match_counts_of_every_run(spark):
    rng = random.Random(4)
    words = ["la", "La", "le", "été", "Été", "x y", "to", "be", "or", "not"]  # made-up text of few words
    fixed = ["new york city", "to be or not to be", "once upon a time there was", "a a a a a a"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]) for p in parts)
        rows.append((["en", "fr", None, "und"][i % 4], text))
    rows += [("en", None), (None, None), ("de", ""), ("de", " , "), ("en", "word " * 100_000), *rows[:5]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    for least, most in ((20, 2000), (3, 50)):
        found = collocations.mine_collocations(docs, least=least, most=most)
        assert sorted(map(tuple, found.collect())) == _expected(rows, least, most)


def test_scores_beyond_64_bits_are_exact(spark):
    nodes = spark.createDataFrame([(10**12, 10**13, 10**7 + 1, 10**7 + 3)], "a long, n long, l long, r long")
    assert nodes.select(collocations.association("a", "n", "l", "r")).first()[0] == 1000 * 10**25 // ((10**7 + 1) * (10**7 + 3))


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
