"""Near-duplicate documents and vectors against brute-force versions."""

import random

import numpy as np
import pytest

from adlens.llm import embedding_dedup, near_dedup


def _components(ids, linked):
    lowest = dict(zip(range(len(ids)), ids, strict=True))
    for _ in ids:
        for i in range(len(ids)):
            for j in range(len(ids)):
                if linked(i, j) and lowest[j] < lowest[i]:
                    lowest[i] = lowest[j]
    return lowest


def _shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    texts = [None, "", " \n\t ", "one", "One", "two words", "x" * 3_000_000, " "]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 300))
        for _ in range(5):  # edited copies, from near to far
            copy = list(base)
            for _ in range(rng.randint(0, len(copy) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[-3:]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), shingle_words=4)
    sets = [_shingles(t, 4) for t in texts]
    near = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    lowest = _components(range(len(texts)), near)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        (i, len(sets[i]), lowest[i], lowest[i] == i) for i in range(len(texts))}


def test_repeated_and_missing_ids_keep_one_document_of_a_group(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "alone"), (3, None), (3, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "alone"), (1, text), (3, ""), (3, "other words here")]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cell_rows", [embedding_dedup.CELL_ROWS, 5])  # with 5, cells are compared in several tasks
def test_vectors_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(2)
    vectors, labels = [], []
    for _ in range(30):
        base = rng.normal(size=16)
        for _ in range(4):
            vectors.append((base + rng.normal(size=16) * rng.choice([0.02, 0.15, 0.2])).tolist())
            labels.append(int(rng.integers(2)))
    vectors += [vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [], vectors[1]]
    labels += [labels[0], 0, 0, 0, 1, 1, None]
    rows = [(i, v, g) for i, (v, g) in enumerate(zip(vectors, labels, strict=True))]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    sound = [g is not None and bool(v) and None not in v and np.isfinite(v).all() and any(v) for v, g in zip(vectors, labels, strict=True)]

    def near(i, j):
        if i == j or not (sound[i] and sound[j]) or labels[i] != labels[j]:
            return False
        a, b = np.array(vectors[i]), np.array(vectors[j])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98

    lowest = _components(range(len(rows)), near)
    links = [sum(near(i, j) for j in range(len(rows))) for i in range(len(rows))]
    assert sum(links) > 0
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(i, links[i], lowest[i]) for i in range(len(rows))}
