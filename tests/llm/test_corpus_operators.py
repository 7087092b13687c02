"""Archives, packing, mixing and URL rules: round trips and exact accounts on small made-up rows."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from adlens.llm import mixing, packing, url_filters, warc


def test_archives_round_trip_across_byte_ranges(spark, tmp_path):
    rng = random.Random(1)
    # Incompressible payloads full of gzip's opening bytes, so that members hold false starts.
    noise = lambda n: "".join(chr(rng.choice([0x1F, 0x8B, 8, 0x20AC, *range(32, 127)])) for _ in range(n))
    rows = [(i, f"http://a.example/{i}\r\nx", noise(rng.randint(0, 4000))) for i in range(80)]
    rows += [(100, None, None), (101, "u", ""), (102, "u", rows[0][2] + "y" * 100), (99, "u", rows[0][2] + "y" * 100),
             (None, "u", "z" * 200), (103, "u", "small"), (104, "u", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.plan_records(pages).coalesce(2), str(tmp_path / "archives"), level=0)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k, v in zip(before, ("5000", "0"), strict=True):
        spark.conf.set(k, v)
    try:
        found = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    stored = sorted((r.record_id, bytes(r.payload).decode()) for r in found if r.record_type == "response")
    assert stored == sorted((f"<urn:page:{'' if i is None else i}>", html or "") for i, _, html in rows if i != 102)
    again = [r for r in found if r.record_type == "revisit"]
    assert [(r.record_id, r.refers_to) for r in again] == [("<urn:page:102>", "<urn:page:99>")]
    assert again[0].payload_digest == "sha256:" + hashlib.sha256(rows[-4][2].encode()).hexdigest()


def test_a_member_cut_at_a_range_border_is_mended(spark):
    record = warc._member({"id": "1", "url": "u", "payload": b"abc" + warc.MAGIC + b"def" * 9, "digest": "d", "refers_to": None}, "d", 0) + b"\0"
    first, second = record[3:].split(warc.MAGIC)
    import pyarrow as pa
    batches = [pa.RecordBatch.from_pydict({"path": ["f"] * 3, "block": [0, 0, 50], "data": [b"", first, second]})]
    assert list(warc._records(warc._members(iter(batches), False))) == []
    import pandas as pd
    parts = pd.DataFrame(list(warc._members(iter(batches), True)), columns=["path", "block", "place", "opens", "data"])
    assert warc._mend(parts)["payload"].tolist() == [b"abc" + warc.MAGIC + b"def" * 9]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packing_loses_no_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = [None, "", "  two  blanks \n\n and more  x <|endoftext|>", "é" * 5000, " " * 3000]
    texts += [" ".join(rng.choices(["the", "cat's", "42", "häuser", "\n", "x!?"], k=rng.randint(1, 900))) for _ in range(60)]
    texts += ["same words here " * 40] * 30
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, window=256).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.tokens) == p.length and p.start == len(docs.setdefault(p.doc_id, []))
        docs[p.doc_id] += p.tokens
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert [docs[i] for i in range(len(texts))] == [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    totals = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        totals.append(at)
    assert max(totals) == 256 and all(t & (t - 1) == 0 for t in totals) and len([t for t in totals if t < 256]) <= 8


def test_best_fill_matches_every_combination():
    counts, room = {5: 2, 7: 1, 9: 3}, 31
    sums = {a * 5 + b * 7 + c * 9 for a in range(3) for b in range(2) for c in range(4)}
    taken = packing.best_fill(counts, room)
    assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)
    assert all(k <= counts[n] for n, k in taken.items())


def test_mixing_reaches_targets(spark):
    rows = [(i, "word " * (1 + i % 50), ["a", "b", None, "c"][min(i % 7, 3)]) for i in range(4000)]
    rows += [(9000, None, "a"), (9001, "", "d"), (9002, "x y", "é")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(1.5 * found["size"].sum()) and (by["target"] <= 2 * by["size"]).all()
    assert ((by["taken"] - by["target"]).abs() <= 50).all()


def test_url_rules(spark):
    urls = {"http://X.Example.NET/en/a?b": "example.net/en/", "https://a.net/x": "net/", "http://a.net": None, "a.net/x": None, None: None,
            "http://notexample.com/de/": None, "http://example.com/de/1#x": "example.com/de/", "http://b.org/fr/": "org/fr/",
            "http://a.com/ads/1": "ads", "http://a.com/roads/1": None, "http://a.com\n/x?http://b.net/": None}
    rules = url_filters.site_rules(spark, url_filters.SITES).unionByName(url_filters.word_rules(spark, url_filters.UNWANTED))
    pages = spark.createDataFrame([(u, "x") for u in urls] * 2, "url string, host string")
    found = url_filters.filter_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls) and {r.url: r.rule for r in found} == urls
    assert {r.host for r in found if r.rule == "example.net/en/"} == {"x.example.net"}


def test_word_rules_hold_in_capitals_and_site_rules_do_not(spark):
    urls = {"http://a.xyz/Ads/1": "ads", "http://a.xyz/x/CASINO": "casino", "http://a.xyz/Loads/1": None, "http://example.com/DE/": None}
    rules = url_filters.site_rules(spark, url_filters.SITES).unionByName(url_filters.word_rules(spark, url_filters.UNWANTED))
    found = url_filters.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: r.rule for r in found} == urls
