"""CSV sources, versioned tables and keyed merges."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlens import schemas
from adlens.plans import jobs, sources
from adlens.sources import versions


def test_csv_sources_come_back_unchanged(spark, tmp_path):
    # Made-up rows with everything that CSV can lose.
    odd = ["plain", "", None, " outer blanks\t", 'a "quoted" word', "a,b", "two\nlines", "cr\rlf\r\n", '""', "名前 é", "\\", "\\\"", "null"]
    rows = {
        "campaigns": [(i, t, date(2025, 3, 1), None, 30, Decimal("12.50")) for i, t in enumerate(odd)],
        "ads": [(1, 2, "FeedSpace", "Image", "All", "All", "")],
        "users": [("U1", None, 31, "", "JP", datetime(2025, 3, 1, 2, 3, 4, 56)), ("U1", "", None, None, None, None)],
        "ad_events": [(2**60, None, "u1 ", "2025-03-01 00:00:00", None, "Click", datetime(2025, 3, 1))] * 2}
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else (
        v.isoformat(" ", "microseconds") if isinstance(v, datetime) else str(v))
    for name, table in rows.items():
        lines = [",".join(schemas.INPUTS[name].names), *[",".join(map(field, r)) for r in table]]
        (tmp_path / f"{name}.csv").write_bytes("".join(line + "\n" for line in lines).encode())
    for _ in range(2):  # a rerun replaces the tables
        report = {(r.source, r.column): tuple(r)[2:] for r in sources.load_csv_sources(spark, str(tmp_path), prefix="csv_").collect()}
    for name, table in rows.items():
        found = spark.table(f"csv_{name}")
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, table))
        assert [f.dataType for f in found.schema] == [f.dataType for f in schemas.INPUTS[name]]
    texts = sorted(t for t in odd if t is not None)
    assert report["campaigns", "name"] == (13, 12, 12, texts[0], texts[-1])
    assert report["campaigns", "total_budget"] == (13, 13, 1, "12.50", "12.50")
    assert report["campaigns", "end_date"] == (13, 0, 0, None, None)
    assert report["users", "registered_at"] == (2, 1, 1, "2025-03-01 02:03:04.000056", "2025-03-01 02:03:04.000056")
    assert report["ad_events", "event_id"] == (2, 2, 1, str(2**60), str(2**60))


def test_an_earlier_version_stays_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.read_version(spark, path)
    first = versions.write_version(spark.range(3), path)
    second = versions.write_version(spark.range(5), path)
    assert (first.count(), second.count(), versions.read_version(spark, path).count()) == (3, 5, 5)


def test_merges_rewrite_only_touched_buckets(spark, tmp_path):
    path = str(tmp_path / "totals")
    combine = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    versions.merge_rows(spark.range(200).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n")), path, "k", combine, 16)
    before = versions.current_manifest(spark, path)["folders"]
    one = spark.createDataFrame([(7, 5), (7, 1)], "k long, n long")
    merged = {r.k: r.n for r in versions.merge_rows(one, path, "k", combine).collect()}
    after = versions.current_manifest(spark, path)["folders"]
    assert merged == {k: 7 if k == 7 else 1 for k in range(200)}
    assert sum(before[b] != after[b] for b in before) == 1
    assert versions.merge_rows(one.limit(0), path, "k", combine).count() == 200


def test_user_feeds_merge_in_any_order_and_parts(spark, tmp_path):
    rng = random.Random(9)
    pick = lambda *values: rng.choice(values)
    rows = [(pick("U1", "u2 ", "U3", "", None, "U4"), pick("Male", None), pick(30, 31, None), pick("chess", None), pick("JP", None, "chess"),
             datetime(2025, 1, pick(1, 2, 3))) for _ in range(300)]
    users = {"all": rows, "one": rows[:150], "two": rows[150:]}
    for name, part in users.items():
        spark.createDataFrame(part, schemas.INPUTS["users"]).write.parquet(f"{tmp_path}/{name}/users.parquet")
    merge = lambda out, *feeds: [sorted(jobs.users_latest(spark, f"{tmp_path}/{f}", f"{tmp_path}/{out}").collect(), key=str) for f in feeds][-1]
    whole = merge("a", "all")
    assert whole == merge("a", "all") == merge("b", "one", "two") == merge("c", "two", "one", "one")
    versions_of = {r.user_id: r.versions for r in whole}
    assert versions_of == {u: len({(r[1:]) for r in rows if r[0] and r[0].strip().upper() == u}) for u in ("U1", "U2", "U3", "U4")}
