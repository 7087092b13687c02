"""The deduplicating ingest stream against batch ingest, over files arriving one per micro-batch."""

import datetime as dt

from adlens import schemas
from adlens.operators import ingest
from adlens.streaming import events

T = dt.datetime

# Made-up arrivals: event 1 is resent a day later in the third file, event 2 repeats
# inside the first file, event 4 has an impossible date and event 5 an unknown type.
FILES = [
    [(1, 10, "u1", "2025-03-01 10:00:00", None, "Click", T(2025, 3, 1, 10, 5)),
     (2, 11, "U2", "2025-03-01 11:00:00", None, "Impression", T(2025, 3, 1, 11, 1)),
     (2, 11, "U2", "2025-03-01 11:00:00", None, "Impression", T(2025, 3, 1, 11, 1))],
    [(3, 10, "U3", "2025-03-02 08:00:00", None, "purchase", T(2025, 3, 2, 8, 0)),
     (4, 12, "U3", "2025-02-30 08:00:00", None, "Like", T(2025, 3, 2, 8, 1))],
    [(1, 10, "U1", "2025-03-01 10:00:00", None, "Click", T(2025, 3, 2, 9, 0)),
     (5, 12, "U4", "2025-03-02 09:30:00", None, "View", T(2025, 3, 2, 9, 30)),
     (6, 13, None, "2025-03-02 09:31:00", None, "Share", T(2025, 3, 2, 9, 31))],
]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ingest.CLEAN_COLUMNS).collect())


def test_stream_matches_batch_ingest_and_restarts_cleanly(spark, tmp_path):
    source = tmp_path / "arrivals"
    frames = [spark.createDataFrame(rows, schemas.INPUTS["ad_events"]) for rows in FILES]
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(str(source / f"part={i}"))
    clean, rejects, ck = (str(tmp_path / n) for n in ("clean", "rejects", "ck"))

    def run():
        q = events.dedup_stream(spark, f"{source}/part=*", clean, rejects, ck, max_files_per_trigger=1)
        q.awaitTermination()
        return q

    q = run()
    assert len(q.recentProgress) >= 3
    every = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = _rows(ingest.ingest_ad_events(every))
    got = _rows(events.clean_table(spark, clean))
    assert got == want
    assert [r[0] for r in got] == [1, 2, 3, 6]
    assert sorted(r["event_id"] for r in spark.read.parquet(rejects).collect()) == [4, 5]

    run()
    assert _rows(events.clean_table(spark, clean)) == want


def test_replayed_batch_is_not_counted_again_downstream(spark, tmp_path):
    clean, rejects, out, ck = (str(tmp_path / n) for n in ("clean", "rejects", "rates", "ck"))
    batch = spark.createDataFrame(FILES[0] + FILES[1], schemas.INPUTS["ad_events"])
    write = events.dedup_batch_writer(clean, rejects)
    totals = []
    for _ in range(2):  # the second call replays the first
        write(batch, 0)
        events.ad_rates_stream(spark, clean, out, ck).awaitTermination()
        totals.append(sorted(tuple(r) for r in spark.read.parquet(out).collect()))
    assert totals[0] == totals[1]
    assert sum(r[1] for r in totals[0]) == 3


def test_hour_windows_are_clock_hours_in_any_session_zone(spark, tmp_path):
    clean, rejects, out, ck = (str(tmp_path / n) for n in ("clean", "rejects", "hours", "ck"))
    # 02:30 on this day doesn't exist in Berlin, where clocks jump from 2 to 3.
    row = (1, 10, "u1", "2025-03-30 02:30:00", None, "Click", T(2025, 3, 30, 3, 0))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        events.dedup_batch_writer(clean, rejects)(spark.createDataFrame([row], schemas.INPUTS["ad_events"]), 0)
        events.hourly_funnel_stream(spark, clean, out, ck).awaitTermination()
        assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(10, T(2025, 3, 30, 2, 0), 1, 1, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
