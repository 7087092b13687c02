"""Monthly loads: copies across months, restated dates, repeated and stopped loads."""

from datetime import date, datetime

import pytest

from adlens.plans import loads
from adlens.schemas import INPUTS
from adlens.sources.versions import read_parts


def _raw(spark, *rows):
    """Made-up raw events: (event_id, event_time, event_type, arrival)."""
    columns = {"event_id": 0, "event_time": 1, "event_type": 2, "ingested_at": 3}
    return spark.createDataFrame([tuple(r[columns[f.name]] if f.name in columns else None for f in INPUTS["ad_events"]) for r in rows],
                                 INPUTS["ad_events"])


def _days(spark, store):
    return sorted(tuple(r) for r in read_parts(spark, store, "days", loads.DAYS).collect())


def test_loads_add_restate_and_repeat(spark, tmp_path):
    store, march, april = str(tmp_path / "store"), date(2025, 3, 1), date(2025, 4, 1)
    raw = _raw(spark, (1, "2025-03-31 10:00:00", "Click", datetime(2025, 3, 31, 11)), (2, "2025-03-31 10:00:00", "bad", datetime(2025, 3, 31, 11)),
               (1, "2025-03-31 10:00:00", "Purchase", datetime(2025, 4, 1, 0)),  # a later copy changes nothing
               (2, "2025-03-31 12:00:00", "Purchase", datetime(2025, 4, 1, 1)),  # its first arrival wasn't valid
               (3, "2025-04-02 00:00:00", "Like", datetime(2025, 4, 30, 23, 59)), (3, "2025-04-02 00:00:00", "Like", datetime(2025, 4, 30, 23, 59)))
    loads.load_month(raw, march, store)
    first = [(march, date(2025, 3, 31), 1, 1, 1, 0, False)]
    assert _days(spark, store) == first
    both = [*first, (april, date(2025, 3, 31), 1, 2, 2, 1, True), (april, date(2025, 4, 2), 1, 1, 0, 0, False)]
    for month in (april, april, march):
        loads.load_month(raw, month, store)
        assert _days(spark, store) == both
    events = read_parts(spark, store, "events", loads.CLEAN)
    assert sorted((r.event_id, r.event_type) for r in events.collect()) == [(1, "Click"), (2, "Purchase"), (3, "Like")]


def test_a_stopped_load_changes_nothing(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    raw = _raw(spark, (1, "2025-03-05 10:00:00", "Click", datetime(2025, 3, 5, 11)))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(loads, "_restated_days", stop)
        with pytest.raises(RuntimeError):
            loads.load_month(raw, date(2025, 3, 1), store)
    assert _days(spark, store) == [] and read_parts(spark, store, "events", loads.CLEAN).count() == 0
    loads.load_month(raw, date(2025, 3, 1), store)
    assert read_parts(spark, store, "events", loads.CLEAN).count() == 1


def test_later_runs_read_only_new_months(spark, data_dir, tmp_path):
    whole = sorted(loads.incremental_event_load(spark, data_dir, out=str(tmp_path)).collect())
    again = sorted(loads.incremental_event_load(spark, data_dir, since=date(2025, 8, 20), out=str(tmp_path)).collect())
    assert again == whole and len({r.load_month for r in whole}) > 5
