"""Jobs called twice on one folder."""

from adlens.plans import jobs


def test_first_result_survives_a_second_call(spark, data_dir, tmp_path):
    first = jobs.ingest_ad_events(spark, data_dir, str(tmp_path))
    second = jobs.ingest_ad_events(spark, data_dir, str(tmp_path))
    assert first.count() == second.count() > 0
