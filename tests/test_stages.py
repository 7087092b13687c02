"""Stages that read what an earlier stage wrote."""

import pytest

STAMP = "20300101_0000"


def test_outputs_of_two_datasets_stay_apart(spark, data_dir):
    from adlens.plans.jobs import _out
    assert _out(spark, None, data_dir) == _out(spark, None, data_dir + "/") != _out(spark, None, data_dir + "/other")
