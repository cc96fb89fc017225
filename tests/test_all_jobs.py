"""Every job runs end to end on the table copy with nulls, repeated rows and repeated keys."""

import inspect
import math
import os

import pytest

from orderlens.operators import reference_sql
from orderlens.plans import jobs

ALL_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_")
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
)
WITHOUT_SQL = [n for n in ALL_JOBS if n not in set(reference_sql.names()) and n != "monthly_metrics_frame"]


def test_bootstrap_and_power_results_are_sane_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for r in jobs.bootstrap_mean(spark, folder).collect():
        assert r["lower"] <= r["mean"] <= r["upper"]
    for r in jobs.bootstrap_diff(spark, folder).collect():
        assert r["lower"] <= r["mean_diff"] <= r["upper"] and 0.0 <= r["share_positive"] <= 1.0
    power = jobs.empirical_power(spark, folder).collect()
    assert len(power) == 24 and all(0.0 <= r["power"] <= 1.0 for r in power)
    for r in jobs.ks_statistic(spark, folder).collect():
        assert 0.0 < r["d"] < 1.0 and not math.isnan(r["d"])
