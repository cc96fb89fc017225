"""Results do not depend on how the raw inputs are partitioned."""

import math
import os

import numpy as np

from orderlens.operators import curate, metrics, quantiles, retention
from orderlens.sources.raw import read_raw_tables
from orderlens.testing import frames_match


def _repartitioned(raw, n):
    return type(raw)(**{k: getattr(raw, k).repartition(n) for k in raw.__dataclass_fields__})


def test_curated_metrics_ignore_partitioning(spark, sf001):
    raw = read_raw_tables(spark, sf001)
    results = []
    for n in (1, 7):
        orders = curate.build_orders(_repartitioned(raw, n))
        customers = curate.build_customers(orders)
        win = curate.clip_to_window(orders)
        results.append(
            (
                metrics.monthly_metrics(win).toPandas(),
                retention.cohort_retention(orders, customers).toPandas(),
                retention.time_to_second_order(orders).toPandas(),
            )
        )
    for a, b in zip(*results):
        ok, msg = frames_match(a, b, rel=1e-9)
        assert ok, msg


def test_approximate_quantiles_stay_within_the_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    raw = read_raw_tables(spark, folder)
    delivered = curate.build_orders(raw).filter("is_delivered AND delivery_days IS NOT NULL")
    vals = np.sort(np.array([r[0] for r in delivered.select("delivery_days").collect()]))
    n = len(vals)
    for r in quantiles.approx_quantiles(delivered, "delivery_days", [0.5, 0.9, 0.99], 0.001).collect():
        q, v = r["q"], r["value"]
        lo = max(1, math.floor((q - 0.001) * n))
        hi = min(n, math.ceil((q + 0.001) * n))
        assert vals[lo - 1] <= v <= vals[hi - 1]
        assert v in set(vals.tolist())
