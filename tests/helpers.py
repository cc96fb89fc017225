"""Builders for small raw tables used by the unit tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from orderlens import schemas
from orderlens.sources.raw import RawTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name])


def order(order_id, customer_id, status="delivered", purchase="2017-01-10 10:00:00", delivered=None, estimate=None):
    return (
        order_id,
        customer_id,
        status,
        ts(purchase),
        None,
        None,
        ts(delivered) if delivered else None,
        ts(estimate) if estimate else None,
    )


def raw_tables(spark, **tables) -> RawTables:
    """RawTables from row lists; any table not given is empty."""
    names = ["purchase_orders", "order_lines", "order_payments", "order_reviews", "buyers", "products",
             "sellers", "category_names", "state_names"]
    return RawTables(**{n: frame(spark, n, tables.get(n, [])) for n in names})


def rows(df, *order_by):
    out = df.orderBy(*order_by) if order_by else df
    return [r.asDict() for r in out.collect()]
