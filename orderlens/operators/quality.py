"""Data-quality contracts: one failure count per rule, evaluated in one pass per table.

A rule is (column, check). Value checks skip NULLs; a listed column that is
missing counts every row as failed, and a value that cannot be read as the
rule's type counts as failed. ``unique`` counts rows whose non-null value
occurs in more than one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import safe_div

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]
EXPERIMENT_ARMS = ["gate_30", "gate_40"]


@dataclass(frozen=True)
class Rule:
    column: str
    check: str  # not_null, unique, in_set, ge_0, ge_1, between_1_5, between_0_10000
    dtype: str = "string"
    values: tuple = ()


ORDER_RULES = [
    Rule("order_id", "not_null"),
    Rule("order_id", "unique"),
    Rule("order_status", "not_null"),
    Rule("order_status", "in_set", "string", tuple(ORDER_STATUSES)),
    Rule("order_value", "ge_0", "double"),
    Rule("payment_value", "ge_0", "double"),
    Rule("n_items", "ge_1", "double"),
    Rule("review_score", "between_1_5", "double"),
    Rule("delivery_days", "ge_0", "double"),
]

CUSTOMER_RULES = [
    Rule("customer_unique_id", "not_null"),
    Rule("customer_unique_id", "unique"),
    Rule("n_orders", "not_null", "bigint"),
    Rule("n_orders", "ge_1", "bigint"),
    Rule("is_repeat", "not_null", "boolean"),
    Rule("total_spend", "ge_0", "double"),
]

EXPERIMENT_RULES = [
    Rule("userid", "not_null", "bigint"),
    Rule("userid", "unique", "bigint"),
    Rule("version", "not_null"),
    Rule("version", "in_set", "string", tuple(EXPERIMENT_ARMS)),
    Rule("sum_gamerounds", "not_null", "bigint"),
    Rule("sum_gamerounds", "between_0_10000", "double"),
    Rule("retention_1", "not_null", "int"),
    Rule("retention_1", "in_set", "int", (0, 1)),
    Rule("retention_7", "not_null", "int"),
    Rule("retention_7", "in_set", "int", (0, 1)),
]


def _failure(rule: Rule, df: DataFrame) -> Column:
    """Per-row failure flag of a value rule (not used for ``unique``)."""
    raw = F.col(rule.column)
    typed = raw.try_cast(rule.dtype) if rule.dtype != "string" else raw.cast("string")
    unreadable = raw.isNotNull() & typed.isNull()
    if rule.check == "not_null":
        return raw.isNull() | unreadable
    if rule.check == "in_set":
        return unreadable | (typed.isNotNull() & ~typed.isin(list(rule.values)))
    bounds = {
        "ge_0": (0, None),
        "ge_1": (1, None),
        "between_1_5": (1, 5),
        "between_0_10000": (0, 10000),
    }[rule.check]
    lo, hi = bounds
    bad = typed < F.lit(lo)
    if hi is not None:
        bad = bad | (typed > F.lit(hi))
    return unreadable | (typed.isNotNull() & bad)


def check_rules(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """One row per rule: table_name, column_name, check_name, n_failed. Rules are always present."""
    spark = df.sparkSession
    present = set(df.columns)
    value_aggs = []
    names = []
    for i, rule in enumerate(rules):
        if rule.check == "unique":
            continue
        name = f"r{i}"
        if rule.column in present:
            value_aggs.append(F.count_if(_failure(rule, df)).alias(name))
        else:
            value_aggs.append(F.count(F.lit(1)).alias(name))
        names.append((i, name))
    counts = df.agg(*value_aggs) if value_aggs else spark.range(1).select(F.lit(0).alias("_none"))
    stack = ", ".join(f"{i}, {name}" for i, name in names)
    parts = [counts.selectExpr(f"stack({len(names)}, {stack}) as (rule_index, n_failed)")] if names else []
    for i, rule in enumerate(rules):
        if rule.check != "unique":
            continue
        if rule.column in present:
            dup = (
                df.filter(F.col(rule.column).isNotNull())
                .groupBy(rule.column)
                .agg(F.count(F.lit(1)).alias("c"))
                .filter(F.col("c") > 1)
                .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_failed"))
            )
        else:
            dup = df.agg(F.count(F.lit(1)).alias("n_failed"))
        parts.append(dup.select(F.lit(i).alias("rule_index"), "n_failed"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    spine = spark.createDataFrame(
        [(i, table, r.column, r.check) for i, r in enumerate(rules)],
        "rule_index int, table_name string, column_name string, check_name string",
    )
    return spine.join(union, "rule_index", "left").orderBy("rule_index").select(
        "table_name", "column_name", "check_name", F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed")
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    return check_rules(orders, "orders", ORDER_RULES)


def validate_customers(customers: DataFrame) -> DataFrame:
    return check_rules(customers, "customers", CUSTOMER_RULES)


def validate_experiment(units: DataFrame) -> DataFrame:
    return check_rules(units, "experiment", EXPERIMENT_RULES)


def validation_report(orders: DataFrame, customers: DataFrame, experiment: DataFrame | None = None) -> DataFrame:
    """All rule results of the curated tables with ``passed``; the experiment is optional."""
    report = validate_orders(orders).unionByName(validate_customers(customers))
    if experiment is not None:
        report = report.unionByName(validate_experiment(experiment))
    return report.withColumn("passed", F.col("n_failed") == 0)


class ValidationError(RuntimeError):
    """Raised when a curated table breaks its contract; names every failing rule."""


def failing_rules(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failing (table, column, check, n_failed) rows; the report is a few dozen rows."""
    bad = report.filter(~F.col("passed")).select("table_name", "column_name", "check_name", "n_failed")
    return [tuple(r) for r in bad.collect()]


def table_profile(orders: DataFrame) -> DataFrame:
    """Purchase date range, rows, distinct orders and distinct people. One row."""
    return orders.agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_unique_id").alias("n_people"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null percentage per column at 1 decimal (ties to even), columns above 0 only, largest first."""
    from orderlens.functions.numeric import round_half_even

    pct = df.agg(
        *[
            round_half_even(safe_div(F.count_if(F.col(c).isNull()) * 100.0, F.count(F.lit(1))), 1).alias(f"c{i}")
            for i, c in enumerate(df.columns)
        ]
    )
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(df.columns))
    long = pct.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, null_pct)")
    return long.filter(F.col("null_pct") > 0).orderBy(F.desc("null_pct"), F.asc("column_name"))


def sanity_checks(
    orders: DataFrame,
    customers: DataFrame,
    row_bounds: tuple[float, float] = (95_000, 105_000),
    repeat_bounds: tuple[float, float] = (0.02, 0.05),
) -> DataFrame:
    """Table-level expectations on a refresh: order count and repeat rate strictly inside ranges, scores in 1–5."""
    o = orders.agg(
        F.count(F.lit(1)).cast("double").alias("order_count"),
        F.count_if(F.col("review_score").isNotNull() & ~F.col("review_score").between(1, 5))
        .cast("double")
        .alias("review_score_range"),
    )
    c = customers.agg(F.avg(F.col("is_repeat").cast("int")).alias("repeat_rate"))
    long = o.crossJoin(c).selectExpr(
        "stack(3, 'order_count', order_count, 'repeat_rate', repeat_rate, 'review_score_range', review_score_range) "
        "as (check_name, value)"
    )
    v = F.col("value")
    passed = (
        F.when(F.col("check_name") == "order_count", (v > row_bounds[0]) & (v < row_bounds[1]))
        .when(F.col("check_name") == "repeat_rate", (v > repeat_bounds[0]) & (v < repeat_bounds[1]))
        .otherwise(v == 0)
    )
    return long.select("check_name", "value", F.coalesce(passed, F.lit(False)).alias("passed"))
