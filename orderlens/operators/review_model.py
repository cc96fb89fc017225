"""Expected review score of a delivered order from what is known at its delivery.

Reviews depend mostly on how the delivery kept its promise. The model is a
table of mean scores: earlier orders are reduced to cells of promise kept,
days in transit and number of lines, and a cell with few orders leans on the
mean of its coarser cell. Learning is one grouped aggregate over the earlier
orders, and predicting is a join with a table whose size the cells fix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days after (negative: before) the promised date, and days in transit, at which a new cell starts.
DELAY_EDGES = [-20, -14, -10, -7, -4, -2, 0, 1, 2, 3, 5, 7, 10, 15, 25]
TRANSIT_EDGES = [4, 7, 10, 14, 20, 30]
# A cell's mean counts its coarser cell's mean like so many orders of its own.
PRIOR_ORDERS = 25.0
# Middle of the scale, for when no earlier order has a review.
NEUTRAL_SCORE = 3.0


def _step(value: Column, edges: list[int]) -> Column:
    """How many edges lie below the value; -1 for NULL."""
    steps = sum((F.when(value > e, 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(value.isNull(), -1).otherwise(steps)


def _with_cells(orders: DataFrame) -> DataFrame:
    return orders.withColumns({
        "promise": _step(F.col("delay_days"), DELAY_EDGES),
        "transit": _step(F.col("delivery_days"), TRANSIT_EDGES),
        "lines": F.least(F.coalesce(F.col("n_items"), F.lit(0)).cast("int"), F.lit(3)),
    })


def _leaning(total: str, n: str, prior: Column) -> Column:
    return (F.col(total) + F.lit(PRIOR_ORDERS) * prior) / (F.col(n) + F.lit(PRIOR_ORDERS))


def predict_review_scores(orders: DataFrame, cut: str = "2018-06-01") -> DataFrame:
    """Predict the score of every delivered order purchased on or after ``cut`` from all reviewed ones before.

    ``orders`` are curated orders; those not delivered or without delivery_days are left out. Returns
    order_id, review_score (the actual one, NULL if none) and predicted, which lies between 1 and 5.
    """
    delivered = _with_cells(orders.filter(F.col("is_delivered") & F.col("delivery_days").isNotNull()))
    later = F.col("order_purchase_timestamp") >= F.lit(cut).cast("timestamp_ntz")
    fine = (
        delivered.filter(~later & F.col("review_score").isNotNull())
        .groupBy("promise", "transit", "lines").agg(F.sum("review_score").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    overall = fine.agg(F.coalesce(F.try_divide(F.sum("s"), F.sum("n")), F.lit(NEUTRAL_SCORE)).alias("mean_all"))
    coarse = fine.groupBy("promise").agg(F.sum("s").alias("s1"), F.sum("n").alias("n1"))
    coarse = coarse.crossJoin(overall).select("promise", _leaning("s1", "n1", F.col("mean_all")).alias("mean_promise"))
    cells = fine.join(coarse, "promise").select(
        "promise", "transit", "lines", _leaning("s", "n", F.col("mean_promise")).alias("mean_cell")
    )
    return (
        delivered.filter(later)
        .join(cells, ["promise", "transit", "lines"], "left").join(coarse, "promise", "left").crossJoin(overall)
        .select("order_id", "review_score", F.coalesce("mean_cell", "mean_promise", "mean_all").alias("predicted"))
    )
