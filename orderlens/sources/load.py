"""The load stage: raw CSV extracts become typed tables, and records that cannot be read are set aside.

A record is set aside when a field that is not empty does not fit its column's type, or when it has too
many or too few fields. It is stored with its original text and the names of the columns at fault, so it
can be mended and loaded again; no value turns into NULL on the way. Everything else is written
as one Parquet table for each extract, which the other jobs read as they read any folder of extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.sources.raw import csv_reader, table_path
from orderlens.sources.releases import new_release, publish

#: In loading order; the orders come first, so that a missing orders file stops the load at once.
LOADED_TABLES = (
    "purchase_orders", "order_lines", "order_payments", "order_reviews", "buyers", "products", "category_names", "sellers", "game_units",
)
_RECORD = "_record"
MORE_FIELDS = 25


def _records(spark: SparkSession, path: str, name: str, whole_text: bool = False) -> DataFrame:
    """The fields of every record as text, in the file's columns, with ``_record`` for records that don't fit the header.

    With ``whole_text`` that column has the original text of every record.
    """
    header = csv_reader(spark).csv(path).columns
    missing = [f.name for f in schemas.RAW_SCHEMAS[name].fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    # Spark keeps the text of records that don't have as many fields as expected; hardly any has so many more.
    columns = [*header, *([f"_more{i}" for i in range(MORE_FIELDS)] if whole_text else [])]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, _RECORD]])
    return csv_reader(spark).schema(schema).option("columnNameOfCorruptRecord", _RECORD).option("columnPruning", False).csv(path)


def _text(field: T.StructField) -> Column:
    return F.nullif(F.col(field.name), F.lit(""))


def _unreadable(fields: list[T.StructField]) -> Column:
    """Names of the columns whose text does not fit their type."""
    names = [F.when(_text(f).isNotNull() & _text(f).try_cast(f.dataType).isNull(), F.lit(f.name)) for f in fields]
    return F.array_compact(F.array(*names))


def load_table(spark: SparkSession, source_dir: str, name: str, out_dir: str) -> dict[str, int]:
    """Load one extract into ``<out_dir>/<name>.parquet``; returns how many fields of each column were unreadable.

    Records that cannot be read go to ``<out_dir>/set_aside/<name>.parquet`` with columns ``record`` and ``columns``
    (empty for a wrong number of fields). The folder is there only if there are any.
    """
    path = table_path(source_dir, name, "csv")
    fields = schemas.RAW_SCHEMAS[name].fields
    typed = [_text(f).try_cast(f.dataType).alias(f.name) for f in fields]
    seen = Observation(name)
    checked = _records(spark, path, name).select(*typed, _unreadable(fields).alias("_columns"), F.col(_RECORD).isNotNull().alias("_malformed"))
    bad = (F.size("_columns") > 0) | F.col("_malformed")
    checked = checked.observe(
        seen, F.count_if(bad).alias("set_aside"), *[F.count_if(F.array_contains("_columns", f.name)).alias(f.name) for f in fields]
    )
    checked.where(~bad).select(*[f.name for f in fields]).write.parquet(table_path(out_dir, name))
    counts = seen.get
    if counts["set_aside"]:
        # Records are read again with their text only where some have to be set aside.
        whole = _records(spark, path, name, whole_text=True)
        width = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(whole.columns) - MORE_FIELDS - 1)] + [T.StructField(_RECORD, T.StringType())])
        options = {"columnNameOfCorruptRecord": _RECORD, "escape": '"', "multiLine": "true"}
        malformed = F.col(_RECORD).isNull() | F.from_csv(_RECORD, width.toDDL(), options)[_RECORD].isNotNull()
        record = F.coalesce(_RECORD, F.to_csv(F.struct(*whole.columns[:-1])))
        aside = whole.select(record.alias("record"), _unreadable(fields).alias("columns"), malformed.alias("malformed"))
        aside.where("malformed OR size(columns) > 0").select("record", "columns").write.parquet(table_path(f"{out_dir}/set_aside", name))
    return {f.name: counts[f.name] for f in fields}


def column_profile(table: DataFrame) -> DataFrame:
    """Rows, non-null values and distinct values of every column: column_name, loaded, filled, distinct_values.

    One grouping serves all columns, so a wide table costs one shuffle. An empty table gives no rows.
    """
    text = lambda f: (F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).cast("string")
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in table.schema.fields])
    values = table.select(F.explode(pairs).alias("p")).groupBy("p.column_name", "p.value").agg(F.count("*").alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("loaded"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
    )


def load_raw_extracts(spark: SparkSession, source_dir: str, out_root: str, tables: tuple[str, ...] = LOADED_TABLES) -> DataFrame:
    """Load all extracts of a folder into a new release below ``out_root`` and report on every column.

    Returns table_name, column_name, ``loaded`` (the table's rows), ``filled`` (values that are not null),
    ``distinct_values`` and ``unreadable`` (fields of the file that don't fit). The release is published when
    every table has been loaded; ``releases.current_release`` finds it.
    """
    out_dir = new_release(out_root)
    csv_reader(spark).csv(table_path(source_dir, tables[0], "csv"))
    unreadable = {name: load_table(spark, source_dir, name, out_dir) for name in tables}
    publish(spark, out_dir)
    columns = spark.createDataFrame(
        [(name, column, n) for name, counts in unreadable.items() for column, n in counts.items()], "table_name string, column_name string, unreadable bigint"
    )
    profiles = [
        column_profile(spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(out_dir, name))).withColumn("table_name", F.lit(name)) for name in tables
    ]
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return columns.join(reduce(DataFrame.unionByName, profiles), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", count("loaded"), count("filled"), count("distinct_values"), "unreadable"
    )
