"""Read the raw marketplace extracts and the experiment unit table.

Every table is read with its declared schema (see ``orderlens.schemas``), so
nothing is inferred and columns are matched by name. Parquet is the default
format; CSV extracts with a header row are read as text and cast by name, and a
quoted field may hold line breaks. Spark reads such a file in one task, so large
CSV extracts should come as folders of many files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderlens import schemas

MARKETPLACE_TABLES = (
    "purchase_orders",
    "order_lines",
    "order_payments",
    "order_reviews",
    "buyers",
    "products",
    "sellers",
    "category_names",
    "state_names",
)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one extract inside a data folder: ``<dir>/<name>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """A reader of CSV with a header that keeps every field as it is written, line breaks and outer spaces included."""
    return spark.read.options(
        header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def _typed(table: str, field: StructField) -> Column:
    """A text column in its declared type; a value that does not fit is an error, never a silent NULL."""
    text = F.col(field.name)
    value = text.try_cast(field.dataType)
    unreadable = F.raise_error(F.concat(F.lit(f"{table}.{field.name} has an unreadable value: "), text))
    return F.when(text.isNotNull() & value.isNull(), unreadable.cast(field.dataType)).otherwise(value).alias(field.name)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema.

    Fails at once (``AnalysisException``) when the file does not exist. In CSV
    extracts an empty field, quoted or not, reads as NULL; a value that does not
    fit its column's type stops the query that reads it and is named in the error.
    """
    schema = schemas.RAW_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return csv_reader(spark).csv(path).select([_typed(name, f) for f in schema.fields])
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass(frozen=True)
class RawTables:
    """The raw marketplace extracts as lazy DataFrames."""

    purchase_orders: DataFrame
    order_lines: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    buyers: DataFrame
    products: DataFrame
    sellers: DataFrame
    category_names: DataFrame
    state_names: DataFrame


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    """Read all marketplace extracts; purchase_orders is read first so a missing
    orders file stops the caller before anything else is touched."""
    orders = read_table(spark, data_dir, "purchase_orders", fmt)
    rest = {name: read_table(spark, data_dir, name, fmt) for name in MARKETPLACE_TABLES[1:]}
    return RawTables(purchase_orders=orders, **rest)


def read_experiment(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the experiment's unit table (one row per player)."""
    return read_table(spark, data_dir, "game_units", fmt)
