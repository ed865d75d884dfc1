"""Reading the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, as uploads arrive with loose headers."""
    names = [c.strip().lower() for c in df.columns]
    if names == df.columns:
        return df
    return df.toDF(*names)


def require_columns(df: DataFrame, required: list[str], table: str) -> None:
    """Fail early, naming the missing columns, before any typing happens."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def with_null_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add optional columns that a source did not deliver, as typed nulls."""
    for name, dtype in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def write_parts(rows: DataFrame, mode: str, path: str, *parts: str) -> None:
    """Write rows to a folder for each value of ``parts``, with the rows of a folder together.

    Without that, every task would write a small file to every folder, and the
    files would grow in number with the tasks times the folders.
    """
    if parts:
        rows = rows.hint("rebalance", *(F.col(p) for p in parts))
    rows.write.mode(mode).partitionBy(*parts).parquet(path)
