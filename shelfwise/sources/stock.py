"""Current stock: the latest inventory count of every product and city.

Counts merge by key with "latest ``counted_at`` wins", which is commutative
and idempotent: applying counts in any order, in several batches, or twice
gives the same table, and an older count never replaces a newer one. The
merge is a grouped ``max_by`` that Spark combines map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import KEYS
from shelfwise.sources.table_store import TableStore
from shelfwise.sources.tables import normalize_columns, require_columns, with_null_columns

REQUIRED = ["product_id", "city_name", "stock_quantity", "counted_at"]
OPTIONAL = {"product_name": "string", "category": "string", "sub_category": "string"}
COLUMNS = [
    "product_id",
    "city_name",
    "stock_quantity",
    "counted_at",
    "product_name",
    "category",
    "sub_category",
]


def prepare_counts(stock_levels: DataFrame) -> DataFrame:
    df = normalize_columns(stock_levels)
    require_columns(df, REQUIRED, "stock_levels")
    df = with_null_columns(df, OPTIONAL)
    return df.select(
        F.col("product_id").cast("string"),
        F.col("city_name").cast("string"),
        F.col("stock_quantity").cast("double"),
        F.col("counted_at").cast("timestamp"),
        "product_name",
        "category",
        "sub_category",
    )


def latest_counts(counts: DataFrame) -> DataFrame:
    """One row per key: the count with the greatest ``counted_at``.

    Rows equal in key and ``counted_at`` are identical copies, so the pick is
    unambiguous. A null quantity counts as 0.
    """
    picked = counts.groupBy(*KEYS).agg(
        F.max_by(
            F.struct("stock_quantity", "counted_at", "product_name", "category", "sub_category"),
            F.col("counted_at"),
        ).alias("c")
    )
    return picked.select(
        *KEYS,
        F.coalesce(F.col("c.stock_quantity"), F.lit(0.0)).alias("stock_quantity"),
        F.col("c.counted_at").alias("counted_at"),
        F.col("c.product_name").alias("product_name"),
        F.col("c.category").alias("category"),
        F.col("c.sub_category").alias("sub_category"),
    )


def current_stock(stock_levels: DataFrame) -> DataFrame:
    return latest_counts(prepare_counts(stock_levels))


def merge_counts(current: DataFrame | None, new_counts: DataFrame) -> DataFrame:
    """Upsert new counts into a current-stock table, if there is one (latest count wins)."""
    counts = prepare_counts(new_counts)
    return latest_counts(counts if current is None else current.select(*COLUMNS).unionByName(counts))


def upsert_counts(store: TableStore, new_counts: DataFrame) -> DataFrame:
    """Bring the ``stock`` table of a store up to date and return it."""
    change = store.change()
    current = change.replace("stock", merge_counts(store.read("stock"), new_counts))
    change.commit()
    return current.select(*COLUMNS)
