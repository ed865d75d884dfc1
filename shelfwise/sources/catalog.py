"""The product dimension: from the product master, or built from sales and stock.

All "pick one row per product" rules take the smallest attribute struct with
nulls last; Spark compares strings by code point, so the pick is stable no
matter how the input is ordered or partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import is_date_like
from shelfwise.sources.tables import normalize_columns, require_columns, with_null_columns

CATALOG_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "mrp",
    "hsn_code",
    "supplier_id",
]
OPTIONAL = {
    "product_name": "string",
    "category": "string",
    "sub_category": "string",
    "mrp": "decimal(18,2)",
    "hsn_code": "string",
    "supplier_id": "bigint",
}


def _nulls_last(*cols: str) -> list[Column]:
    """Sort key fields so that a null sorts after every value."""
    out: list[Column] = []
    for c in cols:
        out.append(F.col(c).isNull().alias(f"{c}__null"))
        out.append(F.col(c).alias(c))
    return out


def prepare_master(product_catalog: DataFrame) -> DataFrame:
    df = normalize_columns(product_catalog)
    require_columns(df, ["product_id"], "product_catalog")
    df = with_null_columns(df, OPTIONAL)
    return df.select(
        F.col("product_id").cast("string"),
        F.col("product_name").cast("string"),
        F.col("category").cast("string"),
        F.col("sub_category").cast("string"),
        F.col("mrp").cast("decimal(18,2)"),
        F.col("hsn_code").cast("string"),
        F.col("supplier_id").cast("bigint"),
    )


def valid_products(df: DataFrame, drop_date_like: bool = True) -> DataFrame:
    """Drop junk ids that look like dates (switchable)."""
    if not drop_date_like:
        return df
    return df.where(~is_date_like(F.col("product_id")))


def ingest_catalog(product_catalog: DataFrame, drop_date_like: bool = True) -> DataFrame:
    """One attribute row per product id from the product master.

    A product listed more than once keeps its smallest listing by
    (name, category, sub_category, mrp, hsn_code, supplier_id), nulls last.
    """
    rows = valid_products(prepare_master(product_catalog), drop_date_like)
    attrs = ["product_name", "category", "sub_category", "mrp", "hsn_code", "supplier_id"]
    picked = rows.groupBy("product_id").agg(F.min(F.struct(*_nulls_last(*attrs))).alias("r"))
    return picked.select("product_id", *[F.col(f"r.{a}").alias(a) for a in attrs])


def duplicate_listings(product_catalog: DataFrame) -> DataFrame:
    """Ids listed more than once, with their distinct names and price range."""
    rows = valid_products(prepare_master(product_catalog))
    return (
        rows.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.array_sort(F.collect_set("product_name")).alias("names"),
            F.min("mrp").alias("mrp_min"),
            F.max("mrp").alias("mrp_max"),
        )
        .where(F.col("listings") > 1)
    )


#: Where the attributes of a built product list come from, the best first.
ATTRIBUTE_SOURCES = ["sales", "stock", "none"]


def build_catalog(clean_sales: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """The product list when no master exists, from sales and stock.

    The whole attribute row comes from sales if any clean sales row of the id
    names the product, else from stock, else is 'Unknown'; within a source the
    smallest (name, category, sub_category) wins, nulls last.
    """
    return merge_catalogs([listed_products(clean_sales, "sales"), listed_products(stock_counts, "stock")])


def listed_products(rows: DataFrame, source: str) -> DataFrame:
    """The products that ``rows`` name, for ``merge_catalogs``. Rows without a name only make the id known."""
    named = F.when(F.col("product_name").isNotNull(), F.lit(source)).otherwise(F.lit("none"))
    return valid_products(rows).select("product_id", "product_name", "category", "sub_category", named.alias("source"))


def merge_catalogs(lists: list[DataFrame]) -> DataFrame:
    """One product list from several, by the rules of ``build_catalog``.

    Lists may be merged in any order and more than once, so a kept product list
    is brought up to date with the new rows alone.
    """
    attrs = ["product_name", "category", "sub_category"]
    rank = F.array_position(F.array(*map(F.lit, ATTRIBUTE_SOURCES)), F.col("source")) - 1
    keyed = reduce(DataFrame.unionByName, lists).select("product_id", rank.alias("rank"), *attrs)
    picked = keyed.groupBy("product_id").agg(
        F.min(F.struct(F.col("rank"), *_nulls_last(*attrs))).alias("r")
    )
    named = F.col("r.rank") < 2
    unknown = F.lit("Unknown")
    return picked.select(
        "product_id",
        *[F.when(named, F.col(f"r.{a}")).otherwise(unknown).alias(a) for a in attrs],
        F.when(F.col("r.rank") == 0, F.lit("sales"))
        .when(F.col("r.rank") == 1, F.lit("stock"))
        .otherwise(F.lit("none"))
        .alias("source"),
    )


def write_catalog_json(catalog: DataFrame, path: str) -> None:
    """The product dimension as JSON lines, for tools that read the catalog as JSON."""
    catalog.write.mode("errorifexists").json(path)


def read_catalog_json(spark: SparkSession, path: str, array: bool = False) -> DataFrame:
    """A product master as JSON lines, or as one JSON array per file
    (``array=True``); ids and other primitives are read as text, then typed."""
    reader = spark.read.option("primitivesAsString", "true")
    if array:
        reader = reader.option("multiLine", "true")
    return prepare_master(reader.json(path))
