"""Small hand-made inputs with known answers (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

SALES_SCHEMA = (
    "date string, product_id string, city_name string, units_sold string, product_name string, "
    "category string, sub_category string, source_file string, line_no bigint, loaded_at timestamp"
)
STOCK_SCHEMA = (
    "product_id string, city_name string, stock_quantity double, product_name string, "
    "category string, sub_category string, counted_at timestamp"
)

# date, product, city, units — the worked example, plus one repeated record.
EXAMPLE_SALES = [
    ("2024-01-01", "101", "Avon", "10"),
    ("2024-01-01", "101", "Avon", "5"),
    ("2024-01-03", "101", "Avon", "6"),
    ("2024-01-07", "101", "Avon", "21"),
    ("2024-01-02", "101", "Brill", "abc"),
    ("2024-01-06", "101", "Brill", "14"),
    ("2024-01-01", "102", "Avon", "7"),
    ("2024-01-04", "102", "Brill", "0"),
    ("2024-01-05", "102", "Corby", None),
]

EXAMPLE_STOCK = [
    ("101", "Avon", 1.0),
    ("101", "Brill", 60.0),
    ("102", "Brill", 20.0),
    ("103", "Avon", 5.0),
    ("103", "Brill", 5.0),
    ("103", "Corby", 5.0),
]

LOADED = dt.datetime(2024, 1, 8, 2, 0, 0)
COUNTED = dt.datetime(2024, 1, 7, 20, 0, 0)


def sales_log(spark: SparkSession, rows=EXAMPLE_SALES, repeat_first: bool = True) -> DataFrame:
    data = [
        (d, p, c, u, f"Item {p}", "Cat", "Sub", "upload_20240108.csv", i + 2, LOADED)
        for i, (d, p, c, u) in enumerate(rows)
    ]
    if repeat_first:
        data.append(data[0])
    return spark.createDataFrame(data, SALES_SCHEMA)


def stock_levels(spark: SparkSession, rows=EXAMPLE_STOCK) -> DataFrame:
    data = [(p, c, q, f"Item {p}", "Cat", "Sub", COUNTED) for p, c, q in rows]
    return spark.createDataFrame(data, STOCK_SCHEMA)
