"""Sales ingest: validate, type, deduplicate and quarantine uploaded sales lines.

A record is identified by ``(source_file, line_no)``; a file delivered twice
repeats its records, and a repeated record counts once. Each distinct record
lands either in the clean sales table or in the quarantine, never both.

The classification is one pass of column expressions. Duplicates are removed
with an aggregate that combines map-side first, so even a record repeated
millions of times costs one row per task in the shuffle. The ingest doesn't
shuffle other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import normalize_columns, require_columns, with_null_columns

REQUIRED = ["date", "product_id", "city_name", "units_sold", "source_file", "line_no"]
OPTIONAL = {
    "product_name": "string",
    "category": "string",
    "sub_category": "string",
    "loaded_at": "timestamp",
}
RECORD_KEY = ["source_file", "line_no"]

# Sale day as typed: YYYY-MM-DD, optionally followed by a space or 'T' and HH:MM:SS.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
# Units as a plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

CLEAN_COLUMNS = [
    "source_file",
    "line_no",
    "date",
    "product_id",
    "city_name",
    "units_sold",
    "product_name",
    "category",
    "sub_category",
]
REJECT_COLUMNS = [
    "source_file",
    "line_no",
    "reason",
    "raw_date",
    "raw_units",
    "product_id",
    "city_name",
]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def prepare(sales_log: DataFrame) -> DataFrame:
    """Normalise headers and check the required columns are present."""
    df = normalize_columns(sales_log)
    require_columns(df, REQUIRED, "sales_log")
    return with_null_columns(df, OPTIONAL)


ATTRIBUTES = ["product_name", "category", "sub_category"]
TYPED_FROM = ["date", "product_id", "city_name", "units_sold"]


def _bit(number: Column) -> Column:
    """The long with only the bit that the low six bits of ``number`` count up to."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))


def _with_copies(records: DataFrame) -> DataFrame:
    """``records`` with ``copied``: false only if no other row has the row's ``(source_file, line_no)``.

    Lines are ticked off as bits, in blocks of eight lines of a file, and a
    block with more rows than bits has copies. Such blocks are marked in a table
    of at most ``2 ** 18`` numbers of 64 bits, by their hash, so few rows are
    marked without need and the table is small however many copies there are.
    """
    line = F.col("line_no").try_cast("long")
    block = F.shiftright(line, 3)
    ticked = records.groupBy("source_file", block.alias("block")).agg(F.count("*").alias("rows"), F.bit_or(_bit(line.bitwiseAND(7))).alias("lines"))
    copies = ticked.where(F.col("rows") > F.coalesce(F.bit_count("lines"), F.lit(0)))
    place = lambda of: F.xxhash64("source_file", of)
    number = lambda of: F.shiftright(place(of), 6).bitwiseAND((1 << 18) - 1)
    marks = copies.groupBy(number(F.col("block")).alias("number")).agg(F.bit_or(_bit(place(F.col("block")))).alias("marks"))
    marked = records.join(F.broadcast(marks), number(block) == F.col("number"), "left")
    return marked.withColumn("copied", F.coalesce(F.col("marks").bitwiseAND(_bit(place(block))) != 0, F.lit(False))).drop("number", "marks")


def distinct_records(sales_log: DataFrame, extra: list[str] | tuple[str, ...] = tuple(ATTRIBUTES)) -> DataFrame:
    """One row per ``(source_file, line_no)``.

    A repeated record is an identical copy, so a hash ``distinct`` over the
    record key and the columns a job needs removes copies exactly. Only rows
    that may have copies go through it; the others stay where they were read.
    The log is read several times for that, so it should be stored.
    """
    columns = [*RECORD_KEY, *TYPED_FROM, *extra]
    records = _with_copies(prepare(sales_log).select(*columns))
    single, copied = (records.where(c).select(*columns) for c in (~F.col("copied"), F.col("copied")))
    return single.union(copied.distinct())


def classify(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when clean) and the typed ``sale_date`` and ``units``."""
    raw_date = F.col("date")
    raw_units = F.col("units_sold")
    trimmed_date = F.trim(raw_date)
    trimmed_units = F.trim(raw_units)
    missing = (
        _blank(raw_date)
        | _blank(F.col("product_id"))
        | _blank(F.col("city_name"))
        | _blank(raw_units)
        | (F.lower(trimmed_units) == "nan")
    )
    day = F.try_to_date(F.substring(trimmed_date, 1, 10), "yyyy-MM-dd")
    bad_date = ~trimmed_date.rlike(DATE_PATTERN) | day.isNull()
    reason = F.when(missing, F.lit("missing_field")).when(bad_date, F.lit("bad_date"))
    units = F.when(trimmed_units.rlike(NUMBER_PATTERN), trimmed_units.try_cast("double")).otherwise(
        F.lit(0.0)
    )
    return records.select(
        "*",
        reason.alias("reason"),
        day.alias("sale_date"),
        F.coalesce(units, F.lit(0.0)).alias("units"),
    )


def clean_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        F.col("sale_date").alias("date"),
        "product_id",
        "city_name",
        F.col("units").alias("units_sold"),
        "product_name",
        "category",
        "sub_category",
    )


def reject_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "source_file",
        "line_no",
        "reason",
        F.col("date").alias("raw_date"),
        F.col("units_sold").alias("raw_units"),
        "product_id",
        "city_name",
    )


def clean_sales(sales_log: DataFrame) -> DataFrame:
    """The clean sales table as a lazy DataFrame (one row per clean record)."""
    return clean_rows(classify(distinct_records(sales_log)))


def clean_units(sales_log: DataFrame) -> DataFrame:
    """Clean records without the product attributes: all demand jobs need.

    Copies are removed in one shuffle of these few columns, in one pass over the log.
    """
    classified = classify(prepare(sales_log).select(*RECORD_KEY, *TYPED_FROM).distinct())
    return classified.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        F.col("sale_date").alias("date"),
        "product_id",
        "city_name",
        F.col("units").alias("units_sold"),
    )


def clean_sales_with_load(sales_log: DataFrame) -> DataFrame:
    """Clean records with their ``loaded_at``, for lateness reports."""
    classified = classify(distinct_records(sales_log, extra=("loaded_at",)))
    return classified.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        F.col("sale_date").alias("date"),
        "product_id",
        "city_name",
        F.col("units").alias("units_sold"),
        "loaded_at",
    )


def sales_rejects(sales_log: DataFrame) -> DataFrame:
    return reject_rows(classify(distinct_records(sales_log, extra=())))


def outcomes(sales_log: DataFrame) -> DataFrame:
    """Every distinct record with its ``outcome``, ``clean`` or ``rejected``, and the columns of both."""
    return classify(distinct_records(sales_log)).select(
        "source_file",
        "line_no",
        F.col("sale_date").alias("date"),
        "product_id",
        "city_name",
        F.col("units").alias("units_sold"),
        "product_name",
        "category",
        "sub_category",
        "reason",
        F.col("date").alias("raw_date"),
        F.col("units_sold").alias("raw_units"),
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def write_ingest(sales_log: DataFrame, path: str) -> None:
    """Write clean rows and the quarantine in one job.

    Both outcomes go to one table partitioned by ``outcome`` so the raw
    lines are deduplicated and classified once.
    """
    outcomes(sales_log).write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "clean").select(*CLEAN_COLUMNS)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)
