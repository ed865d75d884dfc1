"""Continuous sales ingest: clean table, quarantine, daily totals and urgent alerts.

Upload files landing in a folder are read as a Structured Streaming source
and each micro-batch is applied with ``foreachBatch``:

1. copies inside the batch are removed, and the records are classified as
   in the batch ingest;
2. records already stored (same ``source_file`` and ``line_no``) are dropped
   by an anti-join against only the stored partitions the batch touches
   (clean rows by sale date, rejects by load day), and the rest appended —
   so a file delivered twice, or a batch replayed after a restart, adds
   nothing;
3. the daily totals of every sale date the batch touched are recomputed
   from the clean table and written as a new version of those dates; no
   line is dropped for arriving late, however late;
4. the urgent-stock alerts are recomputed from the last 14 days of daily
   totals and the list of series, and written as a new version, so series
   that stopped being urgent disappear.

Every table is append-only: a newer version of a date (daily) or of the
whole alert set supersedes the older one when read. Progress is kept in the
query's checkpoint, and every step is a function of stored tables, so a
restart from the checkpoint reaches the same tables as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import KEYS, epoch_day
from shelfwise.operators import panel as P
from shelfwise.operators import stock as K
from shelfwise.sources import sales as S
from shelfwise.sources.tables import write_parts

SALES_SCHEMA = (
    "date string, product_id string, city_name string, units_sold string, product_name string, "
    "category string, sub_category string, source_file string, line_no bigint, loaded_at timestamp"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _values(df: DataFrame, column: str) -> list:
    """Distinct values of a small column (dates or load days of one batch)."""
    return [r[0] for r in df.select(column).distinct().collect()]


class SalesStreamTables:
    """Paths of the tables one sales stream maintains under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.clean = f"{self.root}/clean"
        self.rejects = f"{self.root}/rejects"
        self.daily = f"{self.root}/daily"
        self.alerts = f"{self.root}/alerts"
        self.alerted = f"{self.root}/alerted"
        self.series = f"{self.root}/series"

    def read_clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.clean).select(*S.CLEAN_COLUMNS)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejects).select(*S.REJECT_COLUMNS)

    def read_daily(self, spark: SparkSession) -> DataFrame:
        """The latest version of every sale date."""
        versions = spark.read.parquet(self.daily)
        latest = versions.groupBy("date").agg(F.max("batch_id").alias("batch_id"))
        return versions.join(latest, ["date", "batch_id"]).select(
            *KEYS, "date", "units_sold", "lines"
        )

    def read_series(self, spark: SparkSession) -> DataFrame:
        """Every series seen so far with its first sale date."""
        return spark.read.parquet(self.series).groupBy(*KEYS).agg(F.min("first").alias("first"))

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts of the last batch, which may have none."""
        versions = spark.read.parquet(self.alerts)
        last = spark.read.parquet(self.alerted).select(F.max("batch_id")).scalar()
        return versions.where(F.col("batch_id") == last).select(
            *KEYS, "date", "avg_3", "avg_7", "stock_quantity"
        )


def _append_new(spark: SparkSession, rows: DataFrame, path: str, part: str) -> None:
    """Append rows whose record key is not stored yet, checking only the
    stored partitions (``part`` values) that the rows fall in."""
    parts = _values(rows, part)
    if not parts:
        return
    new = rows
    if _exists(spark, path):
        stored = spark.read.parquet(path).where(F.col(part).isin(parts)).select(*S.RECORD_KEY)
        new = rows.join(stored, S.RECORD_KEY, "left_anti")
    write_parts(new, "append", path, part)


def _put_batch(rows: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Write a batch's rows as its own partition, so a batch that runs again replaces what it wrote."""
    write_parts(rows, "overwrite", f"{path}/batch_id={batch_id}", *parts)


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    tables: SalesStreamTables,
    stock: DataFrame | None,
) -> None:
    classified = S.classify(
        S.distinct_records(batch, extra=(*S.ATTRIBUTES, "loaded_at"))
    ).persist()
    try:
        clean = S.clean_rows(classified)
        _append_new(spark, clean, tables.clean, "date")
        rejects = classified.where(F.col("reason").isNotNull()).select(
            "source_file",
            "line_no",
            "reason",
            F.col("date").alias("raw_date"),
            F.col("units_sold").alias("raw_units"),
            "product_id",
            "city_name",
            epoch_day("loaded_at").alias("load_day"),
        )
        _append_new(spark, rejects, tables.rejects, "load_day")
        touched = _values(clean, "date")
    finally:
        classified.unpersist()
    if touched:
        stored = tables.read_clean(spark).where(F.col("date").isin(touched))
        daily = stored.groupBy(*KEYS, "date").agg(
            F.sum("units_sold").alias("units_sold"), F.count(F.lit(1)).alias("lines")
        )
        _put_batch(daily, tables.daily, batch_id, "date")
        firsts = daily.groupBy(*KEYS).agg(F.min("date").alias("first"))
        _put_batch(firsts, tables.series, batch_id)
    if stock is not None and _exists(spark, tables.daily):
        snap = P.latest_snapshot(_snapshot_input(spark, tables), stock)
        alerts = K.urgent_stock(snap).select(*KEYS, "date", "avg_3", "avg_7", "stock_quantity")
        _put_batch(alerts, tables.alerts, batch_id)
        _put_batch(spark.range(1), tables.alerted, batch_id)


def _snapshot_input(spark: SparkSession, tables: SalesStreamTables) -> DataFrame:
    """Daily rows enough for the latest snapshot, without reading all history.

    The snapshot needs every series, the global first and last day, and the
    units of the last 14 days. The last 14 days come from the daily table
    (pruned by date); every series adds a zero-unit row at its first sale
    day, which keeps the series list and the global first day exact and
    adds nothing to any sum.
    """
    series = tables.read_series(spark)
    hi = spark.read.parquet(tables.daily).agg(F.max("date")).first()[0]
    recent = tables.read_daily(spark).where(F.col("date") >= F.date_sub(F.lit(hi), 13))
    anchors = series.select(*KEYS, F.col("first").alias("date"), F.lit(0.0).alias("units_sold"))
    rows = recent.select(*KEYS, "date", "units_sold").unionByName(anchors)
    return rows.groupBy(*KEYS, "date").agg(F.sum("units_sold").alias("units_sold"))


def start_sales_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    stock: DataFrame | None = None,
    max_files_per_trigger: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over upload files in ``landing``; tables go under ``root``.

    With ``available_now`` the query processes what has landed, in
    ``max_files_per_trigger`` file batches, and stops; otherwise it keeps
    running and picks up new files as they land.
    """
    tables = SalesStreamTables(root)
    source = (
        spark.readStream.schema(SALES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, bid: apply_batch(spark, df, bid, tables, stock)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
