"""The replenishment action log: one JSON payload per record.

Payloads are parsed once as a string map, so a field given as a number or as
a numeric string reads the same, and a payload that is not a complete JSON
object (cut off mid-record, an array, empty) parses to null and is kept with
``valid = false`` rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = (
    "record_id bigint, logged_at timestamp, valid boolean, action string, product_id string, "
    "qty bigint, priority string, reason string, eta_days int, requested_by string, "
    "city_name string"
)


def _whole_number(text):
    """A JSON number or numeric string as a whole number, else null."""
    as_long = text.try_cast("bigint")
    as_dec = text.try_cast("decimal(38,10)")
    integral = as_dec == F.floor(as_dec)
    return F.coalesce(as_long, F.when(integral, as_dec.try_cast("bigint")))


def parse_action_records(action_records: DataFrame) -> DataFrame:
    # Read as a list, a payload with anything after its object is malformed or has two items.
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<map<string,string>>")
    parsed = F.when(F.size(listed) == 1, listed[0])
    fields = action_records.select("record_id", "logged_at", parsed.alias("m"))
    valid = F.col("m").isNotNull()

    def field(name: str):
        return F.when(valid, F.col("m").getItem(name))

    return fields.select(
        F.col("record_id").cast("bigint"),
        F.col("logged_at").cast("timestamp"),
        valid.alias("valid"),
        field("action").alias("action"),
        field("product_id").alias("product_id"),
        _whole_number(field("qty")).alias("qty"),
        field("priority").alias("priority"),
        field("reason").alias("reason"),
        _whole_number(field("suggested_eta_days")).try_cast("int").alias("eta_days"),
        field("requested_by").alias("requested_by"),
        field("city_name").alias("city_name"),
    )


def read_action_log(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a stored log of action records; a missing log means no rows."""
    empty = spark.createDataFrame([], "record_id bigint, logged_at timestamp, payload string")
    if path is None:
        return parse_action_records(empty)
    try:
        raw = spark.read.parquet(path)
    except Exception as exc:  # a missing path is an empty log
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return parse_action_records(empty)
        raise
    return parse_action_records(raw)


def action_log_summary(actions: DataFrame) -> DataFrame:
    """Per product and action: records, total quantity and the last log time."""
    return (
        actions.where(F.col("valid"))
        .groupBy("product_id", "action")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("qty").alias("total_qty"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
