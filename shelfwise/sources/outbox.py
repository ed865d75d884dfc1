"""The outbox: messages handed to mail or ordering systems, one table per run.

Writing a run replaces only that run's messages, also when the rerun has none,
so rerunning a run is idempotent and other runs stay untouched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.table_store import TableStore

OUTBOX_COLUMNS = [
    "run_id",
    "message_id",
    "po_number",
    "channel",
    "recipient",
    "subject",
    "grand_total",
    "body",
]


def write_outbox(messages: DataFrame, path: str, run_id: str) -> None:
    """Write ``messages`` as those of ``run_id``, in place of the ones it has."""
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(f"a run id has only letters, digits, dots, dashes and underscores: {run_id!r}")
    change = TableStore(messages.sparkSession, path).change()
    change.replace(run_id, messages.withColumn("run_id", F.lit(run_id)).select(OUTBOX_COLUMNS))
    change.commit()


def read_outbox(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """The messages of one run, or of all."""
    store = TableStore(spark, path)
    found = store.read(*(store.tables() if run_id is None else [run_id]))
    if found is None:
        raise ValueError(f"the outbox {path} has no run {run_id or 'yet'}")
    return found.select(OUTBOX_COLUMNS)
