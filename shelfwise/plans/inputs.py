"""The derived inputs most jobs share, built lazily from one folder of raw tables."""

from __future__ import annotations

import inspect
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import panel as P
from shelfwise.sources import catalog as C
from shelfwise.sources import sales as S
from shelfwise.sources import stock as ST
from shelfwise.sources.action_log import parse_action_records
from shelfwise.sources.tables import read_table
from shelfwise.session import input_fingerprint, job_tag
from shelfwise.sources.table_store import TableStore


class Inputs:
    """Raw tables of ``base_dir`` and the lazy frames derived from them.

    Each property is a plan that Catalyst optimises together with whatever the
    caller builds on top; only ``daily`` may run a job, to store the totals.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def sales_log(self) -> DataFrame:
        """The raw sales lines."""
        return self.raw("sales_log")

    @cached_property
    def stock_levels(self) -> DataFrame:
        return self.raw("stock_levels")

    @cached_property
    def clean(self) -> DataFrame:
        return S.clean_sales(self.sales_log)

    @cached_property
    def clean_units(self) -> DataFrame:
        return S.clean_units(self.sales_log)

    @cached_property
    def stock(self) -> DataFrame:
        return ST.current_stock(self.stock_levels)

    @cached_property
    def catalog(self) -> DataFrame:
        return C.ingest_catalog(self.raw("product_catalog"))

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.raw("supplier_terms")

    @cached_property
    def daily(self) -> DataFrame:
        """Daily totals, kept for as long as the sales log and the rules that clean it are the same.

        Every panel, snapshot and report starts from these, and the global
        date range is read from them too. The first job after new sales parses
        the raw lines; the others read the totals. Each file has its rows in the
        order of their dates, so a job that needs the last days skips the
        pages of the rest.
        """
        log = input_fingerprint(self.spark, [f"{self.base_dir.rstrip('/')}/sales_log.parquet"])
        rules = job_tag(inspect.getsource(S) + inspect.getsource(P.daily_sales))
        store = TableStore.of(self.spark, self.base_dir, f"daily-{log}-{rules}")
        return store.made_once("daily", lambda: P.daily_sales(self.clean_units).sortWithinPartitions("date"))

    @cached_property
    def filled(self) -> DataFrame:
        return P.fill_calendar(self.daily)

    @cached_property
    def panel(self) -> DataFrame:
        return P.demand_panel(self.daily, self.stock)

    @cached_property
    def snapshot(self) -> DataFrame:
        return P.latest_snapshot(self.daily, self.stock)

    @cached_property
    def actions(self) -> DataFrame:
        return parse_action_records(self.raw("action_records"))

    @cached_property
    def allocation_requests(self) -> DataFrame:
        return self.raw("allocation_requests")

    @cached_property
    def chat_requests(self) -> DataFrame:
        return self.raw("chat_requests")
