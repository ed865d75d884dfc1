"""Tables that jobs keep from run to run.

A store is a folder of named tables that change together. A run writes its
rows to folders of their own and then one small file: the next version, which
names the folders and the columns of every table. Readers take the newest version, so they see
all changes of a run or none, and a run that broke off leaves no trace but
unused folders. Nothing is ever changed or removed in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.session import hadoop_path, job_tag, store_root

# Names of the folder levels; they are no columns of the tables.
_TABLE, _LOAD = "stored_table", "stored_load"


class ChangedMeanwhile(RuntimeError):
    """Another run has changed a store since this one began to."""


class TableStore:
    """The tables under ``path``, as of their newest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = f"{self.path}/_versions"

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str, name: str) -> "TableStore":
        """The store ``name`` that jobs over the raw tables of ``base_dir`` share."""
        return cls(spark, f"{store_root(spark)}/shelfwise/kept/{job_tag(base_dir)}/{name}")

    @property
    def version(self) -> int:
        """The number of the newest version; 0 before anything was stored."""
        fs, folder = hadoop_path(self.spark, self._versions)
        if not fs.exists(folder):
            return 0
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def _listed(self, version: int) -> dict[str, dict]:
        """``folders`` and ``schema`` of every table of a version."""
        if not version:
            return {}
        fs, file = hadoop_path(self.spark, f"{self._versions}/{version:08d}")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def tables(self) -> list[str]:
        return sorted(self._listed(self.version))

    def read(self, *names: str) -> DataFrame | None:
        """The rows of the named tables, which must have the same columns; None if none of them is stored."""
        listed = self._listed(self.version)
        found = [listed[name] for name in names if name in listed]
        if not found:
            return None
        return self._rows([folder for table in found for folder in table["folders"]], StructType.fromJson(found[0]["schema"]))

    def _rows(self, folders: list[str], schema: StructType) -> DataFrame:
        found = self.spark.read.schema(schema).option("basePath", self.path).parquet(*(f"{self.path}/{f}" for f in folders))
        return found.drop(_TABLE, _LOAD)

    def change(self) -> "Change":
        return Change(self)

    def made_once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows of a table that ``make`` gives if it isn't stored yet."""
        if (found := self.read(name)) is not None:
            return found
        change = self.change()
        change.replace(name, make())
        try:
            change.commit()
        except ChangedMeanwhile:
            # Another run may have made the same table at the same time.
            return self.made_once(name, make)
        return self.read(name)


class Change:
    """New rows for some tables of a store, which readers see after ``commit``.

    One run changes a store at a time: a second one that began before the
    first committed fails when it commits, and can simply be run again.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self._base = store.version
        self._tables = store._listed(self._base)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the whole table; they may come from its present version. Returns what was written."""
        self._tables.pop(name, None)
        return self.append(name, rows)

    def append(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``rows`` in addition to those of the table. Returns the added rows."""
        folder = self._write(name, rows, partition_by or [])
        before = self._tables.get(name, {"folders": []})
        self._tables[name] = {"folders": [*before["folders"], folder], "schema": rows.schema.jsonValue()}
        return self.store._rows([folder], rows.schema)

    def draft(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` for use within this change alone; no table has them."""
        return self.store._rows([self._write("drafts", rows, [])], rows.schema)

    def _write(self, name: str, rows: DataFrame, partition_by: list[str]) -> str:
        folder = f"{_TABLE}={name}/{_LOAD}=v{self._base + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.store.path}/{folder}")
        return folder

    def commit(self) -> int:
        """Make the changes the store's next version and return its number."""
        version = self._base + 1
        fs, file = hadoop_path(self.store.spark, f"{self.store._versions}/{version:08d}")
        _, draft = hadoop_path(self.store.spark, f"{self.store._versions}/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(self._tables).encode()))
        stream.close()
        if fs.exists(file) or not fs.rename(draft, file):
            raise ChangedMeanwhile(f"another run has changed {self.store.path} since this one began; run it again")
        return version
