"""Where jobs write the tables they keep.

Jobs write their outputs under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint()``.
The library never invents a machine-local folder: without the setting it
writes inside the session's SQL warehouse.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def store_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise a folder
    inside the session's SQL warehouse, which is where the session keeps its
    tables anyway.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise-store"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{store_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """A fresh output folder for one run of ``job`` over ``source``.

    Each run gets its own folder, so a run never overwrites output it did
    not make itself.
    """
    return f"{store_root(spark)}/shelfwise/{job}/{job_tag(source)}-{uuid.uuid4().hex[:12]}"


def job_tag(source: str) -> str:
    """A short name for a folder of raw tables, the same in every run."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:10] if source else "x"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that ``path`` lies on, as the cluster's settings name it, and its path object there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the listed inputs' file names, sizes and modification times.

    Outputs derived only from these inputs can be stored under it and reused
    for as long as the inputs are unchanged.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]
