"""Where jobs write their tables and checkpoints, and how they write them.

Written tables and stream checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local-mode session without it gets a fresh folder of its own,
because in local mode every task runs on the one machine that owns that folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="webloom-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """Folder for table ``name`` built from input folder ``source``.

    The same input always maps to the same folder; :func:`write_table` adds a
    new version there on every run, so a rerun replaces the table readers see.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/webloom/{tag}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed ``version=...`` folders of a table, oldest first."""
    fs, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    return sorted(
        n for n in names
        if n.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))
    )


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a table, or None."""
    versions = committed_versions(spark, path)
    return f"{path}/{versions[-1]}" if versions else None


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read that version back.

    Every run adds a ``version=<time>-<id>`` folder and readers take the newest
    committed one, so a rerun replaces what readers see without deleting
    anything, and a failed write leaves the previous version in place.
    """
    target = f"{path}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so later stages start from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
