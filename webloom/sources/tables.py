"""Declared schemas of the input tables and readers that apply them.

Every job reads its inputs through :func:`read_table` so that a column whose
type drifts in a new drop of files fails loudly at read time instead of
changing results downstream. Paths are always arguments; nothing here names a
data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOUCH = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "sites": T.StructType(
        [
            T.StructField("site_id", T.LongType()),
            T.StructField("host", T.StringType()),
            T.StructField("theme_id", T.LongType()),
            T.StructField("lang", T.StringType()),
            T.StructField("panel_id", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "site_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("content_type", T.StringType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "ui_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("view_id", T.LongType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("page_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("area", T.StringType()),
            T.StructField("gallery_ix", T.IntegerType()),
            T.StructField("href", T.StringType()),
            T.StructField("target", T.StringType()),
            T.StructField("key_code", T.IntegerType()),
            T.StructField("touch", TOUCH),
            T.StructField("viewport_w", T.DoubleType()),
            T.StructField("user_agent", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "theme_breakpoints": T.StructType(
        [
            T.StructField("theme_id", T.LongType()),
            T.StructField("band", T.StringType()),
            T.StructField("lo", T.LongType()),
            T.StructField("hi", T.LongType()),
        ]
    ),
    "style_rules": T.StructType(
        [
            T.StructField("rule_id", T.LongType()),
            T.StructField("theme_id", T.LongType()),
            T.StructField("selector", T.StringType()),
            T.StructField("query", T.StringType()),
            T.StructField("declarations", T.ArrayType(T.StringType())),
        ]
    ),
    "form_fields": T.StructType(
        [
            T.StructField("form_id", T.StringType()),
            T.StructField("field", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("placeholder", T.StringType()),
        ]
    ),
    "form_submissions": T.StructType(
        [
            T.StructField("submission_id", T.LongType()),
            T.StructField("form_id", T.StringType()),
            T.StructField("field", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("submitted_at", T.TimestampType()),
            T.StructField("session_id", T.LongType()),
        ]
    ),
    "shelf_entries": T.StructType(
        [
            T.StructField("entry_id", T.LongType()),
            T.StructField("list_id", T.LongType()),
            T.StructField("pos", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("pinned", T.BooleanType()),
            T.StructField("page_id", T.LongType()),
        ]
    ),
    "panel_settings": T.StructType(
        [
            T.StructField("site_id", T.LongType()),
            T.StructField("hide_on_click", T.BooleanType()),
            T.StructField("hide_on_escape", T.BooleanType()),
            T.StructField("hide_on_swipe", T.BooleanType()),
            T.StructField("side", T.StringType()),
            T.StructField("delay_ms", T.IntegerType()),
        ]
    ),
    "page_batches": T.StructType([T.StructField("page_id", T.LongType()), T.StructField("batch_no", T.LongType())]),
    "link_checks": T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("checked_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root`` as a stream of new files, with its declared schema.

    A table stored as one file is watched through a pattern that matches
    exactly that file, since a stream source watches folders or patterns.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    if not is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
