"""Helpers shared by the text operators: reading and storing tables, Arrow columns, running ranks."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webloom.sources.storage import shared_dir
from webloom.sources.tables import is_dir, table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the written table.

    Later steps read the files instead of repeating the work, and they survive
    a lost executor, since every executor can read the shared folder.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    return spark.read.schema(schema).parquet(path) if is_dir(spark, path) else spark.createDataFrame([], schema)


def values(column: pa.Array, step: int = 256) -> Iterator:
    """The values of an Arrow column, turned into Python objects a few hundred at a time."""
    for at in range(0, len(column), step):
        yield from column.slice(at, step).to_pylist()
    release_memory()


def release_memory() -> None:
    """Give memory that is no longer used back to the machine.

    Python workers live on between tasks, and would otherwise each keep as much as their largest batch needed.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def struct_of(rows: list[tuple], schema: pa.Schema) -> pa.StructArray:
    """Rows as one Arrow struct column."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.StructArray.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], fields=list(schema)
    )


def running(df: DataFrame, key: str, amount: Column, name: str, group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group with a smaller ``key``.

    ``key`` is a unique id as ``monotonically_increasing_id`` makes it: its upper
    bits number the task that made the row. Sums run within (group, task), and a
    small table of totals per task carries them on, so no group meets in one task.
    """
    block = F.shiftright(key, 33)
    inner = Window.partitionBy(*group, "_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_block", block).withColumn("_amount", amount)
    totals = df.groupBy(*group, "_block").agg(F.sum("_amount").alias("_total"))
    outer = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*group, "_block", F.coalesce(F.sum("_total").over(outer), F.lit(0)).alias("_base"))
    return (
        df.withColumn("_inner", F.coalesce(F.sum("_amount").over(inner), F.lit(0)))
        .join(bases, [*group, "_block"])
        .withColumn(name, F.col("_base") + F.col("_inner"))
        .drop("_block", "_amount", "_inner", "_base")
    )
