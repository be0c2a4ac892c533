"""Move chosen rows to the top of their list, as the template's prioritize helper does.

The helper moves each pinned element to the front one at a time, in list
order, so pinned rows end up in reverse order ahead of the others, which keep
their order. The new position is therefore a count:

- a pinned row sits after every pinned row that follows it in the list;
- an unpinned row sits after all pinned rows and the unpinned rows before it.

Both counts are running sums (:func:`webloom.operators.ordered.ordered_scan`)
over position buckets sized to each list, so one very long list is spread
over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.operators.ordered import BUCKET, ordered_scan

ROWS_PER_BUCKET = 200_000


def pin_rows(
    df: DataFrame,
    group: str,
    pos: str,
    pinned: str,
    tie: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``new_pos`` (from 1): pinned rows first in reverse order, then the rest in order.

    Rows are ordered by ``(pos, tie)`` within ``group`` (``pos`` alone must then
    be unique per group); a null ``pinned`` is false.
    """
    tie = tie or pos
    df = df.withColumn("_pin", F.coalesce(F.col(pinned), F.lit(False)))
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(pos).alias("_lo"),
        F.max(pos).alias("_hi"),
        F.count(F.when(F.col("_pin"), 1)).alias("_pins"),
    )
    # Bucket width per list: its position range split into pieces of about rows_per_bucket rows.
    width = F.greatest(
        F.lit(1).cast("long"),
        F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / F.lit(rows_per_bucket))).cast("long"),
    )
    stats = stats.withColumn("_width", width)
    df = df.join(stats, group).withColumn(BUCKET, F.floor((F.col(pos) - F.col("_lo")) / F.col("_width")).cast("long"))
    df = ordered_scan(
        df,
        [group],
        pos,
        tie,
        {
            "_pins_upto": ("sum", F.col("_pin").cast("long")),
            "_free_before": ("sum_before", (~F.col("_pin")).cast("long")),
        },
    )
    new_pos = F.when(F.col("_pin"), F.col("_pins") - F.col("_pins_upto") + 1).otherwise(
        F.col("_pins") + F.col("_free_before") + 1
    )
    return df.withColumn("new_pos", new_pos.cast("int")).drop(
        "_pin", "_n", "_lo", "_hi", "_pins", "_width", BUCKET, "_pins_upto", "_free_before"
    )
