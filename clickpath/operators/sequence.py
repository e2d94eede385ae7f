"""Ordered rows within a key, without putting a whole key in one task.

A session's views are ordered by ``(created_at, website_pageview_id)``. A
plain window partitioned by session would send every view of a heavy session
(an uptime monitor, a crawler) to one task. Instead, all rows are put in order
over the whole table and cut into slices of bounded size, wherever a key begins
or ends. Ordering work runs in windows over one slice, and only one summary row
per slice crosses slices.

The running maximum over the id order (the "high water" of ``created_at`` among
lower ids) works on the same slices, cut along the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"
TS = "created_at"


def distinct_views(pageviews: DataFrame) -> DataFrame:
    """Pageviews with exact double deliveries removed (all four columns equal)."""
    return pageviews.select(PID, TS, SID, URL).distinct()


def _pos(ts: str = TS, id_col: str = PID, value: str = URL) -> Column:
    return F.struct(F.col(ts).alias("at"), F.col(id_col).alias("id"), F.col(value).alias("url"))


def session_entry(views: DataFrame, key: str = SID) -> DataFrame:
    """Per session: the earliest view (ties to the lowest id) as ``entry_at``, ``entry_id``, ``entry_page``.

    A ``min`` over a struct, so it is a partial aggregate: a heavy session is
    reduced in every task before the shuffle.
    """
    first = views.groupBy(key).agg(F.min(_pos()).alias("e"))
    return first.select(key, F.col("e.at").alias("entry_at"), F.col("e.id").alias("entry_id"), F.col("e.url").alias("entry_page"))


SLICE = "_slice"
# A slice holds at most 2 ** SLICE_BITS rows. Tasks get whole slices, so many small ones spread evenly over them.
SLICE_BITS = 16


def sliced(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``_slice``: slices follow each other in the given order and hold at most 2 ** ``SLICE_BITS`` rows.

    Range partitions, whose borders come from a sample, are put in order and cut
    every so many rows. So slices don't grow with the table. They are
    checkpointed, because a later sample could cut elsewhere.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id counts the rows of a partition from 0, with the partition's number in the upper bits.
    return ordered.withColumn(SLICE, F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)).checkpoint(eager=True)


def with_successor(views: DataFrame, key: str = SID, ts: str = TS, id_col: str = PID, value: str = URL) -> DataFrame:
    """Each row with the next row of its ``key`` in ``(ts, id_col)`` order: ``next_at``, ``next_id``, ``next_url``.

    The defaults order a session's views; other tables name their own columns
    (for example a visitor's sessions, with the channel as value). The last row
    of a key gets NULLs.
    """
    row = F.struct(F.col(key).alias("key"), F.col(ts).alias("at"), F.col(id_col).alias("id"), F.col(value).alias("url"))
    v = sliced(views, key, ts, id_col)
    heads = v.groupBy(SLICE).agg(F.min(row).alias("_head"))
    heads = heads.select(SLICE, F.lead("_head").over(Window.orderBy(SLICE)).alias("_next_head"))
    inner = Window.partitionBy(SLICE).orderBy(key, ts, id_col)
    joined = v.withColumn("_next", F.lead(row).over(inner)).join(heads, SLICE)
    following = F.coalesce("_next", "_next_head")
    same = following.getField("key").eqNullSafe(F.col(key))
    return joined.select(*views.columns, *[F.when(same, following.getField(f)).alias(f"next_{f}") for f in ("at", "id", "url")])


def with_high_water(df: DataFrame, id_col: str, value_col: str, name: str = "high_water") -> DataFrame:
    """Each row with the largest ``value_col`` among rows of strictly lower ``id_col``; ids must be unique."""
    r = sliced(df, id_col)
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    tops = r.groupBy(SLICE).agg(F.max(value_col).alias("_top"))
    tops = tops.select(SLICE, F.max("_top").over(before).alias("_before"))
    inner = Window.partitionBy(SLICE).orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = r.withColumn("_inside", F.max(value_col).over(inner)).join(tops, SLICE)
    return joined.select(*df.columns, F.greatest("_inside", "_before").alias(name))


def with_last(rows: DataFrame, order: list[str], value: Column, name: str, current: bool = False) -> DataFrame:
    """Rows from ``sliced(..., *order)`` with the last non-null ``value`` before each row of the same key.

    The first column of ``order`` is the key. With ``current``, the row's own
    value counts too. One row per slice crosses slices.
    """
    key = order[0]
    held = F.when(value.isNotNull(), F.struct(F.col(key).alias("key"), value.alias("value")))
    inner = Window.partitionBy(SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(SLICE).agg(F.max_by(held, F.when(value.isNotNull(), F.struct(*order))).alias("_end"))
    ends = ends.select(SLICE, F.last("_end", ignorenulls=True).over(before).alias("_end"))
    found = rows.withColumn("_inner", F.last(held, ignorenulls=True).over(inner)).join(ends, SLICE).withColumn("_found", F.coalesce("_inner", "_end"))
    return found.withColumn(name, F.when(F.col("_found.key") == F.col(key), F.col("_found.value"))).drop("_inner", "_end", "_found")
