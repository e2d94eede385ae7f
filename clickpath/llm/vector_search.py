"""Exact nearest vectors by inner product, with blocks skipped by their bounds.

Vectors are rounded to integers, so scores are exact. Each task holds a part of
the vectors, cut into blocks of similar ones. A block keeps the largest and
smallest value of each component; with a query's weights these give an upper
bound for all scores in the block. A query visits blocks in the order of their
bounds and stops when no bound can reach its k-th best score. Nothing is
missed, whatever the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 256
#: Vectors and queries that meet in one task.
PART_ROWS = 100_000
PART_QUERIES = 10_000
SCALE = 256


def quantised(vector: Column | str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, or null if the vector is null or has a null, NaN or infinite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows


def similar_blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in blocks of at most ``size``: halved again and again along the component that varies most."""
    blocks, open_ = [], [np.arange(len(rows))]
    while open_:
        part = open_.pop()
        if len(part) <= size:
            blocks.append(part)
            continue
        inside = rows[part]
        widest = int(inside.var(axis=0).argmax()) if inside.shape[1] else 0
        order = part[np.argsort(inside[:, widest], kind="stable")] if inside.shape[1] else part
        open_ += [order[: len(order) // 2], order[len(order) // 2 :]]
    return blocks


def best_in_part(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of the k best rows of each query but itself; equal scores go to smaller ids.

    A score and the place of the row's id are packed into one integer, which
    orders by both.
    """
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[by_id] = np.arange(len(ids))
    room = 1 << max(1, int(len(ids)).bit_length())
    blocks = similar_blocks(rows, BLOCK_ROWS)
    highest = np.array([rows[b].max(axis=0) for b in blocks])
    lowest = np.array([rows[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    first = np.array([place[b].min() for b in blocks])
    bounds = bounds.astype(np.int64) * room + (room - 1 - first)
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    live = np.arange(len(queries))
    for turn in range(len(blocks)):
        pick = order[live, turn]
        goes_on = bounds[live, pick] > best[live].min(axis=1)
        live, pick = live[goes_on], pick[goes_on]
        if not len(live):
            break
        by_block = np.argsort(pick, kind="stable")
        heads = np.flatnonzero(np.diff(pick[by_block], prepend=-1))
        for some in np.split(by_block, heads[1:]):
            asking, block = live[some], blocks[pick[some[0]]]
            scores = (queries[asking] @ rows[block].T).astype(np.int64) * room + (room - 1 - place[block])
            scores[query_ids[asking][:, None] == ids[block]] = none
            both = np.concatenate([best[asking], scores], axis=1)
            best[asking] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    query, slot = np.nonzero(best > none)
    found = best[query, slot]
    return query, by_id[room - 1 - found % room], found // room


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), key and score of the k vectors with the highest inner product with each query.

    A query does not find the vector with its own key. Vectors that are null or
    have a null or non-finite component take no part. Of two lengths, the
    shorter vector counts as filled up with zeros. Components must stay below
    about 10 ** 6 after rounding.
    """
    prepare = lambda table: table.select(F.col(key).alias("id"), quantised(vector).alias("v")).where("v is not null")
    vectors, queries = prepare(vectors), prepare(queries)
    total, asked = vectors.count(), queries.count()
    parts, groups = total // PART_ROWS + 1, asked // PART_QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("part", deal(parts)).withColumn("asked", every(groups))
    right = queries.withColumn("asked", deal(groups)).withColumn("part", every(parts))

    def search(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(rows) and len(asking):
            width = max(int(max(t["v"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (rows, asking))
            ids, query_ids = rows["id"].to_numpy(), asking["id"].to_numpy()
            query, row, score = best_in_part(ids, _matrix(rows["v"], width), query_ids, _matrix(asking["v"], width), k)
            found = [query_ids[query], ids[row], score]
        return pa.table(found, ["query_id", "found_id", "score"])

    best = left.groupBy("part", "asked").cogroup(right.groupBy("part", "asked")).applyInArrow(search, "query_id long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("found_id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one among all others."""
    embeddings = spark.read.parquet(f"{data_root}/embeddings.parquet")
    return top_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))
