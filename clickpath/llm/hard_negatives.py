"""Hard negatives for training on vectors: other labels' vectors that score nearly as high as a true match.

Vectors are rounded to whole numbers, so scores (inner products) are exact.
Every vector stores its length and its angles to a few reference directions,
which are vectors of the table. By the triangle inequality on the sphere, the
angle between two vectors is at least the difference of their angles to a
reference, and at most the sum. That gives an interval for the cosine and, with
both lengths, for the score, widened by more than rounding can err.

Vectors are stored in parts of bounded size, ordered by their nearest reference
and the angle to it, and each part in blocks. Anchors are sent only to parts, and
scored only with blocks, whose interval overlaps the scores that can still
count: for positives those from the fifth best score known so far on, for
negatives the window below each positive. Vectors stay where they are, and
anchors pass by them in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.vector_search import quantised
from clickpath.sources.workspace import new_run_dir

REFERENCES = 16
#: Vectors of one part; a part is held in memory by one task.
PART_ROWS = 50_000
BLOCK_ROWS = 256
#: Parts whose intervals are sent to the tasks at a time.
ROUTED_PARTS = 2_000
#: Below this, inner products are exact in floating point.
EXACT = float(1 << 52)

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None, kind: type = np.int64) -> np.ndarray:
    """List column as rows; shorter lists are filled up with zeros, longer ones cut at ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    widest = int(lengths.max(initial=0))
    rows = np.zeros((len(lengths), max(widest, width or 0)), kind)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows if width is None else rows[:, :width]


def angles_to(rows: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of vectors and their angles to the references; a zero vector is at a right angle to all."""
    rows, references = rows.astype(float), references.astype(float)
    if rows.shape[1] < references.shape[1]:
        rows = np.pad(rows, ((0, 0), (0, references.shape[1] - rows.shape[1])))
    norms = np.linalg.norm(rows, axis=1)
    units = references / np.maximum(np.linalg.norm(references, axis=1), 1e-300)[:, None]
    cosines = rows[:, : references.shape[1]] @ units.T / np.maximum(norms, 1e-300)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norms: np.ndarray, angles: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each anchor (row) with the vectors of each box (column).

    A box has the lowest and highest length, then the lowest and the highest angle to every reference.
    """
    count = angles.shape[1]
    short, long, near, far = boxes[:, 0], boxes[:, 1], boxes[:, 2 : 2 + count], boxes[:, 2 + count :]
    least, most = np.zeros((len(norms), len(boxes))), np.full((len(norms), len(boxes)), np.pi)
    for r in range(count):
        own = angles[:, r, None]
        np.maximum(least, np.maximum(near[:, r] - own, own - far[:, r]), out=least)
        np.minimum(most, np.minimum(own + far[:, r], 2 * np.pi - own - near[:, r]), out=most)
    # Angles come from rounded cosines, so they may be off by about 1e-7 near 0 and pi.
    high, low = np.cos(np.maximum(least - 1e-6, 0)), np.cos(np.minimum(most + 1e-6, np.pi))
    high, low = norms[:, None] * np.where(high > 0, long, short) * high, norms[:, None] * np.where(low > 0, short, long) * low
    slack = 1 + 1e-9 * norms[:, None] * long
    return low - slack, high + slack


def boxes_of(norms: np.ndarray, angles: np.ndarray, size: int) -> np.ndarray:
    """A box for each ``size`` vectors in a row."""
    heads = np.arange(0, len(norms), size)
    return np.column_stack([f.reduceat(x, heads, axis=0) for x in (norms, angles) for f in (np.minimum, np.maximum)])


def reference_vectors(vectors: DataFrame, count: int = REFERENCES) -> np.ndarray:
    """The vectors with the smallest hashes of their ids; the choice only changes the time a search takes."""
    drawn = vectors.where("exists(v, x -> x != 0)").orderBy(F.xxhash64("id", F.lit("reference")), "id").limit(count).select("v").toArrow()
    return matrix(drawn["v"])


def with_parts(vectors: DataFrame, references: np.ndarray) -> DataFrame:
    """Vectors (id, label, v) with their length, angles and part, written to a new table."""
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast(references)

    @F.arrow_udf("struct<norm: double, angles: array<double>, nearest: int, angle: double>")
    def placed(v: pa.Array) -> pa.Array:
        norms, angles = angles_to(matrix(v), sent.value)
        nearest = angles.argmin(axis=1) if angles.shape[1] else np.zeros(len(norms), np.int64)
        least = angles.min(axis=1, initial=np.pi)
        ends = np.arange(len(norms) + 1, dtype=np.int32) * angles.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(angles.ravel()))
        return pa.StructArray.from_arrays([pa.array(norms), lists, pa.array(nearest.astype(np.int32)), pa.array(least)], ["norm", "angles", "nearest", "angle"])

    folder = new_run_dir(spark, "vector-parts")
    parts = vectors.count() // PART_ROWS + 1
    ordered = vectors.withColumn("at", placed("v")).repartitionByRange(parts, "at.nearest", "at.angle", "id")
    ordered = ordered.select("id", "label", "v", "at.norm", "at.angles", "at.angle", "at.nearest", F.spark_partition_id().alias("part"))
    ordered.write.parquet(folder)
    return spark.read.parquet(folder)


def part_boxes(vectors: DataFrame, references: int) -> DataFrame:
    """The box of every part."""
    ends = [F.min("norm"), F.max("norm"), *(f(F.col("angles")[r]) for f in (F.min, F.max) for r in range(references))]
    return vectors.groupBy("part").agg(F.array(*ends).alias("box"))


def _routed_to(boxes: DataFrame, anchors: DataFrame) -> DataFrame:
    """``routed`` for parts few enough to send their boxes to every task."""
    some = boxes.toArrow()
    sent = anchors.sparkSession.sparkContext.broadcast((some["part"].to_numpy().astype(np.int32), matrix(some["box"], kind=float)))

    def meeting(norms: np.ndarray, angles: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        numbers, boxes = sent.value
        low, high = score_bounds(norms, angles, boxes)
        meets = (lows[:, None, :] <= high[:, :, None]) & (highs[:, None, :] >= low[:, :, None])
        return meets.any(axis=2)

    @F.arrow_udf("array<int>")
    def parts_of(norm: pa.Array, angles: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        numbers, columns = sent.value[0], [norm.to_numpy(), matrix(angles, kind=float), matrix(lows), matrix(highs)]
        found = [numbers[m] for n in range(0, len(norm), BLOCK_ROWS) for m in meeting(*(c[n : n + BLOCK_ROWS] for c in columns))]
        return pa.array(found, pa.list_(pa.int32()))

    return anchors.withColumn("part", F.explode(parts_of("norm", "angles", "lows", "highs")))


def routed(anchors: DataFrame, boxes: DataFrame) -> DataFrame:
    """A copy of each anchor for each part that may hold scores in one of its windows (lows, highs)."""
    turns = boxes.count() // ROUTED_PARTS + 1
    return reduce(DataFrame.unionAll, [_routed_to(boxes.where(F.pmod("part", F.lit(turns)) == turn), anchors) for turn in range(turns)])


def keep_best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of (question, id, score), the k highest scores of each question; equal scores go to smaller ids."""
    question, ids, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -scores, question))
    question = question[order]
    rank = np.arange(len(order)) - np.searchsorted(question, question)
    order = order[rank < k]
    return question[rank < k], ids[order], scores[order]


class Part:
    """Vectors of one part, in blocks."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.rows = matrix(rows["v"])
        self.norms = rows["norm"].to_numpy()
        self.boxes = boxes_of(self.norms, matrix(rows["angles"], kind=float), BLOCK_ROWS)
        self.exact = self.rows.astype(float)

    def best(self, anchors: pa.RecordBatch, same: bool, k: int) -> tuple[np.ndarray, ...]:
        """(question, id, score) of the k best vectors in each window of each anchor.

        A question is the anchor's row times the number of windows, plus the window's place.
        """
        width = self.rows.shape[1]
        ids, labels, norms = (anchors.column(c).to_numpy() for c in ("id", "label", "norm"))
        rows = matrix(anchors.column("v"), width)
        lows, highs = (matrix(anchors.column(c)) for c in ("lows", "highs"))
        windows = lows.shape[1]
        used = np.arange(windows) < anchors.column("lows").value_lengths().to_numpy()[:, None]
        low, high = score_bounds(norms, matrix(anchors.column("angles"), kind=float), self.boxes)
        floors = np.where(used, lows, HIGHEST)
        kept = (np.zeros(0, np.int64),) * 3
        # Blocks that can hold the highest scores raise the floors for the others.
        for b in np.argsort(-high.max(axis=0, initial=-np.inf)):
            open_ = used & (floors <= high[:, b, None]) & (highs >= low[:, b, None])
            asking = np.flatnonzero(open_.any(axis=1))
            if not len(asking):
                continue
            block = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
            if norms[asking].max() * self.norms[block].max() < EXACT:
                scores = (rows[asking].astype(float) @ self.exact[block].T).astype(np.int64)
            else:
                scores = rows[asking] @ self.rows[block].T
            fits = ((labels[asking][:, None] == self.labels[block]) == same) & (ids[asking][:, None] != self.ids[block])
            new = [kept]
            for w in range(windows):
                at, hit = np.nonzero(fits & (scores >= floors[asking, w, None]) & (scores <= highs[asking, w, None]))
                new.append((asking[at] * windows + w, self.ids[block][hit], scores[at, hit]))
            kept = keep_best(new, k)
            question, ends = np.unique(kept[0], return_index=True)
            full = np.diff(np.append(ends, len(kept[0]))) == k
            last = np.append(ends[1:], len(kept[0]))[full] - 1
            floors.reshape(-1)[question[full]] = kept[2][last]
        return kept


def best_in_windows(vectors: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor, place, id, score): the k best vectors with a score in each window of each anchor.

    ``anchors`` have id, label, v, norm, angles, part and the arrays lows and
    highs; place is a window's place in them. Vectors count if their label is the
    anchor's (``same``) or another one.
    """
    columns = ["part", "id", "label", "v", "norm", "angles"]
    none = F.lit(None).cast("array<bigint>")
    vectors = vectors.select(*columns, none.alias("lows"), none.alias("highs"), F.struct(F.lit(0).alias("asks"), "nearest", "angle").alias("turn"))
    asked = anchors.select(*columns, "lows", "highs", F.struct(F.lit(1).alias("asks"), F.lit(0).alias("nearest"), F.lit(0.0).alias("angle")).alias("turn"))
    # Within a part, its vectors come first; anchors then pass by batch by batch.
    rows = vectors.unionByName(asked).repartition("part").sortWithinPartitions("part", "turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            asks = batch.column("lows").is_valid().to_numpy(zero_copy_only=False)
            split = int(np.argmax(asks)) if asks.any() else len(asks)
            if split:
                held.append(batch.slice(0, split))
            if split == len(asks):
                continue
            if part is None:
                part, held = Part(pa.Table.from_batches(held)), []
            anchors = batch.slice(split)
            question, ids, scores = part.best(anchors, same, k)
            windows = max(int(anchors.column("lows").value_lengths().to_numpy().max()), 1)
            names = anchors.column("id").to_numpy()[question // windows]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names, question % windows, ids, scores)], ["anchor", "place", "id", "score"])

    found = rows.groupBy("part").applyInArrow(run, "anchor long, place long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores, for the rows of ``vectors`` where ``anchors`` is true.

    An anchor's positives are its best other vectors with the same label. The
    negatives of a positive are the best vectors with another label whose score
    is ``least`` to ``most`` percent of the positive's. Equal scores go to
    smaller ids. Rows without a label, without a vector, or with a null or
    non-finite component take no part; ids must be unique. Scores must fit into
    64 bits. Of two lengths, the shorter vector counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), quantised(vector).alias("v"), anchors.alias("asks"))
    rows = rows.where("id is not null and label is not null and v is not null")
    references = reference_vectors(rows)
    stored = with_parts(rows.drop("asks"), references)
    boxes = part_boxes(stored, len(references))
    asking = stored.join(rows.where("asks").select("id"), "id", "left_semi")

    every = lambda value: F.array(F.lit(value).cast("long"))
    # The best scores in an anchor's own part tell which other parts can hold better ones.
    near = best_in_windows(stored, asking.withColumn("lows", every(LOWEST)).withColumn("highs", every(HIGHEST)), True, positives)
    floor = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.array("score").alias("lows"))
    started = asking.join(floor, "id", "left").withColumn("lows", F.coalesce("lows", every(LOWEST))).withColumn("highs", every(HIGHEST))
    folder = new_run_dir(spark, "positives")
    best_in_windows(stored, routed(started.drop("part"), boxes), True, positives).write.parquet(folder)
    matches = spark.read.parquet(folder)

    window = F.struct("rank", F.expr(f"(score * {least} + 99) div 100").alias("low"), F.expr(f"(score * {most}) div 100").alias("high"))
    windows = matches.where(F.col("score") >= 0).groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("w"))
    asked = asking.join(windows, "id").withColumn("lows", F.col("w.low")).withColumn("highs", F.col("w.high")).drop("w", "part")
    found = best_in_windows(stored, routed(asked, boxes), False, negatives)
    found = found.select("anchor", (F.col("place") + 1).alias("match"), F.col("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    matches = matches.select("anchor", F.col("rank").alias("match"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(matches, ["anchor", "match"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

