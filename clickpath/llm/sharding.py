"""Shards that each hold the whole corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. Their ranks
divided by the source's size spread every source evenly over the interval from
0 to 1. Sorted by these fractions, the sources interleave in proportion, so any
cut into equal parts gives parts of the same mixture: per source, shards differ
by one or two rows.

Ranks over the whole table never need one task per source: hashes and fractions
are uniform, so equal slices of their range hold about equally many rows. Each
slice is ranked by itself, after the counts of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
#: Rows in each separately sorted slice, about.
SLICE_ROWS = 50_000


def _numbered(rows: DataFrame, group: list[str], share: Column, order: list[str], slices: int, name: str) -> DataFrame:
    """Number rows from 0 within each group by ``order``, of which ``share`` (0 to 1) is a rising function.

    The slices' counts are small: one row per group and slice.
    """
    rows = rows.withColumn("slice", F.least(F.floor(share * slices), F.lit(slices - 1)))
    counts = rows.groupBy(*group, "slice").agg(F.count("*").alias("inside"))
    before = F.sum("inside").over(Window.partitionBy(*group).orderBy("slice")) - F.col("inside")
    offsets = counts.select(*group, "slice", before.alias("before"))
    inner = F.row_number().over(Window.partitionBy(*group, "slice").orderBy(*order))
    return rows.join(offsets, [*group, "slice"]).withColumn(name, F.col("before") + inner - 1).drop("slice", "before")


def stratified_shards(documents: DataFrame, shards: int = SHARDS, seed: int = 0, key: str = "doc_id", stratum: str = "source") -> DataFrame:
    """(key, shard, slot) for every row: its shard from 0, and its gapless place there.

    Shards differ by one row at most. A null stratum is one of its own. The
    same seed gives the same shards on any cluster; keys must be unique.
    """
    rows = documents.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
    )
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    slices = total // SLICE_ROWS + 1
    ranked = _numbered(rows, ["stratum"], F.col("draw") / 2.0**64 + 0.5, ["draw", "key"], slices, "rank")
    spread = ranked.join(sizes, "stratum").select("key", "stratum", ((F.col("rank") + 0.5) / F.col("size")).alias("fraction"), F.lit(0).alias("all"))
    placed = _numbered(spread, ["all"], F.col("fraction"), ["fraction", "stratum"], slices, "place")
    cut = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.select("key", "place", cut.alias("shard")).select(F.col("key").alias(key), F.col("shard").cast("int"), (F.col("place") - first).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write the documents as Parquet under path/shard=N, in the order of their slots within each file."""
    placed = documents.join(stratified_shards(documents, shards, seed), "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_root: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum to prove that nothing was lost."""
    documents = spark.read.parquet(f"{data_root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    facts = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return facts.join(stratified_shards(documents), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
