"""Groups of near-duplicate documents, by MinHash with tensored bands.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. A group is everything reachable over such links.

* Documents with equal sets are folded into one class first, so thousands of
  copies count once from there on.
* Each class gets two small collections of bands. A table key is a pair of one
  band from either collection, so 2 x 12 bands (48 minima) serve as 144 keys.
  Linked documents share a key with a probability above 0.9999.
* In each set of classes that share a key, all are compared with one leader:
  the class whose bands are the most common there, as the text from which the
  others were made has. Candidates are confirmed on their full shingle sets.
  Further rounds with other leaders follow while they link much.
* Leaders only save work. All classes that share a key and are still in
  different groups are then compared with each other, in blocks of bounded size.
  Classes of a key's largest group are in one group already, so they only meet
  the key's other classes, of which there are few after the leaders.
  This takes a few bits per shingle: each shingle flips one bit of a map, so two
  maps never differ in more bits than the sets do in shingles. Only pairs that
  may be similar enough by that go on to the comparison of the full sets, and
  none that is similar enough is missed. Similar classes share dozens of keys,
  so a pair counts only in the key of the first left and right band it shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from clickpath.llm.components import merge_labels
from clickpath.llm.textbytes import LOWER_ASCII, SpanHasher, mix, spans_of, text_chunks
from clickpath.sources.workspace import new_run_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Another leader is tried if more than one in so many comparisons with the last one linked two groups.
LINKING = 100
#: A text is sent to all tasks if at least one in so many documents is a copy of it.
COMMON = 1000
#: Classes of one key that are compared with as many others of it at a time.
BLOCK = 1024
#: Least number of bits per shingle in a parity map.
MAP_BITS = 4
#: Bands per collection. Each of the BANDS ** 2 pairs of a left and a right band is a table key.
BANDS = 12
ROWS = 2

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[32, *range(9, 14)]] = False
_PLACES = mix(np.arange(1001, 1001 + SHINGLE_WORDS)) | np.uint64(1)
_MASKS = mix(np.arange(2001, 2001 + 2 * BANDS * ROWS))
_FACTORS = mix(np.arange(3001, 3001 + 2 * BANDS * ROWS)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, one row after the other, and their number per row."""
    starts, ends = spans_of(WORD_BYTES[data], offsets)
    words = SpanHasher(data, LOWER_ASCII)(starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    sums = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(_PLACES):
        sums[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:] * factor, np.uint64(0))
    whole = left >= SHINGLE_WORDS
    whole[first[:-1][counts > 0]] = True
    sums = mix(sums)
    sets = [np.unique(sums[a:b][whole[a:b]]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return np.concatenate(sets) if sets else sums, np.fromiter(map(len, sets), np.int64, len(sets))


def band_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of left and right bands for every non-empty set, each hashing ROWS minima."""
    heads = (np.cumsum(sizes) - sizes)[sizes > 0]
    bands = np.zeros((len(heads), 2 * BANDS), np.uint64)
    if len(heads):
        for k in range(2 * BANDS * ROWS):
            least = mix(np.minimum.reduceat((shingles ^ _MASKS[k]) * _FACTORS[k], heads))
            bands[:, k // ROWS] = mix(bands[:, k // ROWS] + least)
    return bands


SKETCH = StructType([StructField(n, LongType()) for n in ("n_shingles", "set_low", "set_high")]).add("bands", ArrayType(LongType()))


@F.arrow_udf(SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    sizes, sums, bands = [], [], []
    for _, data, offsets in text_chunks(texts):
        shingles, counts = shingle_sets(data, offsets)
        ends = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum([mix(shingles ^ m) for m in _MASKS[:2]], axis=1, dtype=np.uint64)], axis=1)
        stops = np.cumsum(counts)
        sizes.append(counts)
        sums.append(ends[:, stops] - ends[:, stops - counts])
        bands.append(band_hashes(shingles, counts))
    counts = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    low, high = np.concatenate(sums, axis=1).view(np.int64) if sums else np.zeros((2, 0), np.int64)
    flat = np.concatenate(bands).view(np.int64).ravel() if bands else np.zeros(0, np.int64)
    stops = np.concatenate([[0], np.cumsum((counts > 0) * 2 * BANDS)])
    lists = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(flat))
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(low), pa.array(high), lists], SKETCH.names)


@F.arrow_udf(BooleanType())
def _alike(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets are similar enough."""
    found = []
    for row in range(0, len(one), 256):
        (a, na), (b, nb) = (_sets(x.slice(row, 256)) for x in (one, other))
        for x, y in zip(np.split(a, np.cumsum(na)[:-1]), np.split(b, np.cumsum(nb)[:-1])):
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(both > 0 and 100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
    return pa.array(found, pa.bool_())


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [shingle_sets(data, offsets) for _, data, offsets in text_chunks(texts)]
    return np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])


def parity_maps(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the parity maps of all sets, one after the other, and their number per set.

    A map has a power of two of bits, so half of a larger one, combined with
    the other half, is the map that the set has in the next smaller size.
    """
    bits = 64 << np.ceil(np.log2(np.maximum(sizes * MAP_BITS / 64, 1))).astype(np.int64)
    places = np.repeat(np.cumsum(bits) - bits, sizes) + (shingles & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits.sum()) & 1 == 1, bitorder="little"), bits // 8


@F.arrow_udf(BinaryType())
def _parity(texts: pa.Array) -> pa.Array:
    found = []
    for _, data, offsets in text_chunks(texts):
        maps, lengths = parity_maps(*shingle_sets(data, offsets))
        stops = np.cumsum(lengths)
        found += [maps[a:b].tobytes() for a, b in zip((stops - lengths).tolist(), stops.tolist())]
    return pa.array(found, pa.binary())


PAIR = "class_id long, leader_id long, group_id long, leader_group long"


def possible_links(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Pairs of classes in different groups whose sizes and parity maps allow enough similarity.

    The group is (key, low, high), and the rows are these two blocks of the key.
    Each class is compared with those of the other block. Where the low block
    is 0, those of the high one are compared with each other too. Of all keys
    that a pair shares, only one returns it.
    """
    _, low, high = (x.as_py() for x in group)
    ids, groups, sizes, blocks = (rows[c].to_numpy() for c in ("class_id", "group_id", "n_shingles", "block"))
    bands = pc.list_flatten(rows["bands"]).to_numpy().reshape(-1, 2, BANDS)
    places = np.unpackbits(np.array(rows["places"][0].as_py(), np.int64).view(np.uint8), bitorder="little")
    maps = [np.frombuffer(m, np.uint64) for m in rows["parity"].to_pylist()]
    words = np.fromiter(map(len, maps), np.int64, len(maps))
    ones, others = [], []
    for length in np.unique(words).tolist():
        own, wide = np.flatnonzero(words == length), np.flatnonzero(words == 2 * length)
        order = np.concatenate([own, wide])
        # One column per class, so that all steps run along the classes.
        table = np.stack([maps[k] for k in own] + [maps[k][:length] ^ maps[k][length:] for k in wide], axis=1)
        facing = {b: np.arange(len(order)) if (low, high) == (0, b) else np.flatnonzero(blocks[order] != b) for b in np.unique(blocks[own]).tolist()}
        tables = {b: (order[at], np.ascontiguousarray(table[:, at])) for b, at in facing.items()}
        for place, one in enumerate(own.tolist()):
            first = np.searchsorted(facing[blocks[one]], place + 1)
            rest, columns = (x[..., first:] for x in tables[blocks[one]])
            apart = np.bitwise_count(columns ^ table[:, place, None]).sum(axis=0, dtype=np.int64)
            apart = np.maximum(apart, np.abs(sizes[rest] - sizes[one]))
            # Similar sets differ in at most this share of their summed sizes.
            alike = (apart * (100 + MIN_PERCENT) <= (sizes[rest] + sizes[one]) * (100 - MIN_PERCENT)) & (groups[rest] != groups[one])
            found = rest[alike]
            left, right = (bands[found] == bands[one]).argmax(axis=2).T
            others.append(found[places[left * BANDS + right] == 1])
            ones.append(np.full(len(others[-1]), one))
    one, other = np.concatenate(ones), np.concatenate(others)
    return pa.table({"class_id": ids[one], "leader_id": ids[other], "group_id": groups[one], "leader_group": groups[other]})


def _table_keys(classes: DataFrame) -> DataFrame:
    """(class_id, n_shingles, weight, key, place) for all pairs of a left and a right band that other classes share too.

    The place numbers the pairs of bands. The weight says how common a class's bands are. A band that no other class
    has can't be part of a shared key, so most documents end here.
    """
    bands = classes.select("class_id", "n_shingles", F.posexplode("bands").alias("place", "band")).select(
        "class_id", "n_shingles", F.shiftleft(F.col("place").cast("long"), 58).bitwiseOR(F.shiftrightunsigned("band", 6)).alias("band")
    )
    shared = bands.groupBy("band").agg(F.count("*").alias("classes")).where("classes > 1")
    kept = bands.join(shared, "band").groupBy("class_id", "n_shingles").agg(F.sum("classes").alias("weight"), F.collect_list("band").alias("bands"))
    border = F.lit(BANDS << 58)
    return (
        kept.select("class_id", "n_shingles", "weight", F.explode(F.filter("bands", lambda b: b < border)).alias("left"), F.filter("bands", lambda b: b >= border).alias("rights"))
        .select("class_id", "n_shingles", "weight", "left", F.explode("rights").alias("right"))
        .select("class_id", "n_shingles", "weight", F.xxhash64("left", "right").alias("key"), (F.shiftright("left", 58) * BANDS + F.shiftright("right", 58) - BANDS).alias("place"))
    )


def _distinct_tables(keys: DataFrame) -> DataFrame:
    """Only one of the keys that the same classes share; two similar documents alone have dozens in common.

    The bits of places tell which pairs of bands it stands for.
    """
    members = [F.bit_xor(F.xxhash64(F.lit(seed), F.col("class_id"))).alias(f"members_{seed}") for seed in (1, 2)]
    shared = keys.groupBy("key").agg(F.count("*").alias("classes"), F.min("place").alias("place"), *members).where("classes > 1")
    bits = [F.bit_or(F.expr(f"if(place div 64 = {k}, shiftleft(1L, int(place % 64)), 0L)")) for k in range(-(-(BANDS**2) // 64))]
    tables = shared.groupBy("classes", "members_1", "members_2").agg(F.min("key").alias("key"), F.array(*bits).alias("places"))
    return keys.drop("place").join(tables.select("key", "places"), "key")


def _with_leaders(keys: DataFrame, priority: Column) -> DataFrame:
    """Rows of the keys that still hold several groups, with the class of the highest priority there."""
    leaders = (
        keys.groupBy("key")
        .agg(F.max(F.struct(priority.alias("priority"), "class_id", "group_id", "n_shingles")).alias("leader"), F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.count("*").alias("classes"))
        .where("low < high")
        .select("key", "classes", F.col("leader.class_id").alias("leader_id"), F.col("leader.group_id").alias("leader_group"), F.col("leader.n_shingles").alias("leader_size"))
    )
    return keys.join(leaders, "key")


def _in_blocks(keys: DataFrame) -> DataFrame:
    """Rows of the keys, dealt so that any two classes of a key and different groups meet in one (key, low, high).

    The first blocks, from 0, hold the key's largest group and the later ones
    all other classes. Two blocks meet unless both are of the largest group, so
    copies grow with the number of classes outside it.
    """
    largest = (
        keys.groupBy("key", "group_id")
        .agg(F.count("*").alias("classes"))
        .groupBy("key")
        .agg(F.max(F.struct("classes", "group_id")).alias("most"), F.sum("classes").alias("classes"))
        .select("key", F.col("most.group_id").alias("largest"), F.ceil(F.col("most.classes") / BLOCK).alias("first"), F.ceil((F.col("classes") - F.col("most.classes")) / BLOCK).alias("later"))
    )
    inside, chance, last = F.col("group_id") == F.col("largest"), F.xxhash64("class_id"), F.col("first") + F.col("later") - 1
    return (
        keys.select("key", "places", "class_id", "group_id", "n_shingles")
        .join(largest, "key")
        .withColumn("block", F.when(inside, F.pmod(chance, "first")).otherwise(F.col("first") + F.pmod(chance, "later")))
        .withColumn("facing", F.explode(F.array_remove(F.sequence(F.when(inside, F.col("first")).otherwise(0), last), F.col("block"))))
        .select("key", "places", "class_id", "group_id", "n_shingles", "block", F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high"))
    )


def _with_class(sketches: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class_id) of every document; class_id is the smallest doc_id with the same set.

    Sets with at least one in COMMON documents are fewer than COMMON, so they
    are sent to all tasks. The copies of such a text need not meet in one.
    """
    same_set = ["n_shingles", "set_low", "set_high"]
    copied = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")).where("copies > 1")
    least = sketches.count() / COMMON
    common = F.broadcast(copied.where(F.col("copies") >= least).drop("copies"))
    rows = sketches.select("doc_id", *same_set)
    others = rows.join(common, same_set, "left_anti").join(copied.where(F.col("copies") < least).drop("copies"), same_set, "left")
    return rows.join(common, same_set).unionByName(others).select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest doc_id of its group.

    Words are cut at ASCII white space and A-Z lower-cased. A text of fewer than
    five words is one shingle. Null and empty texts have no shingle and stay
    alone. doc_id must be unique. Intermediate tables go to a new folder in the
    shared workspace.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(documents.select("doc_id", _sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    members = stored(_with_class(sketches), "members")
    copies = members.where("doc_id != class_id").select(F.col("doc_id").alias("class_id"))
    firsts = sketches.where("n_shingles > 0").select(F.col("doc_id").alias("class_id"), "n_shingles", "bands").join(copies, "class_id", "left_anti")
    keys = stored(_distinct_tables(_table_keys(firsts)), "keys")

    groups = stored(keys.select("class_id").distinct().withColumn("group_id", F.col("class_id")), "groups")
    texts = documents.select(F.col("doc_id").alias("class_id"), "text").join(groups.select("class_id"), "class_id", "left_semi")
    texts = stored(texts, "texts")
    leader_texts = texts.select(F.col("class_id").alias("leader_id"), F.col("text").alias("leader_text"))
    pair = ["class_id", "leader_id", "group_id", "leader_group"]
    near = F.greatest("n_shingles", "leader_size") * MIN_PERCENT <= F.least("n_shingles", "leader_size") * 100
    apart = F.col("group_id") != F.col("leader_group")

    def confirmed(pairs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The pairs, each once, and the groups that those of them link which are similar enough."""
        pairs = pairs.withColumn("low", F.least("class_id", "leader_id")).withColumn("high", F.greatest("class_id", "leader_id"))
        pairs = stored(pairs.dropDuplicates(["low", "high"]), f"pairs-{name}")
        links = (
            pairs.join(texts, "class_id")
            .join(leader_texts, "leader_id")
            .where(_alike("text", "leader_text"))
            .select(F.col("group_id").alias("one"), F.col("leader_group").alias("other"))
        )
        return pairs, stored(links, f"links-{name}")

    turn = 0
    while True:
        priority = F.xxhash64("class_id", F.lit(turn)) if turn else F.col("weight")
        keys = stored(_with_leaders(keys.select("class_id", "n_shingles", "weight", "key", "places").join(groups, "class_id"), priority), f"keys-{turn}")
        pairs, links = confirmed(keys.where(apart & near).select(pair), str(turn))
        if turn and links.count() * LINKING <= pairs.count():
            break  # comparing all finds these few links again
        turn += 1
        groups = stored(merge_labels(groups, "group_id", links), f"groups-{turn}")
        keys = keys.where("classes > 2")  # two classes have been compared by now

    maps = texts.join(keys.select("class_id").distinct(), "class_id", "left_semi").select("class_id", _parity("text").alias("parity"))
    maps = stored(maps.join(firsts.select("class_id", "bands"), "class_id"), "maps")
    possible = _in_blocks(keys).join(maps, "class_id").groupBy("key", "low", "high").applyInArrow(possible_links, PAIR)
    _, links = confirmed(possible, "all")
    groups = merge_labels(groups, "group_id", links)
    return members.join(groups, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("group_id", "class_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Group of every document, and which one of each group to keep."""
    documents = spark.read.parquet(f"{data_root}/documents.parquet")
    return near_duplicate_groups(documents).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The first document of each group of near-duplicates, with its columns as they are."""
    dropped = near_duplicate_groups(documents).where("doc_id != component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")
