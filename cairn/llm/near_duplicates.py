"""Near duplicates: texts whose sets of five-word shingles are alike, found by a multi-index Hamming join.

Every text gets a signature of SYMBOLS min-hash values. Two texts with Jaccard
similarity s differ in each value with probability 1 - s. Signatures are cut into
chunks; if two differ in fewer than CHUNKS * (CHUNK_ERRORS + 1) values, then by the
pigeonhole principle some chunk has at most CHUNK_ERRORS differences. Each text is therefore
indexed under every way to leave CHUNK_ERRORS values out of a chunk, and all pairs
within the distance share a key. At a similarity of 0.75 about 4 in a million links exceed it.

Before two full sets are compared, so are two sketches of SKETCH_BITS bits, one from each
of as many min-hash functions. They differ in (1 - s) / 2 of the bits, which rules most
pairs out; about one link in a million would be, at a similarity of 0.75.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.prefix_filter import by_rarity, common_firsts, places
from cairn.llm.text import NOT_SPACE, Words, blocks, hash_filter, may_contain, mix, run_hashes
from cairn.session import cut_lineage

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
CHUNKS, CHUNK_SYMBOLS, CHUNK_ERRORS = 5, 4, 2
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
SKETCH_BITS, MOST_DIFFERENT_BITS = 512, 100
# Central texts under each key that all others are held against, before those that are still apart are compared.
STARS = 6
# Sets in a block, about, when pairs are compared.
BLOCK_SETS = 250

# The values of a chunk that take part in one key.
_KEPT = np.array(
    [
        [chunk * CHUNK_SYMBOLS + i for i in kept]
        for chunk in range(CHUNKS)
        for kept in combinations(range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - CHUNK_ERRORS)
    ]
)
_rng = np.random.default_rng(7)
_SEEDS = _rng.integers(0, 2**64, (SYMBOLS, 1), np.uint64)
_FACTORS = _rng.integers(0, 2**63, (SYMBOLS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_BIT_SEEDS = _rng.integers(0, 2**32, (SKETCH_BITS, 1), np.uint32)
_BIT_FACTORS = _rng.integers(0, 2**31, (SKETCH_BITS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _rng.integers(0, 2**63, _KEPT.shape, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text of fewer words is one shingle; one without words has none."""
    sets = []
    for block in blocks(texts, texts):
        words = Words(block, NOT_SPACE)
        hashes = words.hashes()
        runs = run_hashes(hashes, SHINGLE_WORDS)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            short = 0 < end - start < SHINGLE_WORDS
            own = run_hashes(hashes[start:end], end - start) if short else runs[start : max(start, end - SHINGLE_WORDS + 1)]
            sets.append(np.unique(own))
    return sets


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest of a whole set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The min-hash values of a set, 32 bits each."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, ((shingles[at : at + (1 << 14)] ^ _SEEDS) * _FACTORS).min(axis=1))
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of SKETCH_BITS min-hash values, packed into 64-bit numbers."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_BITS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 1 << 10):
        least = np.minimum(least, ((short[at : at + (1 << 10)] ^ _BIT_SEEDS) * _BIT_FACTORS).min(axis=1))
    return np.packbits((mix(least.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)).view(np.int64)


_BITS = [f"bits{i}" for i in range(SKETCH_BITS // 64)]
_SKETCH = "struct<n_shingles: bigint, set_id: bigint, keys: array<bigint>, " + ", ".join(f"{b}: bigint" for b in _BITS) + ">"


def _sketch(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    filled = [len(s) > 0 for s in sets]
    signatures = np.array([signature(s) for s in sets], np.uint32).reshape(-1, SYMBOLS)
    keys = mix((signatures[:, _KEPT].astype(np.uint64) * _PLACES).sum(axis=2, dtype=np.uint64))
    bits = np.array([bit_sketch(s) for s in sets], np.int64).reshape(-1, len(_BITS))
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, sets), pa.int64()),
            pa.array([set_id(s) if f else None for s, f in zip(sets, filled)], pa.int64()),
            pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), len(_KEPT)).cast(pa.list_(pa.int64())),
            *map(pa.array, np.ascontiguousarray(bits.T)),
        ],
        ["n_shingles", "set_id", "keys", *_BITS],
    )


def _different_bits(x: str, y: str) -> Column:
    """The distance of two sketches in columns with these prefixes."""
    return reduce(add, (F.bit_count(F.col(x + bits).bitwiseXOR(F.col(y + bits))) for bits in _BITS))


def _may_be_alike(x: str, y: str) -> Column:
    """Whether sizes and sketches leave it open that two sets are alike."""
    sizes = F.col(x + "n_shingles"), F.col(y + "n_shingles")
    return (_different_bits(x, y) <= MOST_DIFFERENT_BITS) & (100 * F.least(*sizes) >= MIN_SIMILARITY_PERCENT * F.greatest(*sizes))


def _prefixed(rows: DataFrame) -> DataFrame:
    """The same rows with ``a_`` before each column's name."""
    return rows.select(*(F.col(c).alias(f"a_{c}") for c in rows.columns))


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the wanted sets, computed anew from the texts, so that no other set is stored."""
    flags = documents.sparkSession.sparkContext.broadcast(hash_filter(wanted, "set_id"))

    def rows(batches):
        for batch in batches:
            for block in blocks(batch, batch["text"]):
                found = {}
                for shingles in shingle_sets(block["text"]):
                    own = set_id(shingles)
                    if len(shingles) and may_contain(flags.value, np.array([own]).view(np.uint64))[0]:
                        found[own] = shingles.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], ["set_id", "shingles"]
                )

    sets = documents.select("text").mapInArrow(rows, "set_id bigint, shingles array<bigint>")
    return sets.join(wanted.distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _alike(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Those of some pairs whose sets are alike."""
    shingles = {own: values.values.to_numpy() for own, values in zip(sets["set_id"].to_pylist(), sets["shingles"])}
    alike = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
        x, y = shingles[a], shingles[b]
        common = len(np.intersect1d(x, y, assume_unique=True))
        alike.append(100 * common >= MIN_SIMILARITY_PERCENT * (len(x) + len(y) - common))
    return pairs.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are alike.

    Sets are spread over blocks, and a task gets the pairs between two blocks with the sets
    they need, each once. So a set that is in very many pairs isn't sent along with each.
    """
    n = max(1, pairs.agg(F.count_distinct("a")).first()[0] // BLOCK_SETS)
    block = F.pmod(F.xxhash64("a"), F.lit(n)) * n + F.pmod(F.xxhash64("b"), F.lit(n))
    placed = pairs.select("a", "b", block.alias("block"))
    needed = placed.select("block", F.col("a").alias("set_id")).unionByName(placed.select("block", F.col("b").alias("set_id")))
    needed = needed.distinct().join(sets, "set_id").withColumnRenamed("block", "place")
    return cut_lineage(placed.groupBy("block").cogroup(needed.groupBy("place")).applyInArrow(_alike, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents that links of similarity 0.75 or more connect.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id of the group) and ``kept`` (whether the row has that id). A text without words, null
    included, is linked with nothing. Rows with a null id belong to groups like any other;
    they are kept only where no row of the group has an id.

    Equal sets are one node from the start. The texts under one key are first held against
    STARS of them only, which share keys with the most texts and so are likely close to the
    origin of the copies. After that, every two of them that are
    still in different groups and share a key are compared, unless their rarest shingles rule out
    that they are alike. So most copies in a large group cost a few comparisons, and no link
    between groups is lost.
    """
    sketch = F.arrow_udf(_sketch, _SKETCH)
    rows = cut_lineage(documents.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    sketches = rows.where("set_id IS NOT NULL").drop("doc_id").dropDuplicates(["set_id"])
    sketches = cut_lineage(sketches)
    traits = ["set_id", "n_shingles", *_BITS]
    keyed = sketches.select(F.explode("keys").alias("key"), "set_id")
    shared = keyed.groupBy("key").agg(F.count("*").alias("sharing")).where("sharing > 1")
    sharing = cut_lineage(keyed.join(shared, "key"))
    neighbours = sharing.groupBy("set_id").agg(F.sum("sharing").alias("neighbours"))
    known = neighbours.join(sketches.select(*traits), "set_id")
    members = cut_lineage(sharing.select("key", "set_id").join(known, "set_id"))
    sets = cut_lineage(_full_sets(documents, members.select("set_id").distinct()))

    apart = (F.col("a_group") != F.col("group")) & _may_be_alike("a_", "")

    def with_partner(some: DataFrame, others: DataFrame) -> DataFrame:
        """The sets among some for which others hold one that shares a key, may be alike and is in another group."""
        return some.join(_prefixed(others), (F.col("a_key") == F.col("key")) & apart, "left_semi").select("set_id")

    def candidates(some: DataFrame, all_members: DataFrame) -> DataFrame:
        """Pairs of two groups that share a key and may be alike."""
        found = _prefixed(some).join(all_members, (F.col("a_key") == F.col("key")) & apart)
        a, b = (side("a_set_id", "set_id") for side in (F.least, F.greatest))
        return cut_lineage(found.select(a.alias("a"), b.alias("b")).distinct())

    labels = members.withColumn("group", F.col("set_id"))
    central = F.max_by(F.struct("group", *traits), F.struct("neighbours", "set_id")).alias("one")
    stars = labels.groupBy("key", F.pmod(F.xxhash64("set_id"), F.lit(STARS)).alias("pool")).agg(central).select("key", "one.*")
    groups = connected_components(_confirmed(candidates(stars, labels), sets))
    labels = members.join(groups, F.col("set_id") == F.col("node"), "left")
    labels = cut_lineage(labels.select("key", *traits, F.coalesce("component", "set_id").alias("group")))

    largest = labels.groupBy("key", "group").count().groupBy("key").agg(F.max_by("group", "count").alias("largest"))
    outside = cut_lineage(labels.join(largest, "key").where("group != largest").drop("largest"))
    undecided = cut_lineage(with_partner(outside, labels).unionByName(with_partner(labels, outside)).distinct())
    rare = by_rarity(sets.join(undecided, "set_id"), MIN_SIMILARITY_PERCENT)
    firsts = cut_lineage(places(rare).join(labels.select("set_id", "group").distinct(), "set_id"))
    late = common_firsts(firsts, firsts, "x.group != y.group AND x.set_id < y.set_id", MIN_SIMILARITY_PERCENT)
    signed = sketches.select("set_id", "n_shingles", "keys", *_BITS)
    late = late.join(_prefixed(signed), F.col("a") == F.col("a_set_id")).join(signed, F.col("b") == F.col("set_id"))
    late = late.where(F.arrays_overlap("a_keys", "keys") & _may_be_alike("a_", "")).select("a", "b")
    late = _confirmed(cut_lineage(late), sets)
    if not late.isEmpty():
        groups = connected_components(groups.union(late))

    grouped = rows.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group")
    )
    grouped = cut_lineage(grouped)
    named = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return grouped.join(named, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
