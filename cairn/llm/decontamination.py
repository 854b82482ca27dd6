"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered join.

A benchmark item is a set of windows of WINDOW_WORDS consecutive words; a shorter item is
one window. A window occurs in a document only if each of its shingles does, so it is
enough to join on one: the rarest, by occurrences over all documents. A first pass counts
shingles, and a second one looks for the rarest of each window only, so that what is kept of
the documents doesn't grow with common phrases of the benchmark. The place of that shingle fixes where the window would start, which must lie within the document, and the
words there are then compared with the whole window. Words are runs of letters and digits,
with the case of A-Z ignored, and are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.text import ALPHANUMERIC, Words, blocks, may_contain, run_hashes, sized_filter
from cairn.session import cut_lineage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Words before and after the start of a shingle that a window around it can reach.
BEFORE, AFTER = WINDOW_WORDS - SHINGLE_WORDS, WINDOW_WORDS


def _item_windows(batches):
    """Every window of every item, with its shingles; an item of fewer words than a shingle is one shingle."""
    for batch in batches:
        rows = []
        for block in blocks(batch, batch["text"]):
            words = Words(block["text"], ALPHANUMERIC)
            hashes = words.hashes()
            for item, start, end in zip(block["item_id"], words.bounds[:-1], words.bounds[1:]):
                length = min(WINDOW_WORDS, end - start)
                for at in range(start, end - length + 1) if length else ():
                    window = hashes[at : at + length]
                    shingles = run_hashes(window, min(SHINGLE_WORDS, length))
                    rows.append((item.as_py(), window.view(np.int64), shingles.view(np.int64)))
        items, windows, shingles = zip(*rows) if rows else ((), (), ())
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.string()), pa.array(windows, lists), pa.array(shingles, lists)],
            ["item_id", "window", "shingles"],
        )


def _shingles(words: Words, flags: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The places and hashes of those runs of words inside a text that ``flags`` may have."""
    hashes = words.hashes()
    places, shingles = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in lengths:
        runs = run_hashes(hashes, length)
        at = np.flatnonzero(may_contain(flags, runs))
        at = at[words.text[at] == words.text[at + length - 1]]
        places.append(at)
        shingles.append(runs[at])
    return np.concatenate(places), np.concatenate(shingles)


def _shingle_counter(flags: Broadcast, lengths: list[int]):
    """A function from batches of texts to the number of times that they have each shingle of ``flags``."""

    def count(batches):
        for batch in batches:
            for block in blocks(batch, batch["text"]):
                shingles, times = np.unique(_shingles(Words(block["text"], ALPHANUMERIC), flags.value, lengths)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(times.astype(np.int64))], ["shingle", "times"])

    return count


def _shingle_finder(flags: Broadcast, lengths: list[int]):
    """A function from texts to their number of words and the places of shingles that ``flags`` has."""

    def find(texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks(texts, texts):
            words = Words(block, ALPHANUMERIC)
            hashes = words.hashes()
            padded = np.concatenate([np.zeros(BEFORE, np.uint64), hashes, np.zeros(AFTER, np.uint64)])
            around = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + AFTER)
            places, shingles = _shingles(words, flags.value, lengths)
            order = np.argsort(places, kind="stable")
            places, shingles = places[order], shingles[order]
            hits = pa.StructArray.from_arrays(
                [
                    pa.array(places - words.bounds[words.text[places]]),
                    pa.array(shingles.view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(around[places].view(np.int64).ravel(), BEFORE + AFTER).cast(
                        pa.list_(pa.int64())
                    ),
                ],
                ["place", "shingle", "around"],
            )
            offsets = np.searchsorted(places, words.bounds).astype(np.int32)
            found.append(
                pa.StructArray.from_arrays(
                    [pa.array(words.counts), pa.ListArray.from_arrays(offsets, hits)], ["n_words", "hits"]
                )
            )
        return pa.concat_arrays(found) if found else pa.array([], _FOUND_ARROW)

    return find


_FOUND = "struct<n_words: bigint, hits: array<struct<place: bigint, shingle: bigint, around: array<bigint>>>>"
_FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("place", pa.int64()), ("shingle", pa.int64()), ("around", pa.list_(pa.int64()))]))),
    ]
)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``item_ids`` (the items with occurring windows, as text, sorted)
    and ``contaminated``. A null text has no words. An item without an id marks words but
    isn't listed. Repeated items and documents are each handled like any other row.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = cut_lineage(items.mapInArrow(_item_windows, "item_id string, window array<bigint>, shingles array<bigint>").distinct())
    shingles = windows.select("item_id", "window", F.posexplode("shingles").alias("offset", "shingle"))
    lengths = sorted(map(int, windows.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("n")).distinct().toPandas()["n"]))
    wanted = spark.sparkContext.broadcast(sized_filter(shingles.select("shingle").distinct(), "shingle"))
    frequency = documents.select("text").mapInArrow(_shingle_counter(wanted, lengths), "shingle bigint, times bigint")
    frequency = frequency.groupBy("shingle").agg(F.sum("times").alias("times"))
    rarest = cut_lineage(
        shingles.join(frequency, "shingle", "left")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle")).alias("prefix"))
        .select("item_id", "window", "prefix.shingle", "prefix.offset")
    )
    prefixes = spark.sparkContext.broadcast(sized_filter(rarest.select("shingle").distinct(), "shingle"))
    find = F.arrow_udf(_shingle_finder(prefixes, lengths), _FOUND)
    rows = cut_lineage(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", find("text").alias("found")).select(
            "row", "doc_id", "found.*"
        )
    )
    hits = rows.select("row", "n_words", F.inline("hits"))
    start, size = F.col("place") - F.col("offset"), F.size("window")
    found = (
        hits.join(rarest, "shingle")
        .where((start >= 0) & (start + size <= F.col("n_words")))
        .where(F.slice("around", F.lit(BEFORE + 1) - F.col("offset"), size) == F.col("window"))
        .select("row", "item_id", start.alias("start"), (start + size).alias("end"))
    )
    found = cut_lineage(found)
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    words = (
        found.select("row", "start", "end").distinct().select("row", covered.alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    )
    names = found.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return (
        rows.drop("hits")
        .join(words, "row", "left")
        .join(names, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def benchmark_hit_digests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_hits`` with the list of items as its length and a digest."""
    return benchmark_hits(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_hits_query(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_hit_digests(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
