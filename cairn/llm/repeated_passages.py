"""Passages that several documents share, found by content-defined chunking.

A chunk ends where a rolling gear hash of the last bytes is smallest among its neighbours, so
text that is inserted before a passage does not move the chunks within it. From each chunk on, the shortest run
of chunks with at least MIN_WORDS words is compared by digest with those of earlier documents
(with smaller ids). Runs that overlap, and do so in the same earlier document too, are one
repeated passage. Only the first GEAR_BYTES + SPREAD and the last SPREAD bytes of a shared
passage can differ in their chunks with what surrounds it. So every passage is found that has
MIN_WORDS words between them, as those of about 50 words and more have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.text import FILTER_BITS, NOT_SPACE, Words, blocks, hash_filter, may_contain, mix, span_hashes
from cairn.session import cut_lineage

MIN_WORDS = 30
# The gear hash covers this many bytes; of any SPREAD places in a row a chunk ends at one at least.
GEAR_BYTES, SPREAD = 16, 32
# The largest filter for runs that several documents hold. If it is too small, more runs are written, with the same result.
MOST_FILTER_BITS = 1 << 28

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the gear hash of the GEAR_BYTES bytes up to it: every step doubles the hash and adds the byte's code."""
    total = _GEAR[data]
    for width in (1, 2, 4, 8):
        total[width:] = total[width:] + (total[:-width] << np.uint32(width))
    return total


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end, as positions in ``data``, which holds texts that start at ``offsets``.

    A chunk ends at the smallest hash, the last of equals, of each SPREAD places in a row, and at the text's end.
    """
    text_ends = offsets[1:][np.diff(offsets) > 0]
    n = len(data) - SPREAD + 1
    if n <= 0:
        return text_ends
    # A chunk can't end within a character.
    inside = np.append((data[1:] & 0xC0) == 0x80, False)
    place = np.arange(len(data), dtype=np.uint64)
    least = (np.where(inside, np.uint64(2**32), gear_hashes(data)).astype(np.uint64) << np.uint64(31)) + (np.uint64(2**31 - 1) - place)
    for width in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-width], least[width:])
    # What the hashes cover has to lie in one text, or else a text's chunks would differ with its neighbours.
    crossing = np.zeros(n + 1, np.int64)
    np.add.at(crossing, np.clip(offsets - SPREAD + 1, 0, n), 1)
    np.add.at(crossing, np.clip(offsets + GEAR_BYTES - 1, 0, n), -1)
    chosen = least[np.cumsum(crossing[:-1]) == 0]
    cuts = np.int64(2**31) - (chosen & np.uint64(2**31 - 1)).astype(np.int64)
    return np.union1d(cuts, text_ends)


def _runs(batches):
    """One row per shortest run of chunks with MIN_WORDS words, with its place in bytes and in words.

    A word that the run holds in part counts too, so that the number depends on the run's own bytes only.
    """
    for batch in batches:
        for block in blocks(batch, batch["text"]):
            words = Words(block["text"], NOT_SPACE)
            ends = chunk_ends(words.data, words.offsets)
            starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
            text = np.searchsorted(words.offsets, starts, side="right") - 1
            before = np.searchsorted(words.end, starts, side="right")
            until = np.searchsorted(words.end, ends) + NOT_SPACE[words.data[ends - 1]]
            last = np.searchsorted(until, before + MIN_WORDS)
            first = np.flatnonzero(last < len(ends))
            first = first[text[last[first]] == text[first]]
            last, text = last[first], text[first]
            starts, ends = starts[first], ends[last]
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"].take(pa.array(text)),
                    pa.array(mix(span_hashes(words.data, starts, ends)).view(np.int64)),
                    pa.array((starts - words.offsets[text]).astype(np.int32)),
                    pa.array((ends - words.offsets[text]).astype(np.int32)),
                    pa.array((before[first] - words.bounds[text]).astype(np.int32)),
                    pa.array((until[last] - words.bounds[text]).astype(np.int32)),
                ],
                ["doc_id", "digest", "start", "end", "words_before", "words_until"],
            )


def _digests(batches):
    """The distinct digests of each document, without its id, so that little is shuffled."""
    for runs in _runs(batches):
        held = pa.Table.from_batches([runs.select(["doc_id", "digest"])]).group_by(["doc_id", "digest"], use_threads=False).aggregate([])
        yield from held.select(["digest"]).to_batches()


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every passage that a document with a smaller id holds too.

    Returns ``doc_id``, ``first_doc_id`` (the earlier document, which holds all of the passage),
    ``start`` and ``end`` (the place in the UTF-8 bytes of the text) and ``n_words``. Passages
    from different places can overlap. Documents that share nothing, and the first holder of a
    passage, have no row. Rows with the same id count as one document; a row without id can't
    be named and is left out, and a null text is empty.
    """
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    # Rows with the same id may add digests here that one document holds alone. They are left out below.
    several = cut_lineage(rows.mapInArrow(_digests, "digest bigint").groupBy("digest").count().where("count > 1").select("digest"))
    bits = min(max(FILTER_BITS, 1 << (8 * several.count()).bit_length()), MOST_FILTER_BITS)
    flags = documents.sparkSession.sparkContext.broadcast(hash_filter(several, "digest", bits))

    def shared_runs(batches):
        for runs in _runs(batches):
            yield runs.filter(pa.array(may_contain(flags.value, runs["digest"].to_numpy().view(np.uint64))))

    runs = cut_lineage(
        rows.mapInArrow(shared_runs, "doc_id bigint, digest bigint, start int, end int, words_before int, words_until int")
    )
    # Stored before the join, so that Spark can split the partition of a digest that very many documents share.
    shared = cut_lineage(
        runs.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    )
    repeats = (
        runs.join(shared, "digest")
        .where("doc_id > first_doc_id")
        .withColumn("shift", F.col("start") - F.col("first_start"))
        .drop("digest", "first_start")
        # All that follows is done by document, so that rows are shuffled once.
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "start", "end"])
    )
    # With the same shift, what overlaps here does so in the earlier document.
    source = ["doc_id", "first_doc_id", "shift"]
    in_order = Window.partitionBy(*source).orderBy("start", "end")
    starts_passage = F.when(F.lag("end").over(in_order) >= F.col("start"), 0).otherwise(1)
    return (
        repeats.withColumn("starts_passage", starts_passage)
        .withColumn("passage", F.sum("starts_passage").over(in_order))
        .groupBy(*source, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("words_until") - F.min("words_before")).cast("long").alias("n_words"),
        )
        .drop("shift", "passage")
    )


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents, in their own columns, without the passages that an earlier document holds."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = []
        for text, removed in zip(texts.to_pylist(), spans.to_pylist()):
            if removed:
                data, at, kept = text.encode(), 0, []
                for span in removed:
                    kept.append(data[at : span["start"]])
                    at = max(at, span["end"])
                text = b"".join([*kept, data[at:]]).decode()
            left.append(text)
        return pa.array(left, pa.string())

    spans = (
        repeated_passages(documents)
        .groupBy(F.col("doc_id").alias("_repeats_of"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_repeated_spans"))
    )
    joined = documents.join(spans, documents["doc_id"] == spans["_repeats_of"], "left")
    return joined.select(
        *(cut(documents["text"], spans["_repeated_spans"]).alias(c) if c == "text" else documents[c] for c in documents.columns)
    )


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
