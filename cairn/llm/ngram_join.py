"""Similarity join on sets of four-word shingles, by prefix filters under several global token orders.

If two sets of sizes n and m have a Jaccard similarity of 0.85 or more, then under any order of
all tokens they share one of their first ``spare(n) + 1`` tokens, where ``spare(n)`` is how many
tokens a set may have that the other lacks. A pair is a candidate only if that holds under every
order used here:

1. By hash. This order needs no statistics. Because the filter also holds with k common tokens
   among ``spare + k``, sets with too few common tokens at the start are set aside at once.
2. By the number of sets that hold a token, rarest first, over the sets that are left. The
   place of a common token also bounds how much two sets can still have in common.
3. and 4. By the magnitude of that number, ties in two further ways.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.near_duplicates import set_id
from cairn.llm.prefix_filter import by_rarity, common_firsts, places, spare
from cairn.llm.text import NOT_SPACE, Words, blocks, hash_filter, may_contain, run_hashes
from cairn.session import cut_lineage

SHINGLE_WORDS = 4
MIN_SIMILARITY_PERCENT = 85
# The largest filter of wanted sets, in bits. A fuller filter lets more sets through to the join behind it.
MOST_FILTER_BITS = 1 << 27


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


def _starts(texts: pa.Array) -> pa.Array:
    """Size and digest of each text's set, and its first tokens by hash."""
    sets = shingle_sets(texts)
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, sets), pa.int64()),
            pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([s[: 2 * spare(len(s), MIN_SIMILARITY_PERCENT) + 1].view(np.int64) for s in sets], pa.list_(pa.int64())),
        ],
        ["n_shingles", "set_id", "start"],
    )


def _with_common_starts(rows: DataFrame) -> DataFrame:
    """``set_id`` of the sets that share enough of their first tokens by hash with other sets.

    A partner has at least n - spare(n) tokens, and so the pair has at least
    spare(n - spare(n)) + 1 tokens in common among the first ones of both.
    """
    tokens = rows.select("set_id", F.explode("start").alias("token"))
    holders = tokens.groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    alone = holders.where("set_id = other").groupBy("set_id").agg(F.count("*").alias("alone"))
    sizes = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("n_shingles").alias("n"))
    missing = spare(F.col("n"), MIN_SIMILARITY_PERCENT)
    common = 2 * missing + 1 - F.coalesce("alone", F.lit(0))
    return sizes.join(alone, "set_id", "left").where(common > spare(F.col("n") - missing, MIN_SIMILARITY_PERCENT)).select("set_id")


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the wanted sets, computed anew from the texts, so that no other set is stored."""
    bits = min(MOST_FILTER_BITS, max(1 << 16, 1 << (16 * wanted.count()).bit_length()))
    flags = documents.sparkSession.sparkContext.broadcast(hash_filter(wanted, "set_id", bits))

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
    return sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that share first tokens under the other orders too and whose full sets are alike."""
    columns = ["n", "tokens", "first1", "first2"]
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.struct(*columns).alias(f"set_{side}")), side)
    a, b = F.col("set_a"), F.col("set_b")
    common = F.size(F.array_intersect(a["tokens"], b["tokens"]))
    alike = (100 + MIN_SIMILARITY_PERCENT) * common >= MIN_SIMILARITY_PERCENT * (a["n"] + b["n"])
    for order in columns[2:]:
        pairs = pairs.where(F.arrays_overlap(a[order], b[order]))
    return pairs.where(alike).select("a", "b")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Groups of documents that links of similarity 0.85 or more between their shingle sets connect.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id of the group. A text without words, null included, is linked with nothing.
    Rows with a null id belong to groups like any other. Repeated rows are returned as often as
    they come, other columns are ignored, and an empty table gives an empty result.

    Equal sets are one node from the start. The sets that share a first token are held
    against the one of them with the fewest rarer tokens, which in a group of changed copies
    is close to their origin. Only pairs that are in different groups after that are
    compared with each other, so no link between groups is lost.
    """
    rows = documents.select("doc_id", F.arrow_udf(_starts, "struct<n_shingles: bigint, set_id: bigint, start: array<bigint>>")("text").alias("s"))
    rows = cut_lineage(rows.select("doc_id", "s.*"))
    sets = cut_lineage(by_rarity(cut_lineage(_full_sets(documents, cut_lineage(_with_common_starts(rows)))), MIN_SIMILARITY_PERCENT))

    members = cut_lineage(places(sets))
    central = F.min_by(F.struct("set_id", "n", "place"), F.struct("place", "set_id")).alias("one")
    stars = members.groupBy("token").agg(central, F.count("*").alias("members")).where("members > 1").select("token", "one.*")
    groups = connected_components(_links(common_firsts(stars, members, "x.set_id != y.set_id", MIN_SIMILARITY_PERCENT), sets))

    labels = members.join(groups, F.col("set_id") == F.col("node"), "left")
    labels = cut_lineage(labels.select(*members.columns, F.coalesce("component", "set_id").alias("group")))
    largest = labels.groupBy("token", "group").count().groupBy("token").agg(F.max_by("group", "count").alias("largest"))
    outside = labels.join(largest, "token").where("group != largest")
    late = cut_lineage(_links(common_firsts(outside, labels, "x.group != y.group", MIN_SIMILARITY_PERCENT), sets))
    if not late.isEmpty():
        groups = connected_components(groups.union(late))

    grouped = rows.select("doc_id", "n_shingles", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
    grouped = cut_lineage(grouped.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group")))
    named = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return grouped.join(named, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def similar_documents_query(spark: SparkSession, root: str) -> DataFrame:
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
