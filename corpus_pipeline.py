"""From raw documents to token ids: quality, exact and near duplicates, benchmark leaks, tokenization.

Each stage takes what the stage before has kept, as a table with the columns of the
documents, and drops whole rows. Its result is written before the next one starts, so that
a lost executor never repeats an earlier stage. Rows are told apart by ``doc_id``: those
that share an id, a null one too, are kept or dropped together, except that of exact
repeats one stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.bpe import read_definition, tokenize
from cairn.llm.decontamination import benchmark_hits
from cairn.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.quality import MIN_SCORE, learn_quality, quality_score
from cairn.llm.text import hash_filter, may_contain
from cairn.session import cut_lineage, fresh_location


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't among the dropped ones.

    A filter of fixed size proves for most ids that they stay. Only the other documents are
    joined with the dropped ids, so that few texts are shuffled.
    """
    ids = cut_lineage(dropped.select(F.col("doc_id").alias("dropped_id")).distinct())
    flags = documents.sparkSession.sparkContext.broadcast(hash_filter(ids.select(F.xxhash64("dropped_id").alias("id")), "id"))

    def found(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(flags.value, hashes.to_numpy().view(np.uint64)))

    in_doubt = F.arrow_udf(found, "boolean")(F.xxhash64("doc_id"))
    rest = documents.where(in_doubt)
    rest = rest.join(ids, rest["doc_id"].eqNullSafe(ids["dropped_id"]), "left_anti")
    return documents.where(~in_doubt).unionByName(rest)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are probably bad, by a model learned from the labels beside the documents."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(docs, model) >= MIN_SCORE)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep the one with the smallest id."""
    return drop_exact_duplicates(docs, DigestIndex(spark, fresh_location(spark, "digest-index")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the text with the smallest id."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that hold a passage of the benchmark."""
    return _without(docs, benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the text ``decoded`` from them."""
    return tokenize(docs, read_definition())


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", keep_first_copies),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("tokenization", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        location = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
