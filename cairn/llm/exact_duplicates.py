"""Exact duplicates: a persistent index of text digests, in buckets sorted by digest, that new texts are held against.

Two texts are equal when they are identical after replacing each run of ASCII white
space by one space; null counts as empty. Every step is a DataFrame operation.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import cut_lineage, fresh_location

# Digests of one bucket, about 1 GB as rows.
BUCKET_DIGESTS = 10_000_000


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with white space normalized."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    The index is a folder at ``location``, which must be storage that the whole cluster
    shares. Its digests are bucketed and sorted, so that a lookup shuffles only the new
    ones. The first texts decide how many buckets it has, one for BUCKET_DIGESTS different
    texts and ``buckets`` at least; the number is kept in the folder.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark, self.location, self.buckets = spark, location, buckets
        self.table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"

    def _open(self, new_texts: int) -> int:
        """Make the table known to the session, and the index too if there is none. Returns its number of buckets."""
        about = f"{self.location}/about"
        try:
            buckets = self.spark.read.parquet(about).first()["buckets"]
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            buckets = max(self.buckets, -(-new_texts // BUCKET_DIGESTS))
            self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(about)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{self.location}/digests'"
        )
        return buckets

    def entries(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.table):
            self._open(0)
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Look up every document, append the texts that are new, and say which rows stay.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the document that stays),
        ``group_size`` (rows of ``documents`` with this text), ``kept`` and ``text_sha256``.
        Of equal texts the smallest id stays, or the one that an earlier call indexed.
        Adding the same rows again gives the same answer, so a failed job can be repeated.
        Null ids come last: a null ``keep_id`` means that no row of the text has an id, and
        all its rows count as kept. Rows that repeat both id and text are marked alike.
        """
        rows = cut_lineage(documents.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256")))
        groups = cut_lineage(
            rows.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
        )
        buckets = self._open(groups.count())
        known = self.entries().select("text_sha256")
        new = groups.join(known.hint("merge"), "text_sha256", "left_anti")
        new.select("text_sha256", F.col("first_id").alias("keep_id")).repartition(
            buckets, "text_sha256"
        ).write.insertInto(self.table)
        # The groups are stored before the rows are joined to them, so that both sides of that join are shuffled
        # for it alone and Spark can split the partition of a text that a large part of the rows share.
        found = cut_lineage(groups.join(self.entries().hint("merge"), "text_sha256"))
        return rows.join(found, "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat id and text, one."""
    digest = "_".join(["text_sha256", *documents.columns])  # longer than any column, so no name clashes
    stay = index.add(documents).where("kept").select("doc_id", "text_sha256").distinct()
    rows = documents.withColumn(digest, text_digest(F.col("text"))).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(stay["doc_id"]) & (F.col(f"rows.`{digest}`") == stay["text_sha256"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["doc_id", digest]).select(documents.columns)


def exact_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` with the document that stays for its text, through a new index."""
    index = DigestIndex(spark, fresh_location(spark, "digest-index"))
    return index.add(spark.read.parquet(f"{root}/documents.parquet"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""
