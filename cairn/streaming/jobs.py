"""Structured Streaming versions of the rollups: the same plans, fed by file streams.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes at the first unprocessed file: nothing is lost or counted twice.

Aggregating jobs run in update mode with no watermark, because rows for any
period may arrive at any time (exact repeats of old rows come last). The state
holds one row per group (a month, an hour, a title), which grows with the time
span or the catalog, not with the number of rows. Each micro-batch's updated
groups are written to their own batch folder; writing a batch again after a
restart replaces the same folder, so the sink is idempotent, and ``read_latest``
takes every group's newest version.

The merge job appends: postings stream through left joins to the static side
tables into a file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.plans.collisions import prepare_collisions
from cairn.plans.layoffs import ALIASES, harmonize_layoffs, monthly_layoffs
from cairn.plans.postings import denormalize_postings, load_postings_tables
from cairn.plans.ratings import rated_titles, title_rating_stats
from cairn.operators.schema import first_populated, snake_case_columns, snake_name
from cairn.session import fresh_location
from cairn.sources.files import read_table

BATCH_COLUMN = "_batch"


def table_stream(spark: SparkSession, folder: str, pattern: str | None = None, schema: StructType | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of a folder read as a stream, ``files_per_batch`` files per
    micro-batch; files added later are picked up by the next batch. ``pattern`` names
    the files or folders of parts within ``folder`` to read, by default all files."""
    path = f"{folder}/{pattern}" if pattern else folder
    if schema is None:
        schema = spark.read.parquet(path).schema
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    in_parts = location.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(location)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path) if in_parts else reader.option("pathGlobFilter", pattern).parquet(folder)


def versioned_upsert(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: each batch's updated rows go to their own folder, tagged
    with the batch id; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{path}/batch={batch_id}")
    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each key's newest row across all batches written by ``versioned_upsert``.

    A ``max_by`` aggregate (partial aggregation), not a window, so a key updated in
    many batches does not gather its history in one task.
    """
    df = spark.read.option("basePath", path).parquet(f"{path}/batch=*").drop("batch")
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*keys, "__row.*")


def run_update_stream(agg: DataFrame, out: str, checkpoint: str, trigger_all: bool = True):
    """Start an update-mode aggregation into a versioned sink; with ``trigger_all``,
    process everything available and stop."""
    writer = agg.writeStream.outputMode("update").foreachBatch(versioned_upsert(out)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_all else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_all:
        query.awaitTermination()
    return query


def layoff_mapping(schema: StructType) -> dict[str, str | None]:
    """Source column per standard layoff column, decided from the schema alone (the
    first candidate present), since a stream cannot be scanned ahead."""
    names = [snake_name(f.name) for f in schema.fields]
    out = {}
    for target, cands in ALIASES.items():
        out[target] = next((c for c in cands if c in names), None)
    return out


def stream_monthly_layoffs(spark: SparkSession, source: str, out: str, checkpoint: str, pattern: str | None = None,
                           files_per_batch: int | None = None, trigger_all: bool = True,
                           mapping: dict[str, str | None] | None = None):
    """Monthly layoff totals kept current as layoff rows arrive; late rows update the
    months already written. ``mapping`` names the source column of each standard one, as
    ``first_populated`` finds it in rows already there; without it the schema decides."""
    raw = table_stream(spark, source, pattern, files_per_batch=files_per_batch)
    agg = monthly_layoffs(harmonize_layoffs(raw, populated=mapping or layoff_mapping(raw.schema)))
    return run_update_stream(agg, out, checkpoint, trigger_all)


def stream_title_rating_stats(spark: SparkSession, ratings_source: str, titles: DataFrame, out: str,
                              checkpoint: str, pattern: str | None = None, files_per_batch: int | None = None,
                              trigger_all: bool = True):
    """Each title's mean rating and count, kept current as ratings arrive."""
    ratings = table_stream(spark, ratings_source, pattern, files_per_batch=files_per_batch)
    return run_update_stream(title_rating_stats(rated_titles(ratings, titles)), out, checkpoint, trigger_all)


def hourly_injuries(collisions: DataFrame) -> DataFrame:
    """Collisions, injured and killed per clock hour of the crash time."""
    return collisions.groupBy(F.date_trunc("hour", F.col("crash_time")).cast("timestamp_ntz").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("crashes"), F.sum("injured_persons").cast("long").alias("injured"),
             F.sum("killed_persons").cast("long").alias("killed")).where(F.col("hour_start").isNotNull())


def stream_hourly_injuries(spark: SparkSession, source: str, out: str, checkpoint: str, pattern: str | None = None,
                           files_per_batch: int | None = None, trigger_all: bool = True):
    """Hourly collision and injury counts, revised when late reports arrive."""
    raw = table_stream(spark, source, pattern, files_per_batch=files_per_batch)
    return run_update_stream(hourly_injuries(prepare_collisions(raw)), out, checkpoint, trigger_all)


def stream_denormalize_postings(spark: SparkSession, postings_source: str, side_root: str, out: str,
                                checkpoint: str, pattern: str | None = None, files_per_batch: int | None = None,
                                trigger_all: bool = True):
    """Merge streamed postings with the static side tables and append the merged rows
    to a Parquet folder (exactly-once file sink)."""
    tables = load_postings_tables(spark, side_root)
    tables["postings"] = table_stream(spark, postings_source, pattern, files_per_batch=files_per_batch)
    merged = denormalize_postings(tables)
    writer = merged.writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_all else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_all:
        query.awaitTermination()
    return query


# Queries over a folder of tables: each streams the whole table into a fresh
# location under the session's checkpoint folder and returns the result table.

def stream_monthly_layoffs_query(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_location(spark, "stream_monthly_layoffs")
    mapping = first_populated(snake_case_columns(read_table(spark, root, "layoffs")), ALIASES)
    stream_monthly_layoffs(spark, root, f"{base}/out", f"{base}/checkpoint", "layoffs.parquet", mapping=mapping)
    return read_latest(spark, f"{base}/out", ["month_period"]).select("month_period", "year_month", "total",
                                                                       "rounds")


def stream_title_rating_stats_query(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_location(spark, "stream_title_rating_stats")
    stream_title_rating_stats(spark, root, read_table(spark, root, "titles"), f"{base}/out", f"{base}/checkpoint",
                              "ratings.parquet")
    return read_latest(spark, f"{base}/out", ["title"]).select("title", "mean_rating", "num_ratings")


def stream_hourly_injuries_query(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_location(spark, "stream_hourly_injuries")
    stream_hourly_injuries(spark, root, f"{base}/out", f"{base}/checkpoint", "collisions.parquet")
    return read_latest(spark, f"{base}/out", ["hour_start"]).select("hour_start", "crashes", "injured", "killed")


def stream_denormalize_postings_query(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_location(spark, "stream_denormalize_postings")
    stream_denormalize_postings(spark, root, root, f"{base}/out", f"{base}/checkpoint", "postings.parquet")
    return spark.read.parquet(f"{base}/out")
