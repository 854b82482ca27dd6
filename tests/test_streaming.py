"""Streams fed file by file, stopped and restarted, end equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from cairn.plans.collisions import prepare_collisions
from cairn.plans.layoffs import harmonize_layoffs, monthly_layoffs
from cairn.plans.postings import denormalize_postings, load_postings_tables
from cairn.streaming import jobs


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` single Parquet files ``slice{i}.parquet`` in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        staging = f"{folder}/.staging{i}"
        sliced.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.parquet(staging)
        written = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(f"{staging}/{written[0]}", f"{folder}/slice{i}.parquet")
        paths.append(f"{folder}/slice{i}.parquet")
    return paths


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_monthly_layoffs_stream_survives_restart(spark, data_root, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root, "sf0.01", "layoffs.parquet"))
    parts = split_into_files(source, f"{scratch_dir}/staged", 3)
    feed = f"{scratch_dir}/feed"
    os.makedirs(feed)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # First two files arrive, the stream runs and stops; then the last file (with rows
    # for months already written) arrives and the stream restarts from its checkpoint.
    for p in parts[:2]:
        os.rename(p, f"{feed}/{os.path.basename(p)}")
    jobs.stream_monthly_layoffs(spark, feed, out, ckpt, files_per_batch=1)
    os.rename(parts[2], f"{feed}/{os.path.basename(parts[2])}")
    jobs.stream_monthly_layoffs(spark, feed, out, ckpt, files_per_batch=1)
    jobs.stream_monthly_layoffs(spark, feed, out, ckpt, files_per_batch=1)
    got = jobs.read_latest(spark, out, ["month_period"]).select("month_period", "year_month", "total", "rounds")
    assert rows(got) == rows(monthly_layoffs(harmonize_layoffs(source)))


def test_hourly_injuries_stream_counts_late_reports(spark, data_root, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root, "sf0.01", "collisions.parquet"))
    feed = f"{scratch_dir}/feed"
    split_into_files(source, feed, 4)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    jobs.stream_hourly_injuries(spark, feed, out, ckpt, "*.parquet", files_per_batch=1)
    got = jobs.read_latest(spark, out, ["hour_start"]).select("hour_start", "crashes", "injured", "killed")
    assert rows(got) == rows(jobs.hourly_injuries(prepare_collisions(source)))


def test_postings_merge_stream_appends_each_row_once(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.01")
    source = spark.read.parquet(os.path.join(root, "postings.parquet"))
    parts = split_into_files(source, f"{scratch_dir}/staged", 2)
    feed = f"{scratch_dir}/feed"
    os.makedirs(feed)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    os.rename(parts[0], f"{feed}/{os.path.basename(parts[0])}")
    jobs.stream_denormalize_postings(spark, feed, root, out, ckpt, files_per_batch=1)
    os.rename(parts[1], f"{feed}/{os.path.basename(parts[1])}")
    jobs.stream_denormalize_postings(spark, feed, root, out, ckpt, files_per_batch=1)
    got = spark.read.parquet(out)
    want = denormalize_postings(load_postings_tables(spark, root))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_layoffs_of_a_table_in_parts(spark, sf_small, scratch_dir):
    table = spark.read.parquet(f"{sf_small}/layoffs.parquet")
    table.repartition(3).write.parquet(f"{scratch_dir}/layoffs.parquet")
    in_parts, whole = (jobs.stream_monthly_layoffs_query(spark, root) for root in (scratch_dir, sf_small))
    assert whole.count() > 0 and sorted(in_parts.collect()) == sorted(whole.collect())
