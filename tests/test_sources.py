"""Sources and sinks: round trips and dispatch on rows built here."""

import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import collisions, layoffs
from cairn.sources import files


def sample(spark):
    return spark.createDataFrame([(1, "a, \"quoted\"", 1.5, ["x", "y"]), (2, None, None, [])],
                                 "id long, text string, v double, tags array<string>")


def test_csv_round_trip_joins_arrays(spark, scratch_dir):
    files.write_csv(sample(spark), f"{scratch_dir}/csv")
    back = files.read_csv(spark, f"{scratch_dir}/csv").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 'a, "quoted"', 1.5, "x|y"), (2, None, None, None)]


def test_parquet_and_json_round_trips(spark, scratch_dir):
    df = sample(spark)
    files.write_parquet(df, f"{scratch_dir}/t.parquet")
    files.write_json(df, f"{scratch_dir}/js")
    assert sorted(map(tuple, files.read_any(spark, f"{scratch_dir}/t.parquet").collect())) == \
        sorted(map(tuple, df.collect()))
    back = files.read_json(spark, f"{scratch_dir}/js").select("id", "text", "v").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 'a, "quoted"', 1.5), (2, None, None)]


def test_whole_document_json(spark, scratch_dir):
    path = f"{scratch_dir}/doc.json"
    with open(path, "w") as fh:
        fh.write('[\n {"company": "A", "layoff_date": "2021-01-02", "laid_off": "5"},\n'
                 ' {"company": "B", "layoff_date": "3/4/2022", "laid_off": "unknown"}\n]\n')
    h = layoffs.harmonize_file(spark, path).orderBy("company").collect()
    assert [(r.company, r.total_laid_off, r.year) for r in h] == [("A", 5.0, 2021), ("B", None, 2022)]


def test_broken_json_line_raises(spark, scratch_dir):
    path = f"{scratch_dir}/broken.json"
    with open(path, "w") as fh:
        # Deliberately cut off for the test.
        fh.write('{"a": 1}\n' * 50 + '{"a": \n' + '{"a": 2}\n' * 49)
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_json(spark, path).collect()


def test_csv_types_follow_the_known_values(spark, scratch_dir):
    path = f"{scratch_dir}/na.csv"
    with open(path, "w") as fh:
        fh.write("n,time,day,x\n22,9:30,2024-01-02,1.5\nNA,10:15,,2\n40,0:05,2024-02-03,N/A\n")
    assert dict(files.read_csv(spark, path).dtypes) == {"n": "bigint", "time": "string", "day": "date", "x": "double"}


def test_collisions_from_csv_equal_the_table(spark, sf_small, scratch_dir):
    table = files.read_table(spark, sf_small, "collisions")
    files.write_csv(table, f"{scratch_dir}/collisions")
    columns = ["collision_id", "crash_time", "latitude", "injured_persons"]
    from_csv = collisions.load_collisions_csv(spark, f"{scratch_dir}/collisions").select(columns)
    assert from_csv.where("crash_time IS NOT NULL").count() > 0
    assert from_csv.exceptAll(collisions.load_collisions(spark, sf_small).select(columns)).count() == 0


def test_unknown_suffix_raises(spark):
    with pytest.raises(ValueError):
        files.read_any(spark, "/nowhere/table.xlsx")


def test_missing_date_column_raises(spark):
    df = spark.createDataFrame([("A", "5")], "company string, laid_off string")
    with pytest.raises(ValueError):
        layoffs.harmonize_layoffs(df)


def test_headerless_tab_separated(spark, scratch_dir):
    path = f"{scratch_dir}/r.tsv"
    with open(path, "w") as fh:
        fh.write("1\t10\t4\t881250949\n2\t10\t5\t881250950\n")
    df = files.read_delimited(spark, path, ["user_id", "item_id", "rating", "timestamp"], ["long"] * 4)
    assert [tuple(r) for r in df.collect()] == [(1, 10, 4, 881250949), (2, 10, 5, 881250950)]


def test_optional_table(spark, scratch_dir):
    df = files.read_optional(spark, f"{scratch_dir}/absent", "a long")
    assert df.count() == 0 and df.columns == ["a"]


def test_dataset_catalog(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/d/.git")
    for name, size in (("layoffs.csv", 10), ("layoffs_big.csv", 30), ("layoffs.json", 50), ("other.csv", 5)):
        with open(f"{scratch_dir}/d/{name}", "w") as fh:
            fh.write("x" * size)
    with open(f"{scratch_dir}/d/.git/layoffs.csv", "w") as fh:
        fh.write("x")
    got = [os.path.basename(r.path) for r in files.rank_datasets(spark, f"{scratch_dir}/d", ["layoff"]).collect()]
    assert got == ["layoffs_big.csv", "layoffs.csv", "layoffs.json"]


def test_insights_report_written(spark, data_root, scratch_dir):
    ins = layoffs.layoff_insights_query(spark, os.path.join(data_root, "sf0.001"))
    layoffs.write_insights(ins, scratch_dir)
    lines = spark.read.text(f"{scratch_dir}/insights_report").collect()
    assert lines[0].value.startswith("- total:")
    assert spark.read.parquet(f"{scratch_dir}/insights_table").count() == ins.count()


def test_read_parquet_prunes_the_scan(spark, sf_small):
    from cairn.sources.files import read_parquet

    df = read_parquet(spark, f"{sf_small}/ratings.parquet", ["item_id", "rating"]).where("rating >= 4")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<item_id:bigint,rating:bigint>" in plan
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,4)]" in plan


def test_json_loses_no_records_silently(spark, scratch_dir):
    with open(f"{scratch_dir}/a.json", "w") as f:
        f.write("[]\n" + "".join(f'{{"a": {i}}}\n' for i in range(100)))
    assert files.read_json(spark, f"{scratch_dir}/a.json").count() == 100
    os.mkdir(f"{scratch_dir}/mixed")
    with open(f"{scratch_dir}/mixed/a.json", "w") as f:
        f.write('[\n {"a": 1},\n {"a": 2}\n]' + " " * 1000)
    with open(f"{scratch_dir}/mixed/b.json", "w") as f:
        f.write('{"a": 3}\n{"a": 4}\n')
    with pytest.raises(Exception):
        files.read_json(spark, f"{scratch_dir}/mixed").collect()
