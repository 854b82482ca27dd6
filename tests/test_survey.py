import pytest
from pyspark.sql import functions as F
from cairn.plans import survey


def test_call_list_ranks_the_likeliest_first(spark, scratch_dir):
    k = F.col("id")
    rows = spark.range(2000).select(
        k.alias("customer_id"),
        F.when(k % 101 != 0, (k * 7919 % 1000).cast("double")).alias("balance"),
        F.when(k % 5 == 0, "unknown").when(k % 3 == 0, "cook").when(k % 11 != 0, "baker").alias("job"),
        F.when(k % 4 != 0, "primary").when(k % 8 == 0, "").alias("education"),
    )
    # Customers with a high balance say yes; a fifth was never asked.
    answer = F.when(F.coalesce("balance", F.lit(0)) > 400, "yes").otherwise("no")
    rows = rows.withColumn("answer", F.when(F.col("customer_id") % 5 != 1, answer))
    found = survey.call_list(rows, out_dir=scratch_dir).orderBy("rank").collect()
    assert {r.customer_id for r in found} == {i for i in range(2000) if i % 5 == 1 and i % 4 != 0}
    assert [r.rank for r in found] == list(range(1, len(found) + 1))
    assert [(-r.probability, r.customer_id) for r in found] == sorted((-r.probability, r.customer_id) for r in found)
    metrics = spark.read.option("header", True).option("inferSchema", True).csv(f"{scratch_dir}/holdout_metrics").first()
    assert metrics.accuracy > 0.9 > metrics.commoner_share
