import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from cairn.llm.text import hash_filter, may_contain


def test_a_large_filter_takes_little_memory_to_collect(spark):
    hashes = spark.range(300_000).select(F.xxhash64("id").alias("hash"))
    tracemalloc.start()
    try:
        flags = hash_filter(hashes, "hash", 1 << 24)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    held = hashes.toArrow()["hash"].to_numpy().view(np.uint64)
    assert may_contain(flags, held).all() and not may_contain(flags, held + np.uint64(1)).all()
    # The flags themselves take 2 MB.
    assert peak < 16 << 20
