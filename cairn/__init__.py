"""cairn: DataFrame-in, DataFrame-out analytics operators and pipelines on Apache Spark.

The library takes messy tables (job postings, layoff reports, ratings, collisions,
surveys, launch records) from raw files to results: harmonizing schemas, cleaning,
denormalizing star schemas, tag, time, window and geographic aggregates,
correlation-based recommendation, feature building, model training, evaluation
and explanation. Every operator is a lazy Spark plan built with the DataFrame API
or ``pyspark.ml``; nothing is gathered whole on the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
