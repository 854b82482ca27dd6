"""Traffic collisions: the dashboard's views as tables.

Rows without coordinates are dropped first (0.0 coordinates stay), column names
are lower-cased, and the crash time is read from the date and time texts. The
views: injury map points, the centroid and 100-metre hexagon counts of one hour
of the day, a zero-filled minute breakdown, and the worst single collisions per
injured class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.scalars import combine_date_time, strip_text
from cairn.operators.schema import rename_columns
from cairn.operators.ordering import top_rows
from cairn.operators.statistics import centroid, hex_bins, minute_histogram
from cairn.sources.files import read_csv, read_table

# Injured-class parameter values and the count columns they name.
INJURED_CLASSES = {
    "pedestrians": "injured_pedestrians",
    "cyclists": "injured_cyclists",
    "motorists": "injured_motorists",
}


def prepare_collisions(raw: DataFrame) -> DataFrame:
    """Lower-case names, drop rows without coordinates, add ``crash_time``."""
    df = rename_columns(raw, lower=True)
    df = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return df.withColumn("crash_time", combine_date_time(F.col("crash_date"), F.col("crash_time"),
                                                         "MM/dd/yyyy H:mm"))


def load_collisions(spark: SparkSession, root: str) -> DataFrame:
    return prepare_collisions(read_table(spark, root, "collisions"))


def load_collisions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV export, read with a header."""
    return prepare_collisions(read_csv(spark, path))


def injury_map_points(df: DataFrame, min_injured: int = 0) -> DataFrame:
    """Coordinates of collisions injuring at least ``min_injured`` persons; no hour filter."""
    return df.where(F.col("injured_persons") >= min_injured).select(
        F.col("collision_id"), F.col("latitude"), F.col("longitude"))


def in_hour(df: DataFrame, hour: int) -> DataFrame:
    return df.where(F.hour("crash_time") == hour)


def collision_centroid(df: DataFrame, hour: int = 0) -> DataFrame:
    """Plain mean position and count of collisions in one hour of the day."""
    return centroid(in_hour(df, hour)).select(F.lit(hour).cast("int").alias("hour"), "latitude", "longitude", "n")


def collision_hex_bins(df: DataFrame, hour: int = 0, origin=(40.7, -74.0), radius_m: float = 100.0) -> DataFrame:
    """Collision counts per hexagon in one hour of the day, with each hexagon's centre."""
    return hex_bins(in_hour(df, hour), origin=origin, radius_m=radius_m)


def collisions_by_minute(df: DataFrame, hour: int = 0) -> DataFrame:
    """Sixty rows, minute 0 to 59, with the count of collisions in that minute of ``hour``."""
    return minute_histogram(df, "crash_time", hour, "crashes")


def street_injury_history(raw: DataFrame) -> DataFrame:
    """Collisions and injuries per street and year, with the change in injured persons from the year before.

    Copies of a collision count once and rows without coordinates count too. Spellings of a street that
    differ in case or outer white space are one. A year without collisions counts as 0 in
    the next one's ``change``, which is null in a street's first year.
    """
    df = rename_columns(raw, lower=True).dropDuplicates(["collision_id"])
    year = F.year(F.try_to_timestamp(strip_text("crash_date"), F.lit("MM/dd/yyyy"))).alias("year")
    classes = {"injured": "injured_persons", "pedestrians": "injured_pedestrians", "cyclists": "injured_cyclists",
               "motorists": "injured_motorists", "killed": "killed_persons"}
    rows = df.select(F.upper(strip_text("on_street_name")).alias("street"), year, *classes.values()).where("street != '' AND year IS NOT NULL")
    years = rows.groupBy("street", "year").agg(F.count("*").alias("collisions"), *(F.sum(c).alias(name) for name, c in classes.items()))
    before = Window.partitionBy("street").orderBy("year")
    last = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("injured").over(before)).otherwise(0)
    return years.withColumn("change", F.when(F.lag("year").over(before).isNotNull(), F.col("injured") - last))


def dangerous_streets(df: DataFrame, injured_class: str = "pedestrians", n: int = 5) -> DataFrame:
    """The n single collisions with the most injured persons of the class, with their
    street (as stored); ties by collision id. No hour filter."""
    kept = df.select("collision_id", "on_street_name", F.col(INJURED_CLASSES[injured_class]).cast("long").alias("injured"))
    return top_rows(kept, "on_street_name", "injured", n, at_least=1, key="collision_id").select(
        "rank", "collision_id", "on_street_name", "injured")


def collision_hotspots(df: DataFrame, min_injured: int = 0, hour: int = 0) -> DataFrame:
    """All dashboard views stacked in one long table:
    (view, rank, label, latitude, longitude, count)."""
    def view(frame, name, rank, label, lat, lon, count):
        return frame.select(F.lit(name).alias("view"), rank.cast("int").alias("rank"),
                            label.cast("string").alias("label"), lat.cast("double").alias("latitude"),
                            lon.cast("double").alias("longitude"), count.cast("long").alias("count"))

    parts = [
        view(injury_map_points(df, min_injured), "injury_map", F.lit(None), F.col("collision_id"),
             F.col("latitude"), F.col("longitude"), F.lit(1)),
        view(collision_centroid(df, hour), "centroid", F.lit(None), F.col("hour"), F.col("latitude"),
             F.col("longitude"), F.col("n")),
        view(collision_hex_bins(df, hour), "hexagon", F.lit(None), F.format_string("%d,%d", "q", "r"),
             F.col("center_lat"), F.col("center_lon"), F.col("n")),
        view(collisions_by_minute(df, hour), "minute", F.col("minute"), F.col("minute"), F.lit(None),
             F.lit(None), F.col("crashes")),
    ]
    for cls in INJURED_CLASSES:
        parts.append(view(dangerous_streets(df, cls), f"dangerous_{cls}", F.col("rank"), F.col("on_street_name"),
                          F.lit(None), F.lit(None), F.col("injured")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collision_hotspots_query(spark: SparkSession, root: str) -> DataFrame:
    return collision_hotspots(load_collisions(spark, root))


def injury_map_points_query(spark: SparkSession, root: str) -> DataFrame:
    return injury_map_points(load_collisions(spark, root))


def collision_centroid_query(spark: SparkSession, root: str) -> DataFrame:
    return collision_centroid(load_collisions(spark, root))


def collision_hex_bins_query(spark: SparkSession, root: str) -> DataFrame:
    return collision_hex_bins(load_collisions(spark, root))


def collisions_by_minute_query(spark: SparkSession, root: str) -> DataFrame:
    return collisions_by_minute(load_collisions(spark, root))


def dangerous_streets_query(spark: SparkSession, root: str) -> DataFrame:
    return dangerous_streets(load_collisions(spark, root))


# Reference SQL (DuckDB, tables as views under their names).

PREPARED_COLLISIONS_SQL = """
SELECT *, try_strptime(CRASH_DATE || ' ' || CRASH_TIME, '%m/%d/%Y %-H:%M') AS crash_ts
FROM collisions WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
"""

INJURY_MAP_POINTS_SQL = f"""
WITH c AS ({PREPARED_COLLISIONS_SQL})
SELECT COLLISION_ID AS collision_id, LATITUDE AS latitude, LONGITUDE AS longitude FROM c WHERE INJURED_PERSONS >= 0
"""

COLLISION_CENTROID_SQL = f"""
WITH c AS ({PREPARED_COLLISIONS_SQL})
SELECT 0 AS hour, avg(LATITUDE) AS latitude, avg(LONGITUDE) AS longitude, count(*) AS n
FROM c WHERE hour(crash_ts) = 0
"""

COLLISIONS_BY_MINUTE_SQL = f"""
WITH c AS ({PREPARED_COLLISIONS_SQL}),
m AS (SELECT minute(crash_ts) AS minute, count(*) AS crashes FROM c WHERE hour(crash_ts) = 0 GROUP BY 1)
SELECT CAST(s.range AS INTEGER) AS minute, coalesce(m.crashes, 0) AS crashes
FROM range(60) s LEFT JOIN m ON s.range = m.minute
"""

COLLISION_HEX_BINS_SQL = f"""
WITH c AS ({PREPARED_COLLISIONS_SQL}),
p AS (SELECT (LONGITUDE - (-74.0)) * 111320.0 * cos(radians(40.7)) AS x, (LATITUDE - 40.7) * 110540.0 AS y
      FROM c WHERE hour(crash_ts) = 0),
f AS (SELECT (sqrt(3) / 3 * x - y / 3) / 100.0 AS qf, (2.0 / 3 * y) / 100.0 AS rf FROM p),
r AS (SELECT qf, rf, round(qf) AS rx, round(rf) AS rz, round(-qf - rf) AS ry FROM f),
d AS (SELECT *, abs(rx - qf) AS dx, abs(rz - rf) AS dz, abs(ry - (-qf - rf)) AS dy FROM r),
h AS (SELECT CAST(CASE WHEN dx > dy AND dx > dz THEN -ry - rz ELSE rx END AS BIGINT) AS q,
             CAST(CASE WHEN dx > dy AND dx > dz THEN rz WHEN dy > dz THEN rz ELSE -rx - ry END AS BIGINT) AS r
      FROM d)
SELECT q, r, 40.7 + (100.0 * 1.5 * r) / 110540.0 AS center_lat,
       -74.0 + (100.0 * (sqrt(3) * q + sqrt(3) / 2 * r)) / (111320.0 * cos(radians(40.7))) AS center_lon,
       count(*) AS n
FROM h GROUP BY q, r
"""

DANGEROUS_STREETS_SQL = f"""
WITH c AS ({PREPARED_COLLISIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY INJURED_PEDESTRIANS DESC, COLLISION_ID) AS INTEGER) AS rank,
       COLLISION_ID AS collision_id, ON_STREET_NAME AS on_street_name, INJURED_PEDESTRIANS AS injured
FROM c WHERE INJURED_PEDESTRIANS >= 1 AND ON_STREET_NAME IS NOT NULL
ORDER BY INJURED_PEDESTRIANS DESC, COLLISION_ID LIMIT 5
"""

HOURLY_INJURIES_SQL = f"""
WITH c AS ({PREPARED_COLLISIONS_SQL})
SELECT date_trunc('hour', crash_ts) AS hour_start, count(*) AS crashes, sum(INJURED_PERSONS) AS injured,
       sum(KILLED_PERSONS) AS killed
FROM c WHERE crash_ts IS NOT NULL GROUP BY 1
"""


def street_injury_history_query(spark: SparkSession, root: str) -> DataFrame:
    return street_injury_history(read_table(spark, root, "collisions"))


STREET_INJURY_HISTORY_SQL = r"""
WITH c AS (SELECT DISTINCT ON (COLLISION_ID) * FROM collisions),
y AS (SELECT upper(regexp_replace(ON_STREET_NAME, '^\s+|\s+$', '', 'g')) AS street, CAST(year(strptime(CRASH_DATE, '%m/%d/%Y')) AS INTEGER) AS year,
             count(*) AS collisions, CAST(sum(INJURED_PERSONS) AS BIGINT) AS injured, CAST(sum(INJURED_PEDESTRIANS) AS BIGINT) AS pedestrians,
             CAST(sum(INJURED_CYCLISTS) AS BIGINT) AS cyclists, CAST(sum(INJURED_MOTORISTS) AS BIGINT) AS motorists,
             CAST(sum(KILLED_PERSONS) AS BIGINT) AS killed
      FROM c WHERE trim(ON_STREET_NAME) <> '' GROUP BY 1, 2)
SELECT a.*, CASE WHEN a.year > (SELECT min(year) FROM y f WHERE f.street = a.street) THEN a.injured - coalesce(b.injured, 0) END AS change
FROM y a LEFT JOIN y b ON a.street = b.street AND b.year = a.year - 1
"""
