"""Music dashboard figures over a track table: calendar profiles, headline KPIs,
each artist's top track, cross-filtering by release year, and de-duplication.

A track table has ``track_id``, ``artist``, ``track_name``, ``release_date``,
``streams`` and ``mode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.aggregates import CALENDAR_PARTS
from cairn.operators.filters import drop_duplicate_rows, slice_by
from cairn.operators.joins import cross_filter
from cairn.operators.windows import best_per_group

TRACK_COLUMNS = ["track_id", "artist", "track_name", "release_date", "streams", "mode"]


def calendar_profile(tracks: DataFrame, parts=("year",)) -> DataFrame:
    """Track count and total streams per release year, month (1-12) or weekday
    (1 = Monday); several parts are stacked, in one scan."""
    parts = [parts] if isinstance(parts, str) else list(parts)
    d = F.col("release_date")
    keyed = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), CALENDAR_PARTS[p](d).cast("int").alias("period"))
                                for p in parts]))
    rows = tracks.where(d.isNotNull()).select(keyed.alias("k"), "streams").select("k.part", "k.period", "streams")
    return rows.groupBy("part", "period").agg(F.count(F.lit(1)).alias("tracks"),
                                              F.sum("streams").cast("long").alias("streams"))


def track_kpis(tracks: DataFrame, artist: str | None = None, year: int | None = None) -> DataFrame:
    """Tracks, total streams (0 when none), mean streams and distinct artists over the
    rows matching the optional artist and release-year filters."""
    df = slice_by(tracks, artist=artist)
    if year is not None:
        df = df.where(F.year("release_date") == year)
    return df.agg(F.count(F.lit(1)).alias("tracks"),
                  F.coalesce(F.sum("streams"), F.lit(0)).cast("long").alias("total_streams"),
                  F.avg("streams").alias("mean_streams"), F.count_distinct("artist").alias("artists"))


def artist_top_track(tracks: DataFrame) -> DataFrame:
    """Each artist's most-streamed track row; ties by lowest track id, then earliest
    release date, then track name and mode ascending, unknown values last."""
    return best_per_group(tracks.select(*TRACK_COLUMNS), "artist", "streams",
                          tiebreak=["track_id", "release_date", "track_name", "mode"])


def artist_cross_filter(tracks: DataFrame, year: int) -> DataFrame:
    """All track rows of the artists with at least one release in ``year``."""
    return cross_filter(tracks, tracks, "artist", F.year("release_date") == year).select(*TRACK_COLUMNS)


def dedupe_tracks(tracks: DataFrame) -> DataFrame:
    """One row per distinct combination of all six columns (NULLs compare equal)."""
    return drop_duplicate_rows(tracks.select(*TRACK_COLUMNS))
