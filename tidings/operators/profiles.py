"""Authors' profiles over time, from the author lists of search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.search import AUTHOR_COLUMNS, response_users


def newest_sightings(sightings: DataFrame) -> DataFrame:
    """One row for each author and time of fetching: that of the largest ``response_id``."""
    row = F.struct("response_id", *AUTHOR_COLUMNS)
    return (sightings.groupBy("user_id", "fetched_at").agg(F.max_by(row, "response_id").alias("row"))
            .select("user_id", "fetched_at", "row.*"))


def profile_sightings(responses: DataFrame) -> DataFrame:
    """``user_id, fetched_at, response_id`` and the profile that each author had at each time of fetching."""
    return newest_sightings(response_users(responses, carry=("fetched_at",)))


def profile_spans(sightings: DataFrame) -> DataFrame:
    """Each unbroken series of an author's sightings with the same profile, and the time that it holds for.

    ``sightings`` are those of :func:`profile_sightings`. A span ends where the author's next one starts; the
    latest has no end. A profile that comes back after another one starts a new span.
    """
    in_order = Window.partitionBy("user_id").orderBy("fetched_at")
    profile = F.struct(*AUTHOR_COLUMNS)
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(in_order))
    series = (sightings.select("user_id", "fetched_at", profile.alias("profile"))
              .withColumn("changed", changed.cast("int"))
              .withColumn("series", F.sum("changed").over(in_order)))
    spans = series.groupBy("user_id", "series").agg(
        F.min("fetched_at").alias("valid_from"), F.first("profile").alias("profile"), F.count("*").alias("sightings"))
    return spans.select("user_id", "valid_from", F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
                        .alias("valid_to"), "profile.*", "sightings")
