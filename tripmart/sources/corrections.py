"""What a reissued month changed, trip by trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reissued_trips(releases: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct trips whose number of copies differs between a reissue and the release before it.

    ``trips`` holds ``release_id`` and the fields of a trip; two trips are the
    same when all fields are equal, NULLs included.  A corrected trip shows in
    its old and its new form.  Every trip is counted once for its own release
    and once for the next, so one aggregate compares all pairs of releases.
    """
    fields = [c for c in trips.columns if c != "release_id"]
    in_order = Window.partitionBy("year", "month").orderBy("published_at", "release_id")
    published = releases.filter(F.col("published_at").isNotNull())
    pairs = published.select("release_id", F.lag("release_id").over(in_order).alias("previous_release_id")).filter("previous_release_id IS NOT NULL")
    sides = pairs.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_after")).select(
        F.when(F.col("_after") == 1, F.col("release_id")).otherwise(F.col("previous_release_id")).alias("_held_by"),
        F.struct("release_id", "previous_release_id").alias("_pair"), "_after",
    )
    held = trips.join(sides, trips["release_id"] == sides["_held_by"]).drop("release_id")
    copies = held.groupBy("_pair", *fields).agg(
        F.count_if(F.col("_after") == 0).alias("copies_before"), F.count_if(F.col("_after") == 1).alias("copies_after")
    )
    return copies.filter("copies_before <> copies_after").select("_pair.*", *fields, "copies_before", "copies_after")
