"""Geocoding from a gazetteer of candidate locations per query text.

Each distinct (address, region) pair is resolved once and the answers are joined back
to the requests, so an address asked for many times costs one lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.geo import in_box

# Service box used when none is given: latitude 1 to 35, longitude 103 to 135.
SERVICE_BOX = {"north": 35.0, "south": 1.0, "east": 135.0, "west": 103.0}


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """Best candidate per query: lowest rank, then lowest latitude, then longitude."""
    best = F.min(F.struct("candidate_rank", "latitude", "longitude"))
    return gazetteer.groupBy("query").agg(best.alias("b")).select(
        "query", F.col("b.latitude").alias("latitude"), F.col("b.longitude").alias("longitude"))


def geocode_pairs(pairs: DataFrame, gazetteer: DataFrame, box: dict | None = None) -> DataFrame:
    """Coordinates for distinct (address, region) pairs.

    The best candidate for the address is the answer (source ``address``) when it lies in
    the box. Otherwise ``address + ',' + region`` is looked up and its best candidate is
    accepted unchecked (source ``address_region``); no candidate there, or no region,
    gives NULL. No candidate for the address gives NULL without a retry.
    """
    box = box or SERVICE_BOX
    best = best_candidates(gazetteer)
    first = best.select(F.col("query").alias("address"), F.col("latitude").alias("lat1"),
                        F.col("longitude").alias("lon1"))
    retry = best.select(F.col("query").alias("__retry"), F.col("latitude").alias("lat2"),
                        F.col("longitude").alias("lon2"))
    out = (pairs.join(first, "address", "left")
                .withColumn("__inside", in_box("lat1", "lon1", **box))
                .withColumn("__retry", F.when(F.col("lat1").isNotNull() & ~F.col("__inside"),
                                              F.concat(F.col("address"), F.lit(","), F.col("region")))))
    # Only pairs that need a retry are joined again: the others have no key, and would all
    # meet in one task.
    settled = out.where(F.col("__retry").isNull()).withColumns(
        {"lat2": F.lit(None).cast("double"), "lon2": F.lit(None).cast("double")})
    again = out.where(F.col("__retry").isNotNull()).join(retry, "__retry", "left")
    return settled.unionByName(again).select(
        "address", "region",
        F.when(F.col("__inside"), F.col("lat1")).otherwise(F.col("lat2")).alias("latitude"),
        F.when(F.col("__inside"), F.col("lon1")).otherwise(F.col("lon2")).alias("longitude"),
        F.when(F.col("__inside"), F.lit("address"))
         .when(F.col("lat2").isNotNull(), F.lit("address_region")).alias("source"))


def geocode_lookup(requests: DataFrame, gazetteer: DataFrame, box: dict | None = None) -> DataFrame:
    """One row per distinct (address, region) of the requests with a non-NULL address."""
    pairs = requests.where(F.col("address").isNotNull()).select("address", "region").distinct()
    return geocode_pairs(pairs, gazetteer, box)


def geocode_batch(requests: DataFrame, gazetteer: DataFrame, box: dict | None = None,
                  id_col: str = "request_id") -> DataFrame:
    """Coordinates and source for every request; NULL address gives NULLs."""
    answers = geocode_lookup(requests, gazetteer, box)
    cond = (requests["address"] == answers["address"]) & requests["region"].eqNullSafe(answers["region"])
    return requests.join(answers, cond, "left").select(
        requests[id_col], answers["latitude"], answers["longitude"], answers["source"])
