"""Jobs that locate sale parcels and points of interest against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.geo import distance_m, in_box
from landlens.operators import distance as D
from landlens.operators import records as R
from landlens.plans.sales import latest_sites
from landlens.session import fresh_path
from landlens.sources.tables import read_table

# Reference point of the distance-to-point job (degrees).
CITY_CENTRE = (1.29, 103.85)
# Box of the address filter job: north, south, east, west (degrees).
ADDRESS_BOX = {"north": 1.5, "south": 1.2, "east": 104.0, "west": 103.6}


def _pois(spark: SparkSession, data_dir: str, cols=("poi_id", "latitude", "longitude")) -> DataFrame:
    return read_table(spark, data_dir, "poi_point", list(cols))


def _addresses(spark: SparkSession, data_dir: str,
               cols=("address_dwid", "latitude", "longitude")) -> DataFrame:
    return read_table(spark, data_dir, "address_point", list(cols))


def poi_distance_to_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodesic metres from every point of interest to a fixed reference point."""
    lat, lon = CITY_CENTRE
    return _pois(spark, data_dir).select("poi_id", distance_m("latitude", "longitude", F.lit(lat), F.lit(lon))
                                         .alias("distance_m"))


def sale_poi_pairs(spark: SparkSession, data_dir: str, limit_m: float = 1000.0) -> DataFrame:
    """All (sale record, point of interest) pairs within ``limit_m``."""
    return D.distance_pairs(latest_sites(spark, data_dir), _pois(spark, data_dir), "row_id", "poi_id", limit_m)


def sale_poi_first(spark: SparkSession, data_dir: str, limit_m: float = 5000.0) -> DataFrame:
    """For each sale record, the in-range point of interest with the smallest id."""
    return D.distance_join_first(latest_sites(spark, data_dir), _pois(spark, data_dir), "row_id", "poi_id", limit_m)


def sale_poi_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest in-range distance per sale record, reduced from the pair table."""
    return D.nearest_distance(sale_poi_pairs(spark, data_dir))


def sale_nearest_poi(spark: SparkSession, data_dir: str, limit_m: float = 1000.0) -> DataFrame:
    """Nearest point of interest within ``limit_m`` of each sale record, with its id.

    Unlike the nearest-distance reduction this keeps the neighbour's id; equally near
    points go to the smaller id. Records with nothing in range are absent.
    """
    out = D.nearest_partner(sale_poi_pairs(spark, data_dir, limit_m))
    return out.select(F.col("poi_a").alias("row_id"), F.col("poi_b").alias("poi_id"), "distance_m")


def sale_zone_first(spark: SparkSession, data_dir: str, limit_m: float = 3000.0) -> DataFrame:
    """Region and zone of each sale record from the first address (smallest id) in range."""
    addresses = _addresses(spark, data_dir, ("address_dwid", "region", "zone", "latitude", "longitude"))
    out = D.region_zone(latest_sites(spark, data_dir), addresses, "row_id", limit_m, first_only=True)
    return out.select("row_id", "address_dwid", "region", "zone")


def sale_records_zoned(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Prepared sale records with zone and region filled from the first address in range.

    The same table as the sale-record load, except that ``zone`` and ``region`` come
    from the address with the smallest id within 3,000 m of the record's latest site
    (NULL when there is none). Written as a table and read back.
    """
    sales = read_table(spark, data_dir, "land_sale")
    schema = R.master_schema(read_table(spark, data_dir, "master_column"))
    records = R.preprocess_sales(R.latest_versions(sales, versions_col=None), schema, cast=True)
    zones = sale_zone_first(spark, data_dir).select("row_id", F.col("zone").alias("__zone"),
                                                    F.col("region").alias("__region"))
    cols = [F.col("__zone").alias(c) if c == "zone" else F.col("__region").alias(c) if c == "region" else F.col(c)
            for c in records.columns]
    zoned = records.join(zones, "row_id", "left").select(
        *[c.cast(records.schema[name].dataType).alias(name) for c, name in zip(cols, records.columns)])
    out = out or fresh_path(spark, "sale_records_zoned")
    zoned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def poi_region_zone(spark: SparkSession, data_dir: str, limit_m: float = 3000.0) -> DataFrame:
    """Region and zone of each point of interest from its first address in range."""
    addresses = _addresses(spark, data_dir, ("address_dwid", "region", "zone", "latitude", "longitude"))
    out = D.region_zone(_pois(spark, data_dir), addresses, "poi_id", limit_m, first_only=True)
    return out.select("poi_id", "address_dwid", "region", "zone")


def sale_zone_pairs(spark: SparkSession, data_dir: str, limit_m: float = 3000.0) -> DataFrame:
    addresses = _addresses(spark, data_dir, ("address_dwid", "region", "zone", "latitude", "longitude"))
    out = D.region_zone(latest_sites(spark, data_dir), addresses, "row_id", limit_m)
    return out.select("row_id", "address_dwid", "region", "zone")


def sale_zone_lookup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Region and zone of every address within 3 km of each sale parcel, written as a table."""
    out = out or fresh_path(spark, "sale_zone")
    sale_zone_pairs(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def site_nearest_address(spark: SparkSession, data_dir: str, limit_m: float = 3000.0) -> DataFrame:
    pairs = D.distance_pairs(_pois(spark, data_dir), _addresses(spark, data_dir), "poi_id", "address_dwid", limit_m)
    return D.nearest_distance(pairs).withColumnRenamed("poi_a", "poi_id")


def sale_nearest_station(spark: SparkSession, data_dir: str, limit_m: float = 5000.0) -> DataFrame:
    """Nearest rail station within 5 km of each sale record, and how many are in range."""
    stations = _pois(spark, data_dir, ("poi_id", "poi_type", "latitude", "longitude")) \
        .where(F.col("poi_type") == "mrt_station")
    pairs = D.distance_pairs(latest_sites(spark, data_dir), stations, "row_id", "poi_id", limit_m)
    out = D.nearest_with_count(pairs, ["poi_a"], "distance_m", "stations_in_range")
    return out.withColumnRenamed("poi_a", "row_id")


def sale_amenity_distances(spark: SparkSession, data_dir: str, limit_m: float = 2000.0) -> DataFrame:
    """Nearest distance and count within 2 km per sale record and point-of-interest type."""
    pois = _pois(spark, data_dir, ("poi_id", "poi_type", "latitude", "longitude")) \
        .where(F.col("poi_type").isNotNull())
    pairs = D.distance_pairs(latest_sites(spark, data_dir), pois, "row_id", "poi_id", limit_m,
                             ref_carry=["poi_type"])
    out = D.nearest_with_count(pairs, ["poi_a", "poi_type"], "nearest_m", "poi_count")
    return out.select(F.col("poi_a").alias("row_id"), "poi_type", "nearest_m", "poi_count")


def address_box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose coordinates lie inside the job's box (inclusive)."""
    return _addresses(spark, data_dir).where(in_box("latitude", "longitude", **ADDRESS_BOX))
