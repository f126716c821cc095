"""Prices near stations, and the station graph inferred from listings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.graph import symmetrise_edges, compute_hop_distances
from rooftree.operators.ordered import compute_exact_quantiles
from rooftree.operators.ranking import top_n_per_group
from rooftree.plans.staging import get_latest_landed
from rooftree.plans.stations import TOTAL_DISTANCE
from rooftree.schemas import STATION_DISTANCES, STATION_NAMES
from rooftree.workspace import materialize


def aggregate_by_distance(stations: DataFrame, band_miles: float = 0.25) -> DataFrame:
    """Compute mean prices by distance band, for the nearest station and the sum of all three."""
    measures = [
        F.col("distance_from_nearest_station").alias("nearest"),
        F.col(TOTAL_DISTANCE).alias("total"),
    ]
    return (
        stations.unpivot("price", measures, "measure", "miles")
        .groupBy("measure", F.floor(F.col("miles") / band_miles).alias("band_no"))
        .agg(F.count("*").alias("n_properties"), F.avg("price").alias("avg_price"))
    )


def rank_by_median_price(stations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each borough's top stations by exact median price."""
    with_borough = stations.where(F.col("borough").isNotNull())
    medians = compute_exact_quantiles(
        with_borough,
        ["borough", "nearest_station"],
        F.col("price"),
        {"median_price": 0.5},
    ).withColumnRenamed("n_rows", "n_properties")
    order_by = [F.desc("median_price"), F.col("nearest_station")]
    return top_n_per_group(medians, ["borough"], order_by, top_n).select(
        "borough", "rank_no", "nearest_station", "n_properties", "median_price"
    )


def compute_catchments(listings: DataFrame, radius_miles: float = 0.5) -> DataFrame:
    """Aggregate the properties within `radius_miles` of each station.

    `n_exclusive` counts the properties with no other station within that radius.
    """
    stations = F.arrays_zip(
        F.array(*STATION_NAMES).alias("name"),
        F.array(*STATION_DISTANCES).alias("miles"),
    )
    nearby_stations = F.filter(
        stations, lambda s: s["name"].isNotNull() & (s["miles"] <= radius_miles)
    )
    nearby_names = F.array_distinct("in_reach.name")
    matching_stations = F.filter("in_reach", lambda s: s["name"] == F.col("station"))
    return (
        get_latest_landed(listings, "price", *STATION_NAMES, *STATION_DISTANCES)
        .select("price", nearby_stations.alias("in_reach"))
        .withColumn("station", F.explode(nearby_names))
        .groupBy("station")
        .agg(
            F.count("*").alias("n_properties"),
            F.count_if(F.size(nearby_names) == 1).alias("n_exclusive"),
            F.avg(F.array_min(matching_stations["miles"])).alias("avg_distance"),
            F.avg("price").alias("avg_price"),
        )
    )


def find_neighbour_pairs(listings: DataFrame, min_properties: int = 2) -> DataFrame:
    """Return unique unordered station pairs that co-occur for at least `min_properties` IDs."""

    def build_edge(col_a: str, col_b: str) -> Column:
        edge = F.struct(
            F.least(col_a, col_b).alias("source"),
            F.greatest(col_a, col_b).alias("target"),
        )
        return F.when(F.col(col_a) != F.col(col_b), edge)

    edges = F.array(*(build_edge(*pair) for pair in combinations(STATION_NAMES, 2)))
    return (
        listings.select("id", F.inline(edges))
        .where(F.col("source").isNotNull())
        .groupBy("source", "target")
        .agg(F.count_distinct("id").alias("n_properties"))
        .where(F.col("n_properties") >= min_properties)
        .select("source", "target")
    )


def summarise_network(listings: DataFrame) -> DataFrame:
    """Compute each station's degree, property count and hop distance from the busiest station.

    The busiest station is the one nearest to the most properties. `hops` is null for stations
    that are unreachable from it.
    """
    mentions = listings.select(
        "id", F.posexplode(F.array(*STATION_NAMES)).alias("place", "node")
    )
    stations = materialize(
        mentions.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.count_distinct(F.when(F.col("place") == 0, F.col("id"))).alias(
                "n_properties"
            )
        )
    )
    start_node = (
        stations.where("n_properties > 0")
        .orderBy(F.desc("n_properties"), "node")
        .limit(1)
    )
    edges = materialize(find_neighbour_pairs(listings))
    degrees = symmetrise_edges(edges).groupBy(F.col("source").alias("node")).count()
    return (
        stations.join(compute_hop_distances(edges, start_node), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("station"),
            "hops",
            F.zeroifnull("count").alias("n_neighbours"),
            "n_properties",
        )
    )
