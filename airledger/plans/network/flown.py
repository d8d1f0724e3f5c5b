"""The flown route graph: airports in the airport table, connected by flights that departed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit

from airledger.columns import ACTUAL_DEPARTURE, DESTINATION, ORIGIN
from airledger.operators.graph.communities import detect_communities
from airledger.operators.graph.components import connected_components
from airledger.operators.graph.pagerank import pagerank
from airledger.operators.graph.paths import shortest_path_lengths
from airledger.plans.inputs import read_airports, read_flights


def build_route_edges(
    flights: DataFrame, airports: DataFrame, *group_keys: str
) -> DataFrame:
    """Build one edge per route between two distinct known airports, weighted by departure count.

    Flights are scanned only once, here. Downstream steps use the edge table, whose size is bounded
    by the number of airports. ``group_keys`` are additional flight columns to group edges by.
    """
    return (
        flights.groupBy(
            *group_keys, col(ORIGIN).alias("src"), col(DESTINATION).alias("dst")
        )
        .agg(count(ACTUAL_DEPARTURE).alias("weight"))
        .filter((col("src") != col("dst")) & (col("weight") > 0))
        .join(airports.select(col("icao").alias("dst")), "dst")
        .join(airports.select(col("icao").alias("src")), "src")
    )


def detect_regional_markets(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Detect communities of airports with mostly internal traffic, seeded by state."""
    label = coalesce(concat(lit("state:"), "state"), concat(lit("airport:"), "icao"))
    seeds = airports.select(col("icao").alias("node"), label.alias("group"))
    markets = detect_communities(build_route_edges(flights, airports), seeds)
    return markets.toDF("icao", "links", "community")


def _read_route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_flights(spark, data_dir, ACTUAL_DEPARTURE)
    return build_route_edges(flights, read_airports(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route graph; the scores sum to 1."""
    return pagerank(_read_route_edges(spark, data_dir)).toDF("icao", "score")


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every known airport with its connected component, to find disconnected airports."""
    nodes = read_airports(spark, data_dir).select(col("icao").alias("node"))
    components = connected_components(nodes, _read_route_edges(spark, data_dir))
    return components.withColumnRenamed("node", "icao")


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs from each airport to every other reachable airport."""
    return shortest_path_lengths(_read_route_edges(spark, data_dir)).toDF(
        "from_icao", "to_icao", "legs"
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into regional markets whose traffic is mostly internal."""
    flights = read_flights(spark, data_dir, ACTUAL_DEPARTURE)
    return detect_regional_markets(flights, read_airports(spark, data_dir))
