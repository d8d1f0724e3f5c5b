"""Route recommendations for each airline, based on the networks of similar airlines.

Matrix factorisation embeds each airline by the airports it serves, so similar airlines have a high
cosine similarity. Summing the vectors of a route's operators gives their total similarity to any
airline in a single dot product, which avoids comparing airlines pairwise.
"""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, desc, log1p, struct, zip_with

from airledger.columns import ACTUAL_DEPARTURE, AIRLINE, DESTINATION, ORIGIN
from airledger.operators.graph.edges import symmetrize_edges
from airledger.operators.joins import join_dimension
from airledger.operators.keys import top_per_group
from airledger.operators.skew import shuffle_tasks
from airledger.plans.inputs import read_airports, read_flights
from airledger.plans.network.flown import build_route_edges
from airledger.sources.tables import empty_table
from airledger.workspace import checkpoint

ROUTES_PER_AIRLINE = 5
FACTORS = 16
# Doubling the iterations does not improve recall on held-out routes; a test verifies this.
ITERATIONS = 10
# Base support per operator: even one with zero similarity indicates demand for the route.
BASE_SUPPORT = 0.1
# Smoothing added to the destination share so airports the airline does not yet serve can score.
NEW_AIRPORT_SHARE = 0.005

RECOMMENDATIONS_SCHEMA = (
    f"{AIRLINE} string, recommendation_rank int, {ORIGIN} string, {DESTINATION} string, "
    "operators bigint, score double"
)


def _compute_airport_shares(airline_routes: DataFrame) -> DataFrame:
    """Compute the ``share`` of each airport (``src``) in each airline's movements."""
    movements = airline_routes.groupBy(AIRLINE, "src").agg(
        F.sum("weight").alias("movements")
    )
    totals = airline_routes.groupBy(AIRLINE).agg(F.sum("weight").alias("total"))
    return movements.join(totals, AIRLINE).withColumn(
        "share", col("movements") / col("total")
    )


def _fit_airline_vectors(airport_shares: DataFrame, iterations: int) -> DataFrame:
    """Fit ALS and return a unit ``vector`` per airline, with the hash of its code as ``id``."""
    ratings = airport_shares.select(
        F.hash(AIRLINE).alias("user"),
        F.hash("src").alias("item"),
        log1p("movements").alias("rating"),
    )
    als = ALS(
        rank=FACTORS, maxIter=iterations, implicitPrefs=True, nonnegative=True, seed=0
    )
    factors = als.fit(ratings).userFactors.withColumn(
        "raw", array_to_vector("features")
    )
    return (
        Normalizer(inputCol="raw", outputCol="vector")
        .transform(factors)
        .select("id", "vector")
    )


def recommend_routes(
    flights: DataFrame,
    airports: DataFrame,
    limit: int = ROUTES_PER_AIRLINE,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return each airline's top-scoring routes among those it does not fly in either direction.

    Candidates are routes that other airlines fly from an airport it serves. The ``score`` is the
    similarity of the route's ``operators`` to the airline, weighted by the airline's share of
    movements at both endpoints. The endpoint with the larger share is reported as the origin.
    """
    edges = build_route_edges(flights.filter(col(AIRLINE) != ""), airports, AIRLINE)
    airline_routes = checkpoint(
        symmetrize_edges(edges)
        .groupBy(AIRLINE, "src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    if airline_routes.isEmpty():
        return empty_table(flights.sparkSession, RECOMMENDATIONS_SCHEMA)
    airport_shares = checkpoint(_compute_airport_shares(airline_routes))
    vectors = checkpoint(_fit_airline_vectors(airport_shares, iterations))
    join_condition = F.hash(AIRLINE) == col("id")
    route_vectors = (
        airline_routes.join(vectors, join_condition)
        .groupBy("src", "dst")
        .agg(
            count("*").alias("operators"),
            vector_to_array(Summarizer.sum(col("vector"))).alias("theirs"),
        )
    )
    origins = airport_shares.join(vectors, join_condition).select(
        AIRLINE, "src", "share", vector_to_array(col("vector")).alias("own")
    )
    destinations = airport_shares.select(AIRLINE, "src", "share").toDF(
        AIRLINE, "dst", "far_share"
    )
    products = zip_with("own", "theirs", lambda x, y: x * y)
    support = aggregate(
        products, BASE_SUPPORT * col("operators"), lambda acc, x: acc + x
    )
    # The airport count bounds the route table, so partition by airline to avoid skew on hubs.
    origins_by_airline = origins.repartition(shuffle_tasks(origins), AIRLINE)
    candidates = (
        join_dimension(origins_by_airline, route_vectors, ["src"], "inner")
        .join(airline_routes, [AIRLINE, "src", "dst"], "left_anti")
        .join(destinations, [AIRLINE, "dst"], "left")
        .fillna(0, ["far_share"])
        .filter(struct("share", "dst") > struct("far_share", "src"))
        .withColumn(
            "score", support * col("share") * (col("far_share") + NEW_AIRPORT_SHARE)
        )
        .withColumnsRenamed({"src": ORIGIN, "dst": DESTINATION})
    )
    order = [desc("score"), ORIGIN, DESTINATION]
    return top_per_group(
        candidates, [AIRLINE], order, limit, "recommendation_rank"
    ).select(AIRLINE, "recommendation_rank", ORIGIN, DESTINATION, "operators", "score")


def new_route_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new routes for each airline, ranked by what similar airlines fly."""
    flights = read_flights(spark, data_dir, ACTUAL_DEPARTURE)
    return recommend_routes(flights, read_airports(spark, data_dir))
