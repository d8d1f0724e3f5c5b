"""Route counts and rankings per airline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number

from airledger.columns import AIRLINE, CODES, DESTINATION, LEGAL_NAME, ORIGIN, ROUTE
from airledger.functions.text import place
from airledger.operators.keys import top_per_group
from airledger.plans.inputs import read_star_schema
from airledger.sources.tables import publish_as_view

BEST_ROUTES_VIEW = "melhores_rotas"

_SUFFIX = {ORIGIN: "origem", DESTINATION: "destino"}


def alias_airport_columns(airports: DataFrame, airport_col: str) -> DataFrame:
    """Select airport code, name and location, aliased as origin or destination columns."""
    return airports.select(
        col("icao").alias(airport_col),
        col("name").alias(f"name_{_SUFFIX[airport_col]}"),
        place("county", "country_iso").alias(f"estado_uf_{_SUFFIX[airport_col]}"),
    )


def count_by_codes(flights: DataFrame) -> DataFrame:
    """Count records (``qtd``) per airline code and route.

    This is the only step that scans every flight; all joins run on the aggregated result.
    """
    return flights.groupBy(*CODES).agg(count("*").alias("qtd"))


def count_by_company(
    code_counts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Sum counts by legal name and route, keeping only routes between named airports."""
    # Use inner joins: Spark would push a semi join below the aggregation and run it on every flight.
    named_airports = airports.filter(isnotnull("name")).select("icao")
    return (
        code_counts.join(airlines.withColumnRenamed("icao", AIRLINE), AIRLINE)
        .filter(isnotnull(LEGAL_NAME))
        .join(named_airports.toDF(ORIGIN), ORIGIN)
        .join(named_airports.toDF(DESTINATION), DESTINATION)
        .groupBy(LEGAL_NAME, *ROUTE)
        .agg(F.sum("qtd").alias("qtd"))
    )


def _route_rank_order() -> list[Column | str]:
    return [desc("qtd"), *ROUTE]


def get_top_route_per_company(company_counts: DataFrame) -> DataFrame:
    """Return each company's most frequent route, breaking ties by ascending airport codes."""
    return top_per_group(company_counts, [LEGAL_NAME], _route_rank_order())


def build_top_routes(
    code_counts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each company's most frequent route with the name and location of both airports."""
    return (
        get_top_route_per_company(count_by_company(code_counts, airlines, airports))
        .join(alias_airport_columns(airports, ORIGIN), ORIGIN)
        .join(alias_airport_columns(airports, DESTINATION), DESTINATION)
        .select(
            LEGAL_NAME,
            "name_origem",
            ORIGIN,
            "estado_uf_origem",
            "name_destino",
            DESTINATION,
            "estado_uf_destino",
        )
    )


def rank_routes(
    code_counts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each company's routes with their record count, share and rank."""
    company_window = Window.partitionBy(LEGAL_NAME)
    return count_by_company(code_counts, airlines, airports).withColumns(
        {
            "share": col("qtd") / F.sum("qtd").over(company_window),
            "route_rank": row_number().over(
                company_window.orderBy(*_route_rank_order())
            ),
        }
    )


def top_route_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``melhores_rotas``: each airline's most frequent route."""
    flights, airlines, airports = read_star_schema(spark, data_dir)
    return publish_as_view(
        build_top_routes(count_by_codes(flights), airlines, airports), BEST_ROUTES_VIEW
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and ranks for each airline's routes."""
    flights, airlines, airports = read_star_schema(spark, data_dir)
    return rank_routes(count_by_codes(flights), airlines, airports)
