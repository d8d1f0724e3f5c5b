"""Movement counts (departures and arrivals) and the top airline per airport."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    stack,
    struct,
    when,
    year,
)

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ACTUAL_TIMES,
    AIRLINE,
    CODES,
    DESTINATION,
    LEGAL_NAME,
    ORIGIN,
)
from airledger.functions.text import all_non_empty
from airledger.operators.keys import top_per_group
from airledger.plans.inputs import read_airline_names, read_flights, read_star_schema
from airledger.sources.snapshot import overwrite_table
from airledger.sources.tables import publish_as_view
from airledger.workspace import resolve_job_folder

BEST_AIRLINES_VIEW = "melhores_companhias_aereas"
BEST_AIRLINES_BY_YEAR_VIEW = "melhores_companhias_aereas_ano"

TOTAL_MOVEMENTS = "qtd_pousos_decolagens"


def movements(flights: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot flights into one row per departure or arrival with an actual time, in one scan.

    Returns ``passthrough_cols`` plus the airport (``icao``), the route's other airport
    (``other_end``), ``time`` and ``is_departure``.
    """

    def build_movement(
        airport_col: str, other_airport_col: str, time_col: str
    ) -> Column:
        return struct(
            col(airport_col).alias("icao"),
            col(other_airport_col).alias("other_end"),
            col(time_col).alias("time"),
            lit(airport_col == ORIGIN).alias("is_departure"),
        )

    departure = build_movement(ORIGIN, DESTINATION, ACTUAL_DEPARTURE)
    arrival = build_movement(DESTINATION, ORIGIN, ACTUAL_ARRIVAL)
    return flights.select(*passthrough_cols, inline(array(departure, arrival))).filter(
        isnotnull("time")
    )


def count_directions(departures_alias: str, arrivals_alias: str) -> list[Column]:
    """Return departure and arrival count aggregates with the given aliases."""
    is_departure = col("is_departure")
    return [
        count_if(is_departure).alias(departures_alias),
        count_if(~is_departure).alias(arrivals_alias),
    ]


def route_traffic(flights: DataFrame) -> DataFrame:
    """Count records (``qtd``), departures and arrivals per airline code and route.

    Both main views are derived from this aggregate, which is far smaller than the flights table.
    """
    return flights.groupBy(*CODES).agg(
        count("*").alias("qtd"),
        count(ACTUAL_DEPARTURE).alias("qtd_partida"),
        count(ACTUAL_ARRIVAL).alias("qtd_destino"),
    )


def yearly_traffic(flights: DataFrame, *keys: str) -> DataFrame:
    """Count records by ``keys``, airline code, route and actual departure and arrival years."""
    years = (year(time_col).alias(time_col) for time_col in ACTUAL_TIMES)
    return flights.groupBy(*keys, *CODES, *years).count()


def roll_up_yearly_traffic(yearly_counts: DataFrame) -> DataFrame:
    """Roll up the output of :func:`yearly_traffic` to the grain of :func:`route_traffic`."""

    def count_non_null(time_col: str) -> Column:
        return F.sum(when(isnotnull(time_col), col("count")).otherwise(0))

    return yearly_counts.groupBy(*CODES).agg(
        F.sum("count").alias("qtd"),
        count_non_null(ACTUAL_DEPARTURE).alias("qtd_partida"),
        count_non_null(ACTUAL_ARRIVAL).alias("qtd_destino"),
    )


def movements_by_company(traffic: DataFrame, airlines: DataFrame) -> DataFrame:
    """Sum departures, arrivals and total movements by airport code and legal name (both nullable)."""
    zero = lit(0).cast("long")
    unpivoted = stack(
        lit(2), ORIGIN, "qtd_partida", zero, DESTINATION, zero, "qtd_destino"
    )
    return (
        traffic.select(AIRLINE, unpivoted.alias("icao", "qtd_partida", "qtd_destino"))
        .join(airlines.withColumnRenamed("icao", AIRLINE), AIRLINE, "left")
        .groupBy("icao", LEGAL_NAME)
        .agg(
            F.sum("qtd_partida").alias("qtd_partida"),
            F.sum("qtd_destino").alias("qtd_destino"),
        )
        .withColumn(TOTAL_MOVEMENTS, col("qtd_partida") + col("qtd_destino"))
        .filter(col(TOTAL_MOVEMENTS) > 0)
    )


def _top_airline_per_group(
    counts: DataFrame, keys: list[str], airports: DataFrame
) -> DataFrame:
    valid_counts = counts.filter(all_non_empty("icao") & isnotnull(LEGAL_NAME))
    names = airports.select("icao", col("name").alias("nome_aeroporto"))
    return top_per_group(valid_counts, keys, [desc(TOTAL_MOVEMENTS), LEGAL_NAME]).join(
        names, "icao", "left"
    )


def get_top_airlines(
    traffic: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the airline with the most movements per airport, breaking ties by ascending name."""
    top_airlines = _top_airline_per_group(
        movements_by_company(traffic, airlines), ["icao"], airports
    )
    return top_airlines.select(
        "nome_aeroporto",
        "icao",
        LEGAL_NAME,
        "qtd_partida",
        "qtd_destino",
        TOTAL_MOVEMENTS,
    )


def get_top_airlines_by_year(
    yearly_counts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the busiest airline per year and airport, with outbound and inbound route counts."""
    group_keys = ["ano", "icao", LEGAL_NAME]
    has_route = all_non_empty("other_end")
    counts = (
        movements(yearly_counts, AIRLINE, "count")
        .withColumnRenamed("time", "ano")
        .join(airlines.withColumnRenamed("icao", AIRLINE), AIRLINE)
        .groupBy(*group_keys, "other_end", "is_departure")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys)
        .agg(
            count_if(has_route & col("is_departure")).alias("qtd_rotas_partida"),
            count_if(has_route & ~col("is_departure")).alias("qtd_rotas_destino"),
            F.sum("count").alias(TOTAL_MOVEMENTS),
        )
    )
    return _top_airline_per_group(counts, ["ano", "icao"], airports).select(
        "ano",
        "icao",
        "nome_aeroporto",
        LEGAL_NAME,
        "qtd_rotas_partida",
        "qtd_rotas_destino",
        TOTAL_MOVEMENTS,
    )


def airport_carrier_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and total movements per airport and airline."""
    traffic = route_traffic(read_flights(spark, data_dir, *ACTUAL_TIMES))
    return movements_by_company(traffic, read_airline_names(spark, data_dir))


def top_carrier_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``melhores_companhias_aereas``: each airport's most active airline."""
    flights, airlines, airports = read_star_schema(spark, data_dir, *ACTUAL_TIMES)
    return publish_as_view(
        get_top_airlines(route_traffic(flights), airlines, airports), BEST_AIRLINES_VIEW
    )


def top_carrier_per_airport_year(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store and publish ``melhores_companhias_aereas_ano``; a filter on ``ano`` reads one year."""
    flights, airlines, airports = read_star_schema(spark, data_dir, *ACTUAL_TIMES)
    top_airlines = get_top_airlines_by_year(yearly_traffic(flights), airlines, airports)
    stored = overwrite_table(
        top_airlines, resolve_job_folder(spark, folder, "top-carriers"), ["ano"]
    )
    return publish_as_view(stored, BEST_AIRLINES_BY_YEAR_VIEW)
