"""Build and publish the gold layer, or rebuild every layer from the raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType

from airledger.columns import DESTINATION, LEGAL_NAME, ORIGIN, SENSITIVE_FIELDS
from airledger.operators.protection import tokenize
from airledger.plans.gold.movements import (
    BEST_AIRLINES_BY_YEAR_VIEW,
    BEST_AIRLINES_VIEW,
    TOTAL_MOVEMENTS,
    get_top_airlines,
    get_top_airlines_by_year,
    roll_up_yearly_traffic,
)
from airledger.plans.gold.protected_registry import PROTECTED_VIEW
from airledger.plans.gold.routes import BEST_ROUTES_VIEW, build_top_routes
from airledger.plans.lookup.airports import read_stored_airports
from airledger.plans.registry.current import get_latest_airline_names
from airledger.plans.runs.daily import FULL_TASKS, Run
from airledger.plans.runs.lake import Lake, read_silver_tables
from airledger.plans.runs.traffic import refresh_traffic
from airledger.plans.silver.airlines import read_silver_airlines
from airledger.sources.schemas import build_schema
from airledger.sources.snapshot import Snapshot
from airledger.sources.tables import publish_as_view

_MOVEMENT_COUNT_COLUMNS = ("qtd_partida", "qtd_destino", TOTAL_MOVEMENTS)
_ROUTE_COUNT_COLUMNS = ("qtd_rotas_partida", "qtd_rotas_destino", TOTAL_MOVEMENTS)
_COLUMN_TYPES = {
    "ano": IntegerType(),
    **dict.fromkeys([*_MOVEMENT_COUNT_COLUMNS, *_ROUTE_COUNT_COLUMNS], LongType()),
}

GOLD_COLUMNS = {
    BEST_ROUTES_VIEW: [
        LEGAL_NAME,
        *("name_origem", ORIGIN, "estado_uf_origem"),
        *("name_destino", DESTINATION, "estado_uf_destino"),
    ],
    BEST_AIRLINES_VIEW: [
        "nome_aeroporto",
        "icao",
        LEGAL_NAME,
        *_MOVEMENT_COUNT_COLUMNS,
    ],
    BEST_AIRLINES_BY_YEAR_VIEW: [
        "ano",
        "icao",
        "nome_aeroporto",
        LEGAL_NAME,
        *_ROUTE_COUNT_COLUMNS,
    ],
    PROTECTED_VIEW: [
        LEGAL_NAME,
        "icao",
        "iata",
        *(f"{name}_token" for name in SENSITIVE_FIELDS),
    ],
}


def write_gold(
    traffic: DataFrame,
    airline_names: DataFrame,
    airports: DataFrame,
    folder: str,
    tokenized_registry: DataFrame | None = None,
) -> None:
    """Overwrite the gold tables in one atomic commit, partitioning the yearly one by ``ano``."""
    routes = roll_up_yearly_traffic(traffic)
    views = {
        BEST_ROUTES_VIEW: build_top_routes(routes, airline_names, airports),
        BEST_AIRLINES_VIEW: get_top_airlines(routes, airline_names, airports),
        BEST_AIRLINES_BY_YEAR_VIEW: get_top_airlines_by_year(
            traffic, airline_names, airports
        ),
    }
    if tokenized_registry is not None:
        views[PROTECTED_VIEW] = tokenized_registry
    tables = Snapshot(traffic.sparkSession, folder).holding_only(*GOLD_COLUMNS)
    for name, view in views.items():
        tables.retire(name, tables.folders(name))
        partition_cols = ["ano"] if "ano" in view.columns else []
        tables.append(
            name, view.select(GOLD_COLUMNS[name]), partition_by=partition_cols
        )
    tables.commit()


def publish_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Publish the stored gold tables as SQL views, and return them by name."""
    tables, views = Snapshot(spark, folder), {}
    for name in tables.tables():
        gold_table = tables.read(
            name, build_schema(GOLD_COLUMNS[name], **_COLUMN_TYPES)
        )
        views[name] = publish_as_view(gold_table.select(GOLD_COLUMNS[name]), name)
    return views


def refresh_gold(
    spark: SparkSession, lake: Lake, salt: str | None = None
) -> dict[str, DataFrame]:
    """Recompute the gold tables from the stored silver tables, then write and publish them.

    If ``salt`` is given, also include the registry with its sensitive columns tokenized. The salt
    is never persisted.
    """
    traffic = refresh_traffic(spark, lake.flights)
    airlines = read_silver_airlines(spark, lake.airlines)
    airports = read_stored_airports(spark, lake.airports)
    tokenized_registry = tokenize(airlines, SENSITIVE_FIELDS, salt) if salt else None
    write_gold(
        traffic,
        get_latest_airline_names(airlines),
        airports,
        lake.gold,
        tokenized_registry,
    )
    return publish_gold(spark, lake.gold)


def publish_views(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Publish the stored silver and gold tables as SQL views with no plaintext sensitive fields."""
    flights, airlines, airports = read_silver_tables(spark, lake)
    # The silver views are named after their source feeds.
    silver_tables = {
        "vra": flights,
        "air_cia": airlines.drop(*SENSITIVE_FIELDS),
        "aerodromos": airports,
    }
    silver_views = {
        name: publish_as_view(table, name) for name, table in silver_tables.items()
    }
    return silver_views | publish_gold(spark, lake.gold)


def rebuild(run: Run, salt: str | None = None) -> dict[str, DataFrame]:
    """Rerun every load from the raw files without modifying them, and return the gold views."""
    for task in FULL_TASKS.values():
        task(run)
    return refresh_gold(run.spark, run.lake, salt)
