"""The daily load: flights, then airlines, then the airport lookup."""

import datetime as dt
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from airledger.functions.times import month_parameter
from airledger.plans.lookup.airports import get_airport_codes, load_airports
from airledger.plans.lookup.retry import get_codes_to_retry, retry_lookup
from airledger.plans.runs.lake import Lake, read_silver_tables
from airledger.plans.runs.traffic import refresh_traffic
from airledger.plans.silver.airlines import load_airlines
from airledger.plans.silver.flights import load_flights
from airledger.sources import filesystem
from airledger.sources.airport_service import AirportService
from airledger.sources.status_log import read_log
from airledger.streaming.ingest import ingest_exports, ingest_files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Shared context passed to every task in a run."""

    spark: SparkSession
    lake: Lake
    run_date: dt.date
    service: AirportService

    @property
    def date_parameter(self) -> str:
        """The reporting month. Used only to label the run, never to filter rows."""
        return month_parameter(self.run_date)


def _flights_task(run: Run) -> None:
    load_flights(run.spark, run.lake.raw_flights, run.lake.flights)


def _airlines_task(run: Run) -> None:
    load_airlines(run.spark, run.lake.raw_airlines, run.lake.airlines)


def _airports_task(run: Run) -> None:
    routes = refresh_traffic(run.spark, run.lake.flights)
    load_airports(get_airport_codes(routes), run.service, run.lake.lookup, run.run_date)


def _incremental_flights_task(run: Run) -> None:
    ingest_files(run.spark, run.lake.raw_flights, run.lake.flights)


def _incremental_airlines_task(run: Run) -> None:
    ingest_exports(run.spark, run.lake.raw_airlines, run.lake.airlines)


def _incremental_airports_task(run: Run) -> None:
    routes = refresh_traffic(run.spark, run.lake.flights)
    codes = get_codes_to_retry(routes, read_log(run.spark, run.lake.status_log))
    retry_lookup(codes, run.service, run.lake.lookup, run.run_date)


Tasks = Mapping[str, Callable[[Run], None]]

FULL_TASKS = {
    "flights": _flights_task,
    "airlines": _airlines_task,
    "airports": _airports_task,
}
# These write to the same tables, but parse only new files and look up only missing airports.
INCREMENTAL_TASKS = {
    "flights": _incremental_flights_task,
    "airlines": _incremental_airlines_task,
    "airports": _incremental_airports_task,
}


def run_tasks(run: Run, tasks: Tasks) -> None:
    """Run the tasks in order, skipping those already completed for the run date.

    A marker file is written after each successful task, and a failure aborts the run. Tasks are
    idempotent, so an interrupted run can be resumed by calling this again.
    """
    for name, task in tasks.items():
        marker_path = f"{run.lake.runs}/{run.run_date}/{name}.done"
        if filesystem.exists(run.spark, marker_path):
            logger.info("%s is already loaded for %s", name, run.run_date)
            continue
        logger.info(
            "loading %s for %s (month %s)", name, run.run_date, run.date_parameter
        )
        task(run)
        metadata = {"task": name, "date_parameter": run.date_parameter}
        filesystem.create_text(run.spark, marker_path, json.dumps(metadata))


def run_daily(run: Run, tasks: Tasks = FULL_TASKS) -> DataFrame:
    """Start or resume the daily load and return the row count of each output table."""
    run_tasks(run, tasks)
    return _report_table_sizes(run)


def _report_table_sizes(run: Run) -> DataFrame:
    flights, airlines, airports = read_silver_tables(run.spark, run.lake)
    output_tables = [
        ("flights", 1, flights),
        ("airlines", 2, airlines),
        ("airports", 3, airports),
        ("status_log", 3, read_log(run.spark, run.lake.status_log)),
    ]
    row_counts = (
        table.agg(
            lit(name).alias("table_name"),
            lit(task_no).alias("task_no"),
            lit(run.date_parameter).alias("date_parameter"),
            count("*").alias("row_count"),
        )
        for name, task_no, table in output_tables
    )
    return reduce(DataFrame.unionByName, row_counts)
