"""Full airport load: look up every airport code used in flights and store the matches."""

import datetime as dt
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, to_json, when
from pyspark.sql.types import VariantType

from airledger.columns import AIRPORT_FIELDS, AIRPORT_TEXT_FIELDS, COORDINATES, ROUTE
from airledger.functions.json_text import (
    explode_json_fields,
    json_number,
    json_type,
    escape_numbers,
    unescape_numbers,
    with_json_value,
)
from airledger.functions.text import all_non_empty
from airledger.operators.keys import distinct_keys
from airledger.plans.lookup.archive import land_run, read_archive
from airledger.sources.airport_service import (
    RESPONSES_SCHEMA,
    AirportService,
    make_recorded_service,
)
from airledger.sources.schemas import COORDINATE_TYPES, build_schema
from airledger.sources.snapshot import Snapshot
from airledger.sources.status_log import FOUND, NOT_FOUND, append_run, read_log
from airledger.sources.tables import read_table
from airledger.workspace import checkpoint, resolve_job_folder

AIRPORTS = "airports"
# ``body`` holds the full raw response, so even rare fields are preserved.
STORED_AIRPORTS_SCHEMA = build_schema([*AIRPORT_FIELDS, "body"], **COORDINATE_TYPES)
BACKFILL_DATES = (dt.date(2021, 7, 1), dt.date(2022, 7, 1))

# Variants distinguish numbers from numeric strings, and a null ``error`` from a missing one.
_VARIANT_FIELDS = (*COORDINATES, "error")
_VARIANT_SCHEMA = build_schema(
    _VARIANT_FIELDS, **dict.fromkeys(_VARIANT_FIELDS, VariantType())
)


class LookupFolders(NamedTuple):
    """Storage paths for a lookup's raw responses, airport table and status log."""

    answers: str
    airports: str
    log: str

    @classmethod
    def under(cls, folder: str) -> Self:
        """Build all three paths as subfolders of ``folder``."""
        return cls(*(f"{folder}/{name}" for name in cls._fields))


def utc_today() -> dt.date:
    """Return the current UTC date, used as the default run date."""
    return dt.datetime.now(dt.UTC).date()


def get_airport_codes(flights: DataFrame) -> DataFrame:
    """Return the distinct origin and destination codes (``icao``) without normalizing them."""
    return distinct_keys(flights, ROUTE, "icao")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response ``body``, adding ``status`` and, for found codes, the airport columns.

    A code is found if the body is a single JSON object with no ``error`` key.
    """
    parsed = with_json_value(responses, "body", _VARIANT_SCHEMA, "typed")
    escaped = parsed.withColumn("shielded", escape_numbers(col("body")))
    variant_fields = col("typed")
    text_fields = col("texts")
    is_found = variant_fields.isNotNull() & variant_fields["error"].isNull()
    return (
        with_json_value(escaped, "shielded", build_schema(AIRPORT_TEXT_FIELDS), "texts")
        .withColumn("status", when(is_found, FOUND).otherwise(NOT_FOUND))
        .withColumns(
            {
                name: when(is_found, unescape_numbers(text_fields[name]))
                for name in AIRPORT_TEXT_FIELDS
            }
        )
        .withColumns(
            {
                name: when(is_found, json_number(variant_fields[name]))
                for name in COORDINATES
            }
        )
        .drop("typed", "shielded", "texts")
    )


def look_up_airports(codes: DataFrame, service: AirportService) -> DataFrame:
    """Look up each code. Every Spark action repeats the requests, so persist the result to reuse it."""
    return parse_responses(service(codes.select("icao"))).drop("fetched_at")


def filter_found_airports(lookup_results: DataFrame) -> DataFrame:
    """Return the airport rows from successful lookups."""
    return lookup_results.filter(col("status") == FOUND).select(
        STORED_AIRPORTS_SCHEMA.names
    )


def open_airports_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Open the airport snapshot for staging changes; raise if ``folder`` has a different layout."""
    return Snapshot(spark, folder).holding_only(AIRPORTS)


def store_airports(airports: DataFrame, folder: str) -> DataFrame:
    """Atomically replace the airport table and return the written data."""
    snapshot = open_airports_snapshot(airports.sparkSession, folder)
    written = snapshot.replace(AIRPORTS, airports)
    snapshot.commit()
    return written


def read_stored_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the airport table; raise if no lookup has committed it yet."""
    return (
        open_airports_snapshot(spark, folder)
        .loaded()
        .read(AIRPORTS, STORED_AIRPORTS_SCHEMA)
    )


def load_airports(
    codes: DataFrame, service: AirportService, folders: LookupFolders, run_date: dt.date
) -> DataFrame:
    """Archive each code's response, then rebuild the airport table and log the lookup statuses."""
    lookup_results = parse_responses(
        land_run(codes, service, folders.answers, run_date)
    )
    airports = store_airports(filter_found_airports(lookup_results), folders.airports)
    append_run(lookup_results, folders.log, run_date)
    return airports


def explode_airport_fields(airports: DataFrame) -> DataFrame:
    """Explode each stored airport's response into one row per non-null top-level field."""
    field_type = col("json_type")
    value = col("value")
    fields = explode_json_fields(airports, "body", "icao").withColumn(
        "json_type", json_type(value)
    )
    return fields.filter(field_type != "null").select(
        "icao",
        "field_name",
        field_type,
        when(field_type == "string", value.cast("string")).alias("text_value"),
        json_number(value).alias("number_value"),
        when(~field_type.isin("string", "number"), to_json(value)).alias("json_value"),
    )


def land_responses(
    flights: DataFrame, service: AirportService, folder: str
) -> DataFrame:
    """Fetch and store the responses missing from ``folder``, and return one raw row per code."""
    snapshot = Snapshot(flights.sparkSession, folder)
    cached_responses = snapshot.read("answers", RESPONSES_SCHEMA).filter(
        isnotnull("body")
    )
    pending_codes = get_airport_codes(flights).join(
        cached_responses, "icao", "left_anti"
    )
    responses = snapshot.replace(
        "answers", cached_responses.unionByName(service(pending_codes))
    )
    snapshot.commit()
    return responses


def iter_backfill_runs(
    records: DataFrame, responses: DataFrame, run_dates: Sequence[dt.date]
) -> Iterator[tuple[DataFrame, AirportService, dt.date]]:
    """Yield ``(codes, service, run_date)`` with point-in-time inputs for each run date.

    The records are scanned once for all dates.
    """
    first_seen = checkpoint(
        records.select(explode(array(*ROUTE)).alias("icao"), "received_at")
        .filter(all_non_empty("icao"))
        .groupBy("icao")
        .agg(F.min("received_at").alias("since"))
    )
    for run_date in sorted(run_dates):
        service = make_recorded_service(responses.filter(col("fetched_at") < run_date))
        yield first_seen.filter(col("since") < run_date), service, run_date


def read_recorded_service(spark: SparkSession, data_dir: str) -> AirportService:
    """Return a service that replays recorded responses from the landing table."""
    return make_recorded_service(read_table(spark, data_dir, "airport_responses"))


def airports_lookup_load(
    spark: SparkSession,
    data_dir: str,
    service: AirportService | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build the airport table from the codes used in flights and log each lookup status."""
    flights = read_table(spark, data_dir, "flights_raw")
    service = service or read_recorded_service(spark, data_dir)
    folders = LookupFolders.under(resolve_job_folder(spark, folder, "lookup"))
    return load_airports(
        get_airport_codes(flights), service, folders, utc_today()
    ).drop("body")


def airport_responses_fetch(
    spark: SparkSession,
    data_dir: str,
    service: AirportService | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the raw service response for each airport code used in flights."""
    flights = read_table(spark, data_dir, "flights_raw")
    service = service or read_recorded_service(spark, data_dir)
    return land_responses(
        flights, service, resolve_job_folder(spark, folder, "answers")
    )


def lookup_status_log(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[dt.date] = BACKFILL_DATES,
    folder: str | None = None,
) -> DataFrame:
    """Backfill the status log, using only data received before each run date."""
    flights = read_table(spark, data_dir, "flights_raw")
    responses = read_table(spark, data_dir, "airport_responses")
    folder = resolve_job_folder(spark, folder, "status-log")
    for codes, service, run_date in iter_backfill_runs(flights, responses, run_dates):
        append_run(look_up_airports(codes, service), folder, run_date)
    return read_log(spark, folder).select("run_date", "icao", "status")


def airport_answers_archive(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[dt.date] = BACKFILL_DATES,
    folder: str | None = None,
) -> DataFrame:
    """Backfill the raw response archive and return its union with the latest airport fields."""
    flights = read_table(spark, data_dir, "flights_raw")
    responses = read_table(spark, data_dir, "airport_responses")
    folders = LookupFolders.under(resolve_job_folder(spark, folder, "archive"))
    for codes, service, run_date in iter_backfill_runs(flights, responses, run_dates):
        load_airports(codes, service, folders, run_date)
    bronze = read_archive(spark, folders.answers).select(
        lit("bronze").alias("layer"),
        "run_date",
        "icao",
        col("body").alias("text_value"),
    )
    fields = explode_airport_fields(read_stored_airports(spark, folders.airports))
    tagged_fields = fields.withColumns(
        {"layer": lit("airports"), "run_date": lit(max(run_dates))}
    )
    return bronze.unionByName(tagged_fields, allowMissingColumns=True).select(
        "layer", "run_date", *fields.columns
    )
