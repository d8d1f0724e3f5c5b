"""Bronze archive of the unmodified service responses from every lookup run."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airledger.sources.airport_service import RESPONSES_SCHEMA, AirportService
from airledger.sources.snapshot import Snapshot

_TABLE = "answers"
_ARCHIVE_SCHEMA = f"{RESPONSES_SCHEMA}, run_date date"


def land_run(
    codes: DataFrame, service: AirportService, folder: str, run_date: dt.date
) -> DataFrame:
    """Fetch and archive the responses missing for ``run_date``, and return each code's response.

    All downstream tables are built from the archive, so reruns are idempotent: they repeat no
    requests and produce the same result even if the service's responses have since changed.
    """
    snapshot = Snapshot(codes.sparkSession, folder).holding_only(_TABLE)
    codes = codes.select("icao")
    partition = run_date.isoformat()
    pending_codes = codes.join(
        snapshot.read(_TABLE, _ARCHIVE_SCHEMA, [partition]), "icao", "left_anti"
    )
    responses = service(pending_codes).withColumn("run_date", lit(run_date))
    is_first_attempt = partition not in snapshot.parts(_TABLE)
    appended = snapshot.append(_TABLE, responses, lit(partition), gather=False)
    snapshot.commit()
    if is_first_attempt:
        return appended
    return snapshot.read(_TABLE, _ARCHIVE_SCHEMA, [partition]).join(
        codes, "icao", "left_semi"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived ``icao``, ``fetched_at`` and raw ``body`` for every ``run_date``."""
    return Snapshot(spark, folder).read(_TABLE, _ARCHIVE_SCHEMA)
