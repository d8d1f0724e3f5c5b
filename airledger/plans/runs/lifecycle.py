"""Run every load type against one silver flights table, rebuilding gold after each."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airledger.functions.times import month_parameter
from airledger.plans.gold.movements import BEST_AIRLINES_VIEW
from airledger.plans.inputs import read_airline_names, read_airports
from airledger.plans.runs.lake import Lake
from airledger.plans.runs.rebuild import publish_gold, write_gold
from airledger.plans.runs.traffic import refresh_traffic
from airledger.plans.silver.append import append_missing_records, load_records
from airledger.plans.silver.corrections import upsert_flights
from airledger.plans.silver.reload import reload_month
from airledger.sources.tables import read_table
from airledger.streaming.batches import read_landing_stream
from airledger.streaming.ingest import ingest_records
from airledger.workspace import ScratchSpace, resolve_job_folder


def silver_flights_lifecycle(
    spark: SparkSession,
    data_dir: str,
    full_load_cutoff: dt.date = dt.date(2021, 10, 1),
    append_cutoff: dt.date = dt.date(2022, 1, 1),
    folder: str | None = None,
) -> DataFrame:
    """Return each airport's top airline after a full load, reload, append, stream and upsert."""
    records, load_log = (
        read_table(spark, data_dir, name) for name in ("flights_raw", "load_log")
    )
    lake = Lake(resolve_job_folder(spark, folder, "lifecycle"))
    in_full_load, in_append = (
        col("received_at") < cutoff for cutoff in (full_load_cutoff, append_cutoff)
    )
    stream_records = read_landing_stream(spark, data_dir).filter(~in_append)
    stages = {
        "full": lambda: load_records(
            records.filter(in_full_load), lake.flights, load_log
        ),
        "reload": lambda: reload_month(
            records, lake.flights, month_parameter(full_load_cutoff)
        ),
        "append": lambda: append_missing_records(
            records.filter(in_append), lake.flights
        ),
        "stream": lambda: ingest_records(stream_records, lake.flights),
        "corrections": lambda: upsert_flights(records, lake.flights),
    }
    results = []
    with ScratchSpace(spark) as scratch:
        airline_names = scratch.save(read_airline_names(spark, data_dir))
        for stage, load in stages.items():
            load()
            traffic = refresh_traffic(spark, lake.flights)
            write_gold(
                traffic, airline_names, read_airports(spark, data_dir), lake.gold
            )
            record_count = traffic.agg(F.sum("count")).scalar().alias("silver_records")
            top_airlines = publish_gold(spark, lake.gold)[BEST_AIRLINES_VIEW]
            results.append(
                top_airlines.select(lit(stage).alias("stage"), record_count, "*")
            )
    return reduce(DataFrame.unionByName, results)
