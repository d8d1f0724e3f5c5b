"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    left,
    length,
    lit,
    spark_partition_id,
    split,
    substr,
    xxhash64,
)

from airledger.columns import (
    ACTUAL_DEPARTURE,
    AIRLINE,
    DEPARTURE_TIMES,
    DESTINATION,
    FLIGHT_MONTH,
    FLIGHT_NUMBER,
    ORIGIN,
    ROUTE,
    SCHEDULED_DEPARTURE,
)
from airledger.functions.text import all_non_empty
from airledger.functions.times import month_of, seconds_between
from airledger.plans.inputs import read_flights
from airledger.plans.traffic.airports import departures
from airledger.sources.snapshot import overwrite_table
from airledger.workspace import resolve_job_folder

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
SERVICE_SKETCH_BITS = 14
# Exact up to this many flights; above that, rank error is below 0.07% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
DELAY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
# With this many counters, the error in a route's count is below 0.035% of all flights.
ROUTE_COUNTERS = 10_000
ROUTE_COUNT_ERROR = 3.5 / ROUTE_COUNTERS
HEAVY_ROUTE_SHARE = 0.002

_SERVICE_KEY = (AIRLINE, FLIGHT_NUMBER, DESTINATION)
_MERGE_SHARDS = 512


def _group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    """Group by keys and shard for a partial merge, so no single task receives every sketch."""
    return df.withColumn("shard", spark_partition_id() % _MERGE_SHARDS).groupBy(
        *keys, "shard"
    )


def build_monthly_service_sketches(flights: DataFrame) -> DataFrame:
    """Count records and build a HyperLogLog sketch of departing services per airport and month."""
    return (
        departures(flights, SCHEDULED_DEPARTURE)
        .filter(all_non_empty(*_SERVICE_KEY))
        .groupBy("icao", month_of(SCHEDULED_DEPARTURE).alias(FLIGHT_MONTH))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64(*_SERVICE_KEY), SERVICE_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per airport and month, merging sketches for an ``all`` total."""
    periods = explode(array(FLIGHT_MONTH, lit("all")))
    return (
        sketches.withColumn(FLIGHT_MONTH, periods)
        .groupBy("icao", FLIGHT_MONTH)
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("services"),
        )
    )


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate each airline's departure delay quantiles, in seconds, using KLL sketches."""
    delay = seconds_between(SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE)
    valid_flights = flights.filter(all_non_empty(AIRLINE) & delay.isNotNull())
    partial_sketches = _group_by_shard(valid_flights, AIRLINE).agg(
        kll_sketch_agg_bigint(delay, QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    return partial_sketches.groupBy(AIRLINE).agg(
        kll_sketch_get_n_bigint(sketch).alias("flights"),
        *(
            kll_sketch_get_quantile_bigint(sketch, lit(rank)).alias(name)
            for name, rank in DELAY_QUANTILES.items()
        ),
    )


def find_heavy_hitter_routes(
    flights: DataFrame, share: float = HEAVY_ROUTE_SHARE
) -> DataFrame:
    """Find all routes with at least ``share`` of the records; may include some just below it.

    Each task emits one frequent-items sketch, regardless of route cardinality.
    """
    min_share = share - ROUTE_COUNT_ERROR / 2
    if min_share <= ROUTE_COUNT_ERROR:
        raise ValueError(
            f"a share of {share} is too small to tell from the sketch's error"
        )
    # The sketch needs one string per route; prefix the origin's length to keep it unambiguous.
    route_key = concat_ws(":", length(ORIGIN), concat(*ROUTE))
    top_k = lit(math.ceil(1 / (min_share - ROUTE_COUNT_ERROR)))
    partial_sketches = _group_by_shard(flights.filter(all_non_empty(*ROUTE))).agg(
        count("*").alias("records"),
        call_function("approx_top_k_accumulate", route_key, lit(ROUTE_COUNTERS)).alias(
            "sketch"
        ),
    )
    sketch = call_function("approx_top_k_combine", col("sketch"), lit(ROUTE_COUNTERS))
    # Group by a constant so that empty input returns no rows instead of merging zero sketches.
    summary = partial_sketches.groupBy(lit("all")).agg(
        F.sum("records").alias("records"),
        call_function("approx_top_k_estimate", sketch, top_k).alias("routes"),
    )
    key_parts = split("item", ":", 2)
    origin_length = key_parts[0].cast("int")
    codes = key_parts[1]
    return (
        summary.select("records", inline("routes"))
        .filter(col("count") >= col("records") * min_share)
        .select(
            left(codes, origin_length).alias(ORIGIN),
            substr(codes, origin_length + 1).alias(DESTINATION),
            col("count").alias("flights"),
        )
    )


def approx_distinct_services(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct departing services per airport."""
    sketches = build_monthly_service_sketches(
        read_flights(spark, data_dir, SCHEDULED_DEPARTURE)
    )
    stored = overwrite_table(
        sketches, resolve_job_folder(spark, folder, "service-sketches")
    )
    return estimate_distinct_services(stored)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 departure delay for each airline."""
    return estimate_delay_quantiles(read_flights(spark, data_dir, *DEPARTURE_TIMES))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes with their estimated flight counts."""
    return find_heavy_hitter_routes(read_flights(spark, data_dir))
