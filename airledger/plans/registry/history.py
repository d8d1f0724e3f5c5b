"""Version history and change detection across registry exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    col,
    collect_set,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    to_date,
    transform,
    when,
)

from airledger.columns import EXPORT_ORDER, LEGAL_NAME, LICENCE_END, REGISTRY_FIELDS
from airledger.functions.text import (
    extract_digits,
    concat_matching_names,
    all_non_empty,
)
from airledger.operators.keys import latest_per_key
from airledger.plans.registry.current import filter_listings_with_code
from airledger.sources.snapshot import overwrite_table
from airledger.sources.tables import read_table
from airledger.workspace import resolve_job_folder

VERSIONED_FIELDS = (LEGAL_NAME, "cnpj", LICENCE_END)
COMPARED_FIELDS = tuple(name for name in REGISTRY_FIELDS if name != "cnpj")


def deduplicate_export_listings(registry: DataFrame, *columns: str) -> DataFrame:
    """Keep one listing per airline code and export, bounding rows per code by the file count."""
    return latest_per_key(
        filter_listings_with_code(registry, *columns),
        ["icao", "exported_at"],
        ["row_id"],
    )


def build_airline_versions(registry: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension tracking each code's name, tax number and
    licence end. A code's validity intervals are contiguous and the last is open-ended.
    """
    airline_window = Window.partitionBy("icao").orderBy("exported_at")
    tracked_values = struct(*VERSIONED_FIELDS)
    return (
        deduplicate_export_listings(registry, *VERSIONED_FIELDS)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(airline_window)),
        )
        .filter(~col("unchanged"))
        .select(
            "icao",
            row_number().over(airline_window).alias("version_no"),
            *VERSIONED_FIELDS,
            col("exported_at").alias("valid_from"),
            lead("exported_at").over(airline_window).alias("valid_to"),
        )
    )


def _get_adjacent_export_days(listings: DataFrame) -> DataFrame:
    """Return one row per export day, with the previous and next export days."""
    days = listings.agg(array_sort(collect_set("export_day")).alias("days"))

    def with_adjacent_days(day: Column, index: Column) -> Column:
        return struct(day, get("days", index - 1), get("days", index + 1))

    adjacent_days = days.select(inline(transform("days", with_adjacent_days)))
    return adjacent_days.toDF("export_day", "day_before", "day_after")


def diff_exports(registry: DataFrame) -> DataFrame:
    """Return the companies added, removed or changed between consecutive export days.

    Companies are keyed by the digits of their tax number, since codes and names may change.
    Listings are deduplicated to one row per company and day before comparison.
    """
    listings = registry.select(
        to_date("exported_at").alias("export_day"),
        extract_digits("cnpj").alias("cnpj_digits"),
        struct(*COMPARED_FIELDS).alias("after"),
        *EXPORT_ORDER,
    )
    key_cols = ["export_day", "cnpj_digits"]
    company_window = Window.partitionBy("cnpj_digits").orderBy("export_day")
    in_previous_export = lag("export_day").over(company_window) == col("day_before")
    is_dropped = ~lead("export_day").over(company_window).eqNullSafe(col("day_after"))
    before, after = col("before"), col("after")
    changed_fields = concat_matching_names(
        {f: ~before[f].eqNullSafe(after[f]) for f in COMPARED_FIELDS}
    )
    changes = array(
        when(isnotnull("day_before") & before.isNull(), "added"),
        when(before != after, "changed"),
        when(col("is_dropped"), "removed"),
    )
    change_type = col("change_type")
    change_day = when(change_type == "removed", col("day_after")).otherwise(
        col("export_day")
    )
    return (
        latest_per_key(
            listings.filter(all_non_empty("cnpj_digits")), key_cols, EXPORT_ORDER
        )
        .join(_get_adjacent_export_days(listings), "export_day")
        .withColumn("before", when(in_previous_export, lag(after).over(company_window)))
        .withColumn("is_dropped", is_dropped)
        .withColumn("change_type", explode(array_compact(changes)))
        .withColumn("export_day", change_day)
        .select(
            *key_cols,
            change_type,
            when(change_type == "changed", changed_fields).alias("changed_fields"),
        )
    )


def airline_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the history table, with one validity interval per version of an airline."""
    versions = build_airline_versions(read_table(spark, data_dir, "airlines_raw"))
    return overwrite_table(
        versions, resolve_job_folder(spark, folder, "airline-history")
    )


def airline_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the companies added, removed or changed between consecutive export days."""
    return diff_exports(read_table(spark, data_dir, "airlines_raw"))
