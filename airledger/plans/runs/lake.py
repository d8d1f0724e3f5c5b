"""Directory layout of the data lake's bronze, silver and gold layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.lookup.airports import LookupFolders, read_stored_airports
from airledger.plans.silver.airlines import read_silver_airlines
from airledger.plans.silver.table import read_silver_flights


@dataclass(frozen=True)
class Lake:
    """Table and log paths under a data lake's root directory."""

    root: str

    @property
    def raw_flights(self) -> str:
        return f"{self.root}/bronze/flights"

    @property
    def raw_airlines(self) -> str:
        return f"{self.root}/bronze/airlines"

    @property
    def answers(self) -> str:
        return f"{self.root}/bronze/airports"

    @property
    def flights(self) -> str:
        return f"{self.root}/silver/flights"

    @property
    def airlines(self) -> str:
        return f"{self.root}/silver/airlines"

    @property
    def airports(self) -> str:
        return f"{self.root}/silver/airports"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def status_log(self) -> str:
        return f"{self.root}/logs/lookup"

    @property
    def runs(self) -> str:
        return f"{self.root}/logs/runs"

    @property
    def lookup(self) -> LookupFolders:
        return LookupFolders(self.answers, self.airports, self.status_log)


def read_silver_tables(
    spark: SparkSession, lake: Lake
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the current silver flights, airlines and airports; each must already be loaded."""
    return (
        read_silver_flights(spark, lake.flights),
        read_silver_airlines(spark, lake.airlines),
        read_stored_airports(spark, lake.airports),
    )
