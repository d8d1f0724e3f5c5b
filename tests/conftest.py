"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airledger.plans.runs.lake import Lake
from airledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    REGISTRY_HEADER,
    make_flight_line,
    make_registry_line,
    write_files,
    write_tables,
)

# The suite runs many short jobs, which are fastest with C1-only JIT compilation and heap reuse.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m "
    "-XX:+UseParallelGC -Xms1g -Xmn512m -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4,2]",
        {
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    """Create a lake with only raw files: two flights of a renamed airline and a malformed line."""
    lake = Lake(f"{tmp_path}/lake")
    flights = make_flight_line() + make_flight_line(icao_aerodromo_destino="XCCC")
    write_files(
        Path(lake.raw_flights), {"VRA_20219_1.json": flights, "VRA_20219_2.json": "7\n"}
    )
    exports = {"CIA_20210101_000000.csv": "ANTIGA", "CIA_20210201_000000.csv": "ALFA"}
    files = {
        file: f"{REGISTRY_HEADER}\n{make_registry_line(name, 'AAA A1')}"
        for file, name in exports.items()
    }
    write_files(Path(lake.raw_airlines), files)
    return lake
