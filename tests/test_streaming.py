"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import datetime as dt
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger.catalog import jobs
from airledger.columns import FLIGHT_FIELDS
from airledger.operators.joins import BROADCAST_LIMIT_SETTING
from airledger.plans.silver.airlines import load_airlines, read_silver_airlines
from airledger.plans.silver.flights import load_flights, read_unreadable_lines
from airledger.session import temporary_setting
from airledger.sources import filesystem
from airledger.sources.snapshot import Snapshot
from airledger.sql_specs import load_sql_specs
from airledger.streaming.batches import stream_records
from airledger.streaming.episodes import upsert_delay_episodes
from airledger.streaming.ingest import (
    incremental_stream_ingest,
    ingest_exports,
    ingest_files,
    deduplicate_stream,
)
from airledger.streaming.new_codes import look_up_new_codes
from airledger.workspace import ScratchSpace
from tests.builders import (
    REGISTRY_HEADER,
    make_arrow_table,
    get_data_file_mtimes,
    make_flight_line,
    make_landing_df,
    with_call_recording,
    record,
    make_registry_line,
    make_stub_airport_service,
    stop_at,
    write_files,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    measure_max_stage_tasks,
    rows,
)


@pytest.fixture
def data_dir(awkward_dir, tmp_path):
    """Copy the edge-case tables, replacing the flights table with an empty directory."""
    target_dir = tmp_path / "data"
    shutil.copytree(
        awkward_dir, target_dir, ignore=shutil.ignore_patterns("flights_raw.parquet")
    )
    (target_dir / "flights_raw.parquet").mkdir()
    return str(target_dir)


@pytest.fixture
def land_third(awkward_dir, data_dir):
    flights = pq.read_table(f"{awkward_dir}/flights_raw.parquet")

    def write_chunk(index: int) -> None:
        chunk = flights.take(list(range(index, len(flights), 3)))
        pq.write_table(chunk, f"{data_dir}/flights_raw.parquet/{index}.parquet")

    return write_chunk


def stream_one_file_per_trigger(spark, folder: Path, *batches):
    folder.mkdir(exist_ok=True)
    for batch in batches:
        pq.write_table(
            make_arrow_table("flights_raw", batch),
            folder / f"{batch[0]['record_id']}.parquet",
        )
    return stream_records(spark, str(folder), maxFilesPerTrigger=1)


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name.startswith("stream_")]
)
def test_stream_recovers_from_crash_before_or_after_commit(
    spark, data_dir, land_third, tmp_path, name
):
    def resume():
        return jobs()[name](spark, data_dir, folder=f"{tmp_path}/tables")

    land_third(0)
    with stop_at(Snapshot, "commit", after=True):
        resume()
    land_third(1)
    with stop_at(Snapshot, "commit"):
        resume()
    land_third(2)
    assert_matches_sql(resume(), load_sql_specs()[name], data_dir)
    (folder,) = (tmp_path / "tables").iterdir()
    assert Snapshot(spark, str(folder)).last_batch == 2


def test_each_parquet_file_is_ingested_once(spark, data_dir, land_third, tmp_path):
    for index in range(2):
        land_third(index)
        table = incremental_stream_ingest(spark, data_dir, f"{tmp_path}/tables")
    assert_matches_sql(table, load_sql_specs()["incremental_stream_ingest"], data_dir)


def test_each_json_file_is_ingested_once(spark, tmp_path):
    landing = tmp_path / "landing"
    folder = f"{tmp_path}/silver"
    write_files(landing, {"a.json": make_flight_line() * 2 + "7\n"})
    with stop_at(Snapshot, "commit", after=True):
        ingest_files(spark, str(landing), folder)
    write_files(
        landing, {"b.json": make_flight_line() + make_flight_line("2020-01-01")}
    )
    for _ in range(2):
        assert rows(
            ingest_files(spark, str(landing), folder), "source_file", "flight_month"
        ) == [
            ("a.json", "202109"),
            ("a.json", "202109"),
            ("b.json", "202001"),
            ("b.json", "202109"),
        ]
    assert rows(read_unreadable_lines(spark, folder)) == [("a.json", "7")]


def test_only_new_registry_exports_are_loaded(spark, lake):
    load_airlines(spark, lake.raw_airlines, lake.airlines)
    initial_mtimes = get_data_file_mtimes(lake.airlines)
    lines = "".join(make_registry_line(f"NOVA {number}", "BBB") for number in range(30))
    write_files(
        Path(lake.raw_airlines),
        {"CIA_20210301_000000.csv": f"{REGISTRY_HEADER}\n{lines}"},
    )
    with temporary_setting(spark, BROADCAST_LIMIT_SETTING, "0"):
        for _ in range(2):
            ingest_exports(spark, lake.raw_airlines, lake.airlines)
    assert read_silver_airlines(spark, lake.airlines).count() == 32
    assert initial_mtimes.items() < get_data_file_mtimes(lake.airlines).items()


def test_ingest_ignores_uncommitted_full_load(spark, lake):
    with stop_at(filesystem, "create_text"):
        load_flights(spark, lake.raw_flights, lake.flights)
    assert ingest_files(spark, lake.raw_flights, lake.flights).count() == 2


def test_late_record_merges_delay_episodes_across_months(spark, tmp_path):
    def make_delayed(record_id: int, departed_at: str) -> dict:
        return record(
            record_id, partida_prevista="2021-09-30 22:00:00", partida_real=departed_at
        )

    landing = tmp_path / "landing"
    folder = f"{tmp_path}/episodes"
    first_batch = [
        make_delayed(1, "2021-09-30 23:00:00"),
        make_delayed(2, "2021-10-01 01:00:00"),
    ]
    assert (
        upsert_delay_episodes(
            stream_one_file_per_trigger(spark, landing, first_batch), folder
        ).count()
        == 2
    )
    stream = stream_one_file_per_trigger(
        spark, landing, [make_delayed(3, "2021-10-01 00:00:00")], [record(4)]
    )
    assert rows(upsert_delay_episodes(stream, folder)) == [
        ("XAAA", dt.datetime(2021, 9, 30, 23), dt.datetime(2021, 10, 1, 1), 3, 3 * 3600)
    ]


def test_new_airport_code_is_looked_up_only_in_its_first_batch(spark, tmp_path):
    batches = ([record(1)], [record(2), record(3, icao_aerodromo_origem="XCCC")])
    requested_codes = []
    results = look_up_new_codes(
        stream_one_file_per_trigger(spark, tmp_path / "landing", *batches),
        make_landing_df(spark, "airports", [{"icao": "XAAA"}]),
        with_call_recording(
            make_stub_airport_service(spark, XCCC="Leste"), requested_codes
        ),
        f"{tmp_path}/outcomes",
    )
    assert rows(results, "icao", "status") == [("XBBB", "n encontrado"), ("XCCC", "ok")]
    assert requested_codes == ["XBBB", "XCCC"]


def test_deduplicating_first_batch_writes_no_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    saved_dfs = []
    monkeypatch.setattr(ScratchSpace, "save", lambda _, df: saved_dfs.append(df) or df)
    batch = [record(1), record(2), record(3, numero_voo="2")]
    table = deduplicate_stream(
        stream_one_file_per_trigger(spark, tmp_path / "landing", batch), f"{tmp_path}/t"
    )
    assert rows(table, "numero_voo") == [("1",), ("2",)] and not saved_dfs


def test_deduplicates_null_and_empty_records_in_new_and_existing_partitions(
    spark, tmp_path
):
    nulls = dict.fromkeys(FLIGHT_FIELDS)
    empty = dict.fromkeys(FLIGHT_FIELDS, "")
    batches = [
        [record(1), record(1), record(2, **nulls), record(3, **nulls)],
        [record(4, "2021-01-01"), record(5, "2021-01-01")],
        [
            record(6),
            record(7, **nulls),
            record(8, **empty),
            record(1, codigo_justificativa=""),
        ],
    ]
    for batch in batches:
        table = deduplicate_stream(
            stream_one_file_per_trigger(spark, tmp_path / "landing", batch),
            f"{tmp_path}/t",
        )
    expected = {
        tuple(row[name] for name in FLIGHT_FIELDS) for batch in batches for row in batch
    }
    assert_same_rows(table, expected)


def test_stream_fails_when_checkpoint_is_behind_table(spark, tmp_path):
    Snapshot(spark, f"{tmp_path}/tables").commit(batch=5)
    with pytest.raises(Exception, match="progress is older"):
        deduplicate_stream(
            stream_one_file_per_trigger(spark, tmp_path / "landing", [record(1)]),
            f"{tmp_path}/tables",
        )


@pytest.mark.parametrize("load", [load_flights, ingest_files])
def test_listing_many_source_directories_uses_few_tasks(spark, tmp_path, load):
    landing = tmp_path / "landing"
    folder = f"{tmp_path}/silver"
    loaded = []
    for number in range(60):
        write_files(
            landing / f"source_file={number}.json", {"part-0": make_flight_line()}
        )
    with temporary_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "32"
    ):
        assert (
            measure_max_stage_tasks(
                spark, lambda: loaded.append(load(spark, str(landing), folder))
            )
            < 10
        )
    assert loaded[0].count() == 60
