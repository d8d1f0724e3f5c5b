"""Tests for silver table loads: rejected records, incremental writes and failure recovery."""

import datetime as dt
import math
import re
import time
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from airledger.columns import FLIGHT_FIELDS, FLIGHT_MONTH, REASON
from airledger.functions.times import extract_file_month
from airledger.operators.joins import BROADCAST_LIMIT_SETTING
from airledger.operators.skew import MIN_HOT_ROWS_SETTING, ROWS_PER_TASK_SETTING
from airledger.plans.quality.validation import quarantine_flights, read_clean_flights
from airledger.plans.silver.airlines import (
    load_airlines,
    read_rejected_lines,
    scan_exports,
)
from airledger.plans.silver.append import (
    append_missing_records,
    append_new_files,
    load_records,
)
from airledger.plans.silver.compaction import compact_flights
from airledger.plans.silver.corrections import upsert_flights
from airledger.plans.silver.evolution import read_all_fields
from airledger.plans.silver.flights import load_flights, read_unreadable_lines
from airledger.plans.silver.reload import reload_month
from airledger.plans.silver.table import FLIGHTS, read_silver_flights, get_stored_schema
from airledger.session import temporary_setting
from airledger.sources.loaded_files import read_loaded_files
from airledger.sources.snapshot import Snapshot
from airledger.sources.tables import read_table
from airledger.streaming.ingest import ingest_files
from airledger.workspace import ScratchSpace
from tests.builders import (
    REGISTRY_HEADER,
    with_read_counter,
    get_data_file_mtimes,
    make_flight_line,
    make_landing_df,
    record,
    records,
    make_registry_line,
    stop_at,
    write_files,
)
from tests.compare import assert_same_rows, get_physical_plan, rows


def test_load_flights_quarantines_malformed_lines(spark, tmp_path):
    array_line = f"[{make_flight_line(numero_voo=2).strip()},{make_flight_line('2021-10-01').strip()}]\n"
    # The truncated line is synthetic test data.
    files = {
        "a.json": make_flight_line(partida_prevista="10/09/2021 10:00")
        + array_line
        + '{"NúmeroVoo": \n',
        "b.json": "{}\n\n[]\n",
    }
    landing = write_files(tmp_path / "landing", files)
    folder = f"{tmp_path}/silver"
    load_flights(spark, landing, folder)
    flights = load_flights(spark, landing, folder)
    assert rows(
        flights, "source_file", "numero_voo", FLIGHT_MONTH, "partida_prevista"
    ) == [
        ("a.json", "1", "202109", None),
        ("a.json", "1", "202110", dt.datetime(2021, 10, 1, 10)),
        ("a.json", "2", "202109", dt.datetime(2021, 9, 10, 10)),
        ("b.json", None, "unknown", None),
    ]
    unreadable = [("a.json", '{"NúmeroVoo": '), ("b.json", "")]
    assert rows(read_unreadable_lines(spark, folder)) == unreadable


def test_registry_header_is_validated_per_file(spark, tmp_path):
    swapped = REGISTRY_HEADER.replace("Telefone;E-Mail", "E-Mail;Telefone")
    files = {
        "good.csv": f"{REGISTRY_HEADER.upper()}\r\n"
        + make_registry_line(' "ALFA" ', "AAA A1")
        + "too;short\n",
        "later.csv": f"{REGISTRY_HEADER}\n{make_registry_line('BETA', 'BBB', decided='31/02/2020')}",
        "swapped.csv": f"{swapped}\n{make_registry_line('GAMA', 'CCC')}",
    }
    folder = f"{tmp_path}/silver"
    airlines = load_airlines(spark, write_files(tmp_path / "landing", files), folder)
    assert rows(
        airlines, "icao", "iata", "razao_social", "e_mail", "data_decisao_operacional"
    ) == [
        ("AAA", "A1", ' "ALFA" ', None, dt.date(2020, 2, 1)),
        ("BBB", None, "BETA", None, None),
    ]
    assert rows(read_rejected_lines(spark, folder)) == [
        ("good.csv", "field_count", "too;short"),
        ("swapped.csv", "header", make_registry_line("GAMA", "CCC").strip()),
        ("swapped.csv", "header", swapped),
    ]


def test_registry_header_applies_to_all_file_splits(spark, tmp_path):
    names = [f"COMPANY {number:03d}" for number in range(200)]
    text = f"{REGISTRY_HEADER}\n" + "".join(
        make_registry_line(name, "AAA") for name in names
    )
    landing = write_files(tmp_path / "landing", {"long.csv": text})
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        airlines = load_airlines(spark, landing, f"{tmp_path}/silver")
    assert rows(airlines, "razao_social") == [(name,) for name in names]


def test_append_recovers_from_crash_without_rewriting_files(spark, tmp_path):
    folder = str(tmp_path)
    files = ["VRA_20219_2.json", "VRA_20219_1.json", "other.json"]
    source_df = records(
        spark, *(record(i, source_file=file) for i, file in enumerate(files))
    )
    attempts = [(files[0], "done"), (files[0], "failed"), (files[1], "started")]
    log = make_landing_df(
        spark, "load_log", [{"source_file": f, "status": s} for f, s in attempts]
    )
    load_records(source_df, folder, log)
    initial_mtimes = get_data_file_mtimes(folder)
    with stop_at(Snapshot, "commit"):
        append_new_files(source_df, folder)
    assert rows(read_silver_flights(spark, folder), "record_id") == [(0,)]
    appended = append_new_files(source_df, folder)
    assert rows(appended, "record_id", extract_file_month("source_file")) == [
        (1, "202109"),
        (2, None),
    ]
    assert rows(append_new_files(source_df, folder)) == []
    assert rows(read_silver_flights(spark, folder), "record_id") == [(0,), (1,), (2,)]
    assert initial_mtimes.items() <= get_data_file_mtimes(folder).items()


def test_large_append_skips_loaded_files_without_sorting_records(
    spark, tmp_path, monkeypatch
):
    def capture_plan(snapshot, table, df, *args):
        plans[table] = get_physical_plan(df)
        return original_append(snapshot, table, df, *args)

    original_append, plans = Snapshot.append, {}
    source_rows = [record(n, source_file=f"{n // 20}.json") for n in range(80)]
    load_records(records(spark, *source_rows[:42]), str(tmp_path))
    monkeypatch.setattr(Snapshot, "append", capture_plan)
    with (
        temporary_setting(spark, ROWS_PER_TASK_SETTING, "20"),
        temporary_setting(spark, BROADCAST_LIMIT_SETTING, "200"),
    ):
        appended = append_missing_records(records(spark, *source_rows), str(tmp_path))
    assert rows(appended, "record_id") == [(n,) for n in range(42, 80)]
    assert "Sort" not in plans[FLIGHTS] and "hashpartitioning" not in plans[FLIGHTS]


def test_append_join_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    def capture_plan(scratch, df):
        plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    original_save, plans = ScratchSpace.save, []
    load_records(records(spark, record(0)), str(tmp_path))
    monkeypatch.setattr(ScratchSpace, "save", capture_plan)
    with temporary_setting(spark, ROWS_PER_TASK_SETTING, "5"):
        append_missing_records(records(spark, *map(record, range(40))), str(tmp_path))
    (join_plan,) = (plan for plan in plans if "SortMergeJoin" in plan)
    assert re.findall(r"hashpartitioning\(record_id\S+ (\d+)\)", join_plan) == [
        "8",
        "8",
    ]


@pytest.mark.parametrize(
    "per_task, broadcast", [("100", "1000"), ("2", "1000"), ("2", "0")]
)
def test_append_handles_null_and_duplicate_ids_consistently_at_any_size(
    spark, tmp_path, per_task, broadcast
):
    def make_batch(pairs):
        return records(
            spark, *(record(0, source_file=f) | {"record_id": n} for n, f in pairs)
        )

    folder = str(tmp_path)
    stored = [(1, "a"), (2, "b"), (2, "b"), (4, None), (None, "c")]
    existing = [(1, "a"), (1, "a"), (1, ""), (2, "b"), (4, None)]
    missing = [(3, "b"), (5, None), (None, "c"), (6, "d"), (6, "d")]
    load_records(make_batch(stored), folder)
    with (
        temporary_setting(spark, ROWS_PER_TASK_SETTING, per_task),
        temporary_setting(spark, BROADCAST_LIMIT_SETTING, broadcast),
    ):
        appended = append_missing_records(make_batch(existing + missing), folder)
    assert_same_rows(appended.select("record_id", "source_file"), missing)
    loaded_files = rows(read_loaded_files(Snapshot(spark, folder)), "source_file")
    assert {file for (file,) in loaded_files} == {"a", "b", "c", "d", "", None}


def test_reload_overwrites_only_target_month(spark, tmp_path):
    initial = [record(1), record(2, "2021-08-31"), record(3, "never")]
    late = [
        record(4),
        record(5, "2021-08-31"),
        record(6, partida_prevista="2021-08-32 10:00:00"),
    ]
    cross_month = record(7, partida_prevista="2021-08-31 23:59:59")
    load_records(records(spark, *initial), str(tmp_path))
    other_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(tmp_path).items()
        if "=202109" not in str(file)
    }
    for _ in range(2):
        table = reload_month(
            records(spark, *initial, *late, cross_month), str(tmp_path), "20219"
        )
        assert rows(table, "record_id", FLIGHT_MONTH) == [
            (1, "202109"),
            (2, "202108"),
            (3, "unknown"),
            (4, "202109"),
            (6, "202109"),
        ]
    assert (
        other_mtimes and other_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )


def test_reload_rejects_zero_padded_month_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="unpadded"):
        reload_month(records(spark, record(1)), str(tmp_path), "202109")
    assert not get_data_file_mtimes(tmp_path)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upsert_result_is_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [record(1), record(2, numero_voo=""), record(3, partida_prevista="N/D")],
        [
            record(4, partida_real=None),
            record(5, numero_voo=""),
            record(6, partida_prevista="?"),
        ],
    ]
    for index in order:
        upsert_flights(records(spark, *batches[index]), str(tmp_path))
    latest = dict(
        rows(read_silver_flights(spark, str(tmp_path)), "record_id", "partida_real")
    )
    assert list(latest) == [2, 3, 4, 5, 6] and latest[4] is None


def test_upsert_recovers_from_crash_without_rewriting_other_months(spark, tmp_path):
    folder = str(tmp_path)
    upsert_flights(records(spark, record(1), record(2, "2021-01-01")), folder)
    january_folders = Snapshot(spark, folder).folders(FLIGHTS, ["202101"])
    with stop_at(Snapshot, "commit"):
        upsert_flights(records(spark, record(3)), folder)
    assert rows(read_silver_flights(spark, folder), "record_id") == [(1,), (2,)]
    upsert_flights(records(spark, record(3)), folder)
    assert rows(read_silver_flights(spark, folder), "record_id") == [(2,), (3,)]
    assert Snapshot(spark, folder).folders(FLIGHTS, ["202101"]) == january_folders


def test_union_of_clean_and_quarantined_records_equals_input(
    spark, awkward_dir, tmp_path
):
    source_df = read_table(spark, awkward_dir, "flights_raw")
    quarantined = rows(quarantine_flights(source_df, str(tmp_path)).drop("faults"))
    clean = rows(read_clean_flights(spark, str(tmp_path)))
    assert clean and quarantined and sorted(clean + quarantined) == rows(source_df)


def test_task_retries_do_not_duplicate_rows(spark, awkward_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise ConnectionError("executor lost")

    source_df = read_table(spark, awkward_dir, "flights_raw")
    folder = f"{tmp_path}/table"
    append_new_files(source_df.mapInArrow(fail_first_attempt, source_df.schema), folder)
    assert (tmp_path / "died").exists()
    assert rows(read_silver_flights(spark, folder), "record_id") == rows(
        source_df, "record_id"
    )


def test_small_upsert_rewrites_only_affected_folder(spark, tmp_path):
    def get_active_folders() -> set[str]:
        return set(Snapshot(spark, folder).folders(FLIGHTS))

    folder = str(tmp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    null_key = {"partida_prevista": None, "partida_real": None}
    history = [
        record(1),
        record(2, "2021-01-01"),
        record(3, **null_key),
        record(4, "never"),
    ]
    upsert_flights(records(spark, *history), folder)
    first = get_active_folders()
    checkpoint_paths = set(checkpoint_dir.rglob("*"))
    upsert_flights(
        records(spark, record(5, numero_voo="9"), record(6, **null_key)), folder
    )
    second = get_active_folders()
    upsert_flights(records(spark, record(7, numero_voo="9")), folder)
    assert (
        first < second
        and first < get_active_folders()
        and len(second - get_active_folders()) == 1
    )
    stored = rows(read_silver_flights(spark, folder), "record_id")
    assert stored == [(1,), (2,), (3,), (4,), (6,), (7,)]
    assert set(checkpoint_dir.rglob("*")) <= checkpoint_paths


def test_upsert_can_move_flight_with_invalid_schedule_to_another_month(spark, tmp_path):
    for record_id, day in enumerate(["2021-01-01", "2021-09-10"]):
        upsert_flights(
            records(spark, record(record_id, day, partida_prevista="N/D")),
            str(tmp_path),
        )
    stored = read_silver_flights(spark, str(tmp_path))
    assert rows(stored, "record_id", FLIGHT_MONTH) == [(1, "202109")]


def test_loads_reject_incompatible_table_layout_before_writing(spark, lake, tmp_path):
    folder = f"{tmp_path}/other"
    source_df = records(spark, record(1))
    source_df.write.parquet(folder, partitionBy="source_file")
    before = set(Path(folder).rglob("*"))
    for load in (
        lambda: load_flights(spark, lake.raw_flights, folder),
        lambda: ingest_files(spark, lake.raw_flights, folder),
        lambda: append_new_files(source_df, folder),
        lambda: reload_month(source_df, folder, "20219"),
        lambda: upsert_flights(source_df, folder),
    ):
        with pytest.raises(ValueError, match="another layout"):
            load()
    assert set(Path(folder).rglob("*")) == before


def test_compaction_rewrites_only_months_that_miss_target_file_size(spark, tmp_path):
    def list_files(month: str) -> list[str]:
        return read_silver_flights(spark, folder, [month]).inputFiles()

    folder = str(tmp_path)
    first_batch = [
        record(0),
        record(1, "2021-01-01"),
        *(record(n, "2021-02-01") for n in range(10, 30)),
    ]
    batches = [first_batch, [record(2, source_file="b")], [record(3, source_file="c")]]
    for batch in batches:
        append_new_files(records(spark, *batch), folder)
    before = rows(read_silver_flights(spark, folder))
    january_files = list_files("202101")
    with stop_at(Snapshot, "commit"):
        compact_flights(spark, folder, records_per_file=3)
    assert compact_flights(spark, folder, records_per_file=3) == ["202102", "202109"]
    assert compact_flights(spark, folder, records_per_file=3) == []
    assert rows(read_silver_flights(spark, folder)) == before
    assert list_files("202101") == january_files and len(list_files("202109")) == 1
    assert rows(append_new_files(records(spark, *first_batch), folder)) == []


@pytest.mark.parametrize(
    "records_per_file, rewritten", [(2, []), (4, ["202109"]), (5, ["202109"])]
)
def test_compacted_months_meet_target_file_size_and_support_upserts(
    spark, tmp_path, records_per_file, rewritten
):
    folder = str(tmp_path)
    invalid = {"partida_prevista": "soon"}
    stored = [*(record(n, numero_voo=str(n)) for n in range(4)), record(4, **invalid)]
    for batch in (stored[:1], stored[1:2], stored[2:]):
        append_missing_records(records(spark, *batch), folder)
    assert compact_flights(spark, folder, records_per_file) == rewritten
    assert compact_flights(spark, folder, records_per_file) == []
    counts_by_file = (
        read_silver_flights(spark, folder).groupBy("_metadata.file_path").count()
    )
    row_counts = [count for (count,) in rows(counts_by_file, "count")]
    assert sum(row_counts) == 5 and max(row_counts) <= records_per_file
    assert len(row_counts) < 2 * math.ceil(5 / records_per_file)

    assert rows(append_missing_records(records(spark, stored[0]), folder)) == []
    upsert_flights(records(spark, record(5, numero_voo="0")), folder)
    upsert_flights(records(spark, record(6, "2021-11-01", **invalid)), folder)
    assert rows(read_silver_flights(spark, folder), "record_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_schema_evolution_adds_columns_preserved_by_upsert_and_compaction(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    folder = f"{tmp_path}/silver"
    load_flights(
        spark, write_files(landing, {"a": make_flight_line(numero_voo="7")}), folder
    )
    extra_fields = '"Portão": 1.50, "FlightMonth": "x", "Nota": "a", "Nóta": "b", "CNPJ": 5, "Vazio": null}'
    write_files(
        landing,
        {
            "b": make_flight_line()
            + make_flight_line(numero_voo="8").replace("}", f", {extra_fields}")
        },
    )
    ingest_files(spark, str(landing), folder, all_fields=True)
    upsert_flights(records(spark, record(1)), folder)
    compact_flights(spark, folder)
    flights = read_all_fields(spark, folder)
    assert flights.columns[12:] == ["flight_month", "portao"]
    expected = [("1", None, None), ("7", None, None), ("8", "x", "1.50")]
    assert rows(flights, "numero_voo", "flight_month", "portao") == expected
    snapshot = Snapshot(spark, folder)
    evolved_row = (
        snapshot.read(FLIGHTS, get_stored_schema(snapshot))
        .filter("numero_voo = '8'")
        .first()
    )
    assert dict(map(tuple, evolved_row.set_aside)) == {
        "Nota": "a",
        "Nóta": "b",
        "CNPJ": "5",
    }


def test_json_numbers_keep_original_formatting(spark, tmp_path):
    numbers = [
        "0.0001",
        "12345678.5",
        "0.12345678901234567890123",
        "1e400",
        "-1.50",
        "1.0",
        "7",
    ]
    expected = {number: number for number in numbers} | {
        '[ 1.10, {"a": 2E+3, "b": "4.50"} ]': '[1.10,{"a":2E+3,"b":"4.50"}]',
        '"say \\"1.50\\", 2.50]"': 'say "1.50", 2.50]',
    }
    # The last three values are deliberately malformed.
    values = [*expected, "01.5", "1.", "{1.5: 2}"]
    lines = "".join(f'{{"NúmeroVoo": {value}}}\n' for value in values)
    flights = load_flights(
        spark, write_files(tmp_path / "in", {"a": lines}), f"{tmp_path}/silver"
    )
    assert rows(flights, "numero_voo") == sorted((text,) for text in expected.values())


def test_registry_lines_split_only_on_line_feeds(spark, tmp_path):
    line = (
        make_registry_line("X\rcrname", "AAA")
        .replace("RUA A", "RUA\rA")
        .replace("\n", "\r\n")
    )
    landing = write_files(tmp_path / "in", {"a.csv": f"{REGISTRY_HEADER}\r\n{line}"})
    airlines = load_airlines(spark, landing, f"{tmp_path}/silver")
    assert rows(airlines, "razao_social", "endereco_sede", "validade_operacional") == [
        ("X\rcrname", "RUA\rA", "01/01/2030")
    ]


def test_scan_maps_columns_by_file_header_and_tolerates_malformed_lines(
    spark, tmp_path
):
    files = {
        "a.csv": f"{REGISTRY_HEADER}\nALFA;;;;;555;a@mail.example\n \nLONG{';' * 21_000}\n",
        "b.csv": "E-Mail;Telefone;Razão Social;CNPJ;cnpj\nb@mail.example;556;BETA;1;2\n",
    }
    scanned = scan_exports(spark, write_files(tmp_path, files))
    assert rows(scanned, "razao_social", "telefone", "e_mail", "cnpj") == [
        ("ALFA", "555", "a@mail.example", None),
        ("BETA", "556", "b@mail.example", None),
        ("LONG", None, None, None),
    ]


@pytest.fixture
def scratch_rows(monkeypatch) -> list[int]:
    """Capture the row count of each intermediate table written during a test."""
    original_save, row_counts = ScratchSpace.save, []

    def capture_row_count(scratch, df):
        saved = original_save(scratch, df)
        row_counts.append(saved.count())
        return saved

    monkeypatch.setattr(ScratchSpace, "save", capture_row_count)
    return row_counts


def test_upsert_materializes_existing_records_at_most_once(
    spark, tmp_path, scratch_rows
):
    source_df = records(spark, *(record(n, numero_voo=str(n % 10)) for n in range(12)))
    load_records(source_df, str(tmp_path))
    upsert_flights(source_df, str(tmp_path))
    stored = rows(read_silver_flights(spark, str(tmp_path)), "record_id")
    assert stored == [(n,) for n in range(2, 12)] and sum(scratch_rows) <= 12


@pytest.mark.parametrize("min_hot_rows", ["1", "5000"])
def test_upsert_deduplicates_only_keys_in_batch_regardless_of_skew(
    spark, tmp_path, min_hot_rows
):
    def make_batch(*ids: int):
        return records(spark, *(record(n, numero_voo=str(n // 100)) for n in ids))

    load_records(
        make_batch(*range(20), *range(100, 120), *range(200, 230), 300), str(tmp_path)
    )
    with temporary_setting(spark, MIN_HOT_ROWS_SETTING, min_hot_rows):
        upsert_flights(
            make_batch(*range(15, 25), 24, *range(110, 120), 301, 400), str(tmp_path)
        )
    stored = rows(read_silver_flights(spark, str(tmp_path)), "record_id")
    assert stored == [(n,) for n in (24, 119, *range(200, 230), 301, 400)]


def test_upsert_of_new_flights_writes_no_intermediate_tables(
    spark, tmp_path, scratch_rows
):
    for ids in ([1, 2, 11], [3, 4, 14]):
        batch = records(spark, *(record(n, numero_voo=str(n % 10)) for n in ids))
        upsert_flights(batch, str(tmp_path))
    stored = rows(read_silver_flights(spark, str(tmp_path)), "record_id")
    assert stored == [(2,), (3,), (11,), (14,)] and not scratch_rows


@pytest.mark.parametrize("stored", [0, 1])
def test_upsert_read_parallelism_scales_with_input_size(spark, tmp_path, stored):
    landing = f"{tmp_path}/landing"
    folder = f"{tmp_path}/silver"
    source_df = records(spark, *(record(n, numero_voo=str(n)) for n in range(1, 41)))
    source_df.coalesce(1).write.option("maxRecordsPerFile", 5).parquet(landing)
    load_records(records(spark, *[record(0)] * stored), folder)
    partition_id = spark_partition_id().cast("string")
    with temporary_setting(spark, ROWS_PER_TASK_SETTING, "10"):
        upsert_flights(
            spark.read.parquet(landing).withColumn(REASON, partition_id), folder
        )
    counts_by_partition = read_silver_flights(spark, folder).groupBy(REASON).count()
    assert rows(counts_by_partition, "count") == [(10,)] * 4


@pytest.mark.parametrize(
    "stored, per_task, scans", [(0, "100", 3), (2, "100", 4), (2, "5", 3)]
)
def test_upsert_planning_scans_input_once(spark, tmp_path, stored, per_task, scans):
    source_rows = [
        record(0, "never"),
        *(record(n, numero_voo=str(n % 5)) for n in range(1, 10)),
    ]
    load_records(records(spark, *source_rows[:stored]), str(tmp_path))
    batch, rows_read = with_read_counter(records(spark, *source_rows))
    with temporary_setting(spark, ROWS_PER_TASK_SETTING, per_task):
        upsert_flights(batch, str(tmp_path))
    latest = rows(read_silver_flights(spark, str(tmp_path)), "record_id")
    assert latest == [(0,), *((n,) for n in range(5, 10))]
    # Range partitioning takes two scans; a small batch needs another to find matching stored rows.
    assert rows_read.value <= scans * len(source_rows)


def test_upsert_handles_edge_case_batches_and_tracks_fully_superseded_files(
    spark, tmp_path
):
    folder = str(tmp_path)
    null_row = record(3, **dict.fromkeys(["source_file", *FLIGHT_FIELDS]))
    same_key_rows = [record(1, source_file="beaten"), *[record(2, source_file="")] * 2]
    for batch in ([], [*same_key_rows, null_row, null_row], []):
        upsert_flights(records(spark, *batch), folder)
    assert rows(read_silver_flights(spark, folder), "record_id") == [(2,), (3,)]
    expected_files = [("beaten", None), ("", None), (None, None)]
    assert_same_rows(read_loaded_files(Snapshot(spark, folder)), expected_files)


def test_validation_writes_both_outputs_while_still_reading_input(spark, tmp_path):
    def wait_for_both_tables(batches):
        for batch in batches:
            yield from [batch] * 1000
        deadline = time.monotonic() + 20
        while time.monotonic() < deadline and not (tmp_path / "written").exists():
            if len(list(tmp_path.rglob("part=*"))) == 2:
                (tmp_path / "written").touch()
            time.sleep(0.05)

    df = records(spark, record(1), record(2, icao_empresa_aerea="?")).coalesce(1)
    quarantined = quarantine_flights(
        df.mapInArrow(wait_for_both_tables, df.schema), f"{tmp_path}/t"
    )
    assert (tmp_path / "written").exists()
    assert (
        quarantined.count()
        == read_clean_flights(spark, f"{tmp_path}/t").count()
        == 1000
    )
