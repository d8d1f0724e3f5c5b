"""Tests for readers, writers and working directories."""

import datetime as dt
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, raise_error

from airledger.plans.steps.files import append_status_log, write_parquet_overwrite
from airledger.session import derive_session, is_local, temporary_setting
from airledger.sources import filesystem
from airledger.sources.snapshot import Snapshot, overwrite_table, read_stored_table
from airledger.sources.status_log import append_run, read_log
from airledger.sources.tables import read_table
from airledger.sources.text_files import read_lines
from airledger.workspace import ScratchSpace, checkpoint, get_shared_folder
from tests.builders import get_data_file_mtimes, make_df, write_files
from tests.compare import assert_same_rows, rows

ITEM_SCHEMA = "month string, value int"
STATUS_SCHEMA = "icao string, status string"
MONDAY = dt.date(2021, 7, 5)
TUESDAY = dt.date(2021, 7, 6)


@pytest.fixture
def stored(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.append(
        "items", make_df(spark, ITEM_SCHEMA, [("01", 1), ("02", 2)]), col("month")
    )
    snapshot.commit()
    return snapshot


def test_staged_changes_are_visible_only_after_commit(spark, tmp_path, stored):
    stored.replace(
        "items", make_df(spark, ITEM_SCHEMA, [("02", 20)]), col("month"), ["02"]
    )
    stored.append("others", make_df(spark, ITEM_SCHEMA, [("03", 3)]))
    before = Snapshot(spark, str(tmp_path))
    stored.commit(batch=7)
    after = Snapshot(spark, str(tmp_path))
    assert rows(before.read("items", ITEM_SCHEMA)) == [("01", 1), ("02", 2)]
    assert rows(before.read("others", ITEM_SCHEMA)) == []
    assert rows(after.read("items", ITEM_SCHEMA)) == [("01", 1), ("02", 20)]
    assert (after.tables(), after.last_batch) == (["items", "others"], 7)


def test_touched_parts_returns_only_existing_partitions(spark, stored):
    incoming = make_df(spark, ITEM_SCHEMA, [("02", 0), ("09", 0)])
    assert stored.touched_parts("items", incoming, col("month")) == ["02"]


def test_second_concurrent_commit_fails(spark, tmp_path, stored):
    concurrent_writer = Snapshot(spark, str(tmp_path))
    stored.commit()
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()


def test_superseded_returns_all_unreferenced_paths(spark, tmp_path, stored):
    Snapshot(spark, str(tmp_path)).append(
        "items", make_df(spark, ITEM_SCHEMA, [("never committed", 0)])
    )
    stored.replace(
        "items", make_df(spark, ITEM_SCHEMA, [("02", 20)]), col("month"), ["02"]
    )
    stored.commit()
    unused_files = {
        file for path in stored.superseded() for file in get_data_file_mtimes(path)
    }
    active_files = {
        file for path in stored.folders("items") for file in get_data_file_mtimes(path)
    }
    assert (
        unused_files == get_data_file_mtimes(tmp_path).keys() - active_files
        and len(unused_files) == 2
    )
    assert [Path(p).name for p in stored.superseded() if "versions" in p] == [
        "0000000001.json"
    ]


def test_overwrite_replaces_all_partitions(spark, tmp_path):
    with temporary_setting(
        spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
    ):
        overwrite_table(
            make_df(spark, ITEM_SCHEMA, [("01", 1)]), str(tmp_path), ["month"]
        )
        written = overwrite_table(
            make_df(spark, ITEM_SCHEMA, [("02", 2)]), str(tmp_path), ["month"]
        )
    assert rows(written) == [("02", 2)]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    items = make_df(spark, ITEM_SCHEMA, [("01", 1)])
    overwrite_table(items, str(tmp_path))
    with pytest.raises(Exception, match="no space"):
        overwrite_table(items.filter(isnull(raise_error("no space"))), str(tmp_path))
    assert rows(read_stored_table(spark, str(tmp_path), ITEM_SCHEMA)) == [("01", 1)]


def test_rerun_overwrites_table_and_appends_to_log(spark, awkward_dir, tmp_path):
    for _ in range(2):
        listings = write_parquet_overwrite(spark, awkward_dir, str(tmp_path))
        log = append_status_log(spark, awkward_dir, str(tmp_path))
    stored = read_stored_table(spark, f"{tmp_path}/listings", listings.schema)
    assert rows(stored, "row_id") == rows(
        read_table(spark, awkward_dir, "airlines_raw"), "row_id"
    )
    assert_same_rows(log, rows(read_table(spark, awkward_dir, "lookup_log")) * 2)


def test_status_log_round_trips_special_characters_and_nulls(spark, tmp_path):
    codes = [
        " XA ",
        "a;b",
        'q"q',
        "\\",
        "two\nlines",
        "cr\r",
        "#",
        "icao",
        "ç\U0001f6eb",
        "",
        None,
    ]
    append_run(
        make_df(spark, STATUS_SCHEMA, [(code, "ok") for code in codes]),
        str(tmp_path),
        MONDAY,
    )
    assert_same_rows(
        read_log(spark, str(tmp_path)), [(code, "ok", MONDAY) for code in codes]
    )


def test_status_log_has_one_file_per_date_and_no_duplicates(spark, tmp_path):
    folder = str(tmp_path)
    statuses = make_df(spark, STATUS_SCHEMA, [("XAAA", "n encontrado")])
    append_run(statuses, folder, MONDAY)
    initial_mtimes = get_data_file_mtimes(folder, "csv")
    append_run(statuses, folder, TUESDAY)
    append_run(
        statuses.union(make_df(spark, STATUS_SCHEMA, [("XBBB", "ok")])), folder, TUESDAY
    )
    final_mtimes = get_data_file_mtimes(folder, "csv")
    assert initial_mtimes.items() <= final_mtimes.items() and len(final_mtimes) == 2
    assert [file.read_text() for file in initial_mtimes] == [
        "icao;status\nXAAA;n encontrado\n"
    ]
    assert rows(read_log(spark, folder, TUESDAY), "icao") == [("XAAA",), ("XBBB",)]
    assert rows(read_log(spark, folder, dt.date(2000, 1, 1))) == []


def test_read_lines_includes_source_file_name(spark, tmp_path):
    write_files(tmp_path, {"a 100%+é.csv": "\ufeffone\r\ntwo", "_SUCCESS": "ignored"})
    write_files(tmp_path / "source_file=b%3A1.csv", {"part-0.txt": "three\n"})
    write_files(
        tmp_path / "source_file=__HIVE_DEFAULT_PARTITION__", {"part-0.txt": "zero\n"}
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"four\n"))
    assert rows(read_lines(spark, str(tmp_path)), "source_file", "line_text") == [
        ("", "zero"),
        ("a 100%+é.csv", "one"),
        ("a 100%+é.csv", "two"),
        ("b:1.csv", "three"),
        ("c.csv.gz", "four"),
    ]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, awkward_dir):
    non_utc_session = derive_session(
        spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}
    )
    received = read_table(non_utc_session, awkward_dir, "flights_raw").agg(
        F.max("received_at")
    )
    assert rows(received.toDF("at").selectExpr("string(at)")) == [
        ("2022-01-01 00:00:00",)
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint(spark.range(3))
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()
    before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert set(checkpoint_dir.iterdir()) == before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://a.example:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert not is_local(master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_marker_file_is_never_overwritten(spark, tmp_path):
    marker = f"{tmp_path}/runs/task.done"
    filesystem.create_text(spark, marker, "primeira ação")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, marker, "second")
    assert filesystem.read_text(spark, marker) == "primeira ação"
