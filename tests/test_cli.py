"""Tests for the command-line interface. The salt is a dummy value."""

import datetime as dt
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger import cli
from airledger.catalog import job_options, jobs
from airledger.cli import main
from tests.builders import make_registry_row, record, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path):
    response = {"fetched_at": dt.datetime(2021, 1, 1), "body": '{"name": "Campo"}'}
    tables = {
        "flights_raw": [record(1), record(2), record(3, "2021-08-01")],
        "airlines_raw": [make_registry_row(1, "ALFA", "AAA", cnpj="7")],
        "airport_responses": [
            {"response_id": 1, "icao": "XAAA", **response},
            {"response_id": 2, "icao": "XBBB", **response},
        ],
    }
    return write_tables(tmp_path, tables)


def read_sorted_column(path: object, column: str) -> list:
    return sorted(pq.read_table(path)[column].to_pylist())


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(jobs())


def test_all_jobs_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in jobs() if f"`{name}`" not in guide] == []


def test_all_job_option_types_have_parsers():
    option_types = {
        option_type
        for job in jobs().values()
        for option_type in job_options(job).values()
    }
    assert option_types <= cli.OPTION_PARSERS.keys()


def test_run_accepts_options_and_secrets(data_dir, tmp_path, monkeypatch):
    def run_job(job: str, *options: str) -> str:
        main(
            ["run", job, "--data", data_dir, *options, "--output", f"{tmp_path}/{job}"]
        )
        return f"{tmp_path}/{job}"

    assert read_sorted_column(
        run_job("month_slice", "--set", "parameter=20218"), "record_id"
    ) == [3]
    monkeypatch.setenv("SALT", "pepper")
    tokens = read_sorted_column(
        run_job("airlines_protected_view", "--secret", "salt=SALT"), "cnpj_token"
    )
    assert tokens == [hashlib.sha256(b"pepper7").hexdigest()]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run route_counts --data x --set year=2021", "has no option year"),
        (
            "run protect_columns --data x --secret salt=AIRLEDGER_UNSET",
            "no value for salt",
        ),
        ("reload --records x --table y --month 202109", "unpadded month"),
    ],
)
def test_rejects_invalid_arguments(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err


def test_loads_lake_by_task_and_runs_sql_query(lake, data_dir, capsys):
    lake_args = ["--lake", lake.root]
    responses_path = f"{data_dir}/airport_responses.parquet"
    main(["ingest", *lake_args])
    for task in ("airlines", "airports"):
        main(["daily", *lake_args, "--responses", responses_path, "--only", task])
    main(["gold", *lake_args])
    assert read_sorted_column(f"{lake.gold}/melhores_rotas", "razao_social") == ["ALFA"]
    main(["sql", *lake_args, "SELECT 'flights: ' || count(*) FROM vra"])
    assert "flights: 2" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "kept"), [("append", [1, 2, 3]), ("upsert", [2, 3])]
)
def test_folders_lists_data_paths_of_merged_table(
    data_dir, tmp_path, capsys, command, kept
):
    table_args = ["--table", f"{tmp_path}/table"]
    main([command, "--records", f"{data_dir}/flights_raw.parquet", *table_args])
    capsys.readouterr()
    main(["folders", *table_args])
    data_paths = [
        path for path in capsys.readouterr().out.split() if "/typed_flights/" in path
    ]
    assert (
        sorted(
            record_id
            for path in data_paths
            for record_id in read_sorted_column(path, "record_id")
        )
        == kept
    )
