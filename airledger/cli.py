"""The command line: ``python -m airledger --help``."""

import argparse
import datetime as dt
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.catalog import job_options, jobs
from airledger.functions.times import month_label
from airledger.plans.lookup.airports import utc_today
from airledger.plans.runs.daily import (
    FULL_TASKS,
    INCREMENTAL_TASKS,
    Run,
    run_daily,
    run_tasks,
)
from airledger.plans.runs.lake import Lake
from airledger.plans.runs.rebuild import publish_views, rebuild, refresh_gold
from airledger.plans.silver.append import append_new_files
from airledger.plans.silver.compaction import compact_flights
from airledger.plans.silver.corrections import upsert_flights
from airledger.plans.silver.reload import reload_month, reload_month_from_files
from airledger.session import build_session
from airledger.sources.airport_service import (
    AirportService,
    HttpService,
    make_recorded_service,
)
from airledger.sources.schemas import LANDING_SCHEMAS
from airledger.sources.snapshot import Snapshot
from airledger.sources.tables import read_parquet
from airledger.streaming.ingest import ingest_files

HEADERS_ENV_VAR = "AIRLEDGER_SERVICE_HEADERS"
SALT_ENV_VAR = "AIRLEDGER_TOKEN_SALT"

Arguments = argparse.Namespace


def _live_service(url: str) -> HttpService:
    return HttpService(url, json.loads(os.environ.get(HEADERS_ENV_VAR, "{}")))


def _time(text: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.UTC)


# How the text given for a job's option becomes a value, by the option's declared type.
OPTION_PARSERS = {
    str: str,
    str | None: str,
    bytes | None: bytes.fromhex,
    dt.date: dt.date.fromisoformat,
    dt.datetime: _time,
    Sequence[dt.date]: lambda text: [
        dt.date.fromisoformat(day) for day in text.split(",")
    ],
    AirportService | None: _live_service,
}


def _parse_job_options(args: Arguments) -> dict[str, object]:
    texts = dict(args.set) | {
        name: os.environ.get(variable) for name, variable in args.secret
    }
    options = job_options(jobs()[args.job])
    for name, text in texts.items():
        if name not in options:
            raise ValueError(f"{args.job} has no option {name}")
        if not text:
            raise ValueError(f"no value for {name}")
    return {name: OPTION_PARSERS[options[name]](text) for name, text in texts.items()}


def _create_run(spark: SparkSession, args: Arguments) -> Run:
    if args.service_url:
        service = _live_service(args.service_url)
    else:
        schema = LANDING_SCHEMAS["airport_responses"]
        service = make_recorded_service(read_parquet(spark, args.responses, schema))
    return Run(spark, Lake(args.lake), args.run_date, service)


def _read_raw_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, args.records, LANDING_SCHEMAS["flights_raw"])


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """run one job on a folder of landing tables"""
    return jobs()[args.job](spark, args.data, **args.options)


def _daily(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """load flights, airlines and airports; start it again to resume after a stop"""
    run = _create_run(spark, args)
    tasks = INCREMENTAL_TASKS if args.incremental else FULL_TASKS
    return (
        run_tasks(run, {args.only: tasks[args.only]})
        if args.only
        else run_daily(run, tasks)
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """rebuild every layer of a lake from its raw files"""
    rebuild(_create_run(spark, args), os.environ.get(SALT_ENV_VAR))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """load a lake's flight files as they land, each exactly once"""
    lake = Lake(args.lake)
    ingest_files(spark, lake.raw_flights, lake.flights, args.every, args.all_fields)


def _gold(spark: SparkSession, args: Arguments) -> None:
    """store the gold views of a lake as Parquet tables"""
    refresh_gold(spark, Lake(args.lake), os.environ.get(SALT_ENV_VAR))


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a SQL statement over the silver tables and gold views of a lake"""
    publish_views(spark, Lake(args.lake))
    return spark.sql(args.statement)


def _append(spark: SparkSession, args: Arguments) -> DataFrame:
    """append the records of files that are not loaded yet"""
    return (
        append_new_files(_read_raw_records(spark, args), args.table)
        .groupBy("source_file")
        .count()
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """merge records into the silver flights, keeping each flight's latest"""
    upsert_flights(_read_raw_records(spark, args), args.table)


def _reload(spark: SparkSession, args: Arguments) -> None:
    """rewrite one month of the silver flights"""
    if args.files:
        reload_month_from_files(spark, args.files, args.table, args.month)
    else:
        reload_month(_read_raw_records(spark, args), args.table, args.month)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """merge the small files that appends and streams leave in the silver flights"""
    compact_flights(spark, args.table)


def _folders(spark: SparkSession, args: Arguments) -> None:
    """print the Parquet folders in force for a stored table"""
    stored = Snapshot(spark, args.table)
    in_force = [folder for table in stored.tables() for folder in stored.folders(table)]
    for path in stored.superseded() if args.superseded else in_force:
        print(path)


def _list_jobs() -> None:
    for name, job in jobs().items():
        options = "".join(f" [{option}]" for option in job_options(job))
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}{options}")


def _month(parameter: str) -> str:
    try:
        month_label(parameter)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None
    return parameter


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airledger")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and their options")

    def command(action: Callable, has_result: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        if has_result:
            added.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            added.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
        return added

    run = command(_run, has_result=True)
    run.add_argument("job", choices=jobs(), metavar="job", help="see the list command")
    run.add_argument("--data", required=True, help="the folder of landing tables")
    repeatable = {"type": _assignment, "action": "append", "default": []}
    run.add_argument(
        "--set", metavar="OPTION=VALUE", help="an option of the job", **repeatable
    )
    run.add_argument(
        "--secret",
        metavar="OPTION=VARIABLE",
        help="likewise, from the environment",
        **repeatable,
    )

    daily = command(_daily, has_result=True)
    daily.add_argument(
        "--incremental", action="store_true", help="only new files and airports"
    )
    daily.add_argument("--only", choices=FULL_TASKS, help="run this task alone")
    loads = [daily, command(_rebuild)]
    for load in loads:
        load.add_argument("--run-date", type=dt.date.fromisoformat, default=utc_today())
        service = load.add_mutually_exclusive_group(required=True)
        service.add_argument(
            "--service-url", help="the airport service, with {icao} for the code"
        )
        service.add_argument("--responses", help="a Parquet table of recorded answers")
    ingest = command(_ingest)
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    ingest.add_argument(
        "--all-fields", action="store_true", help="add a column for each new field"
    )
    sql = command(_sql, has_result=True)
    sql.add_argument("statement")
    for on_lake in (*loads, ingest, sql, command(_gold)):
        on_lake.add_argument("--lake", required=True, help="the lake's root folder")

    reload = command(_reload)
    reload.add_argument("--month", type=_month, required=True, help="such as 20219")
    source = reload.add_mutually_exclusive_group(required=True)
    source.add_argument("--records", help="a Parquet table of raw records")
    source.add_argument(
        "--files", help="the folder of JSON files that the table was loaded from"
    )
    merges = [command(_append, has_result=True), command(_upsert)]
    for merge in merges:
        merge.add_argument(
            "--records", required=True, help="a Parquet table of raw records"
        )
    folders = command(_folders)
    folders.add_argument(
        "--superseded", action="store_true", help="those no longer in use instead"
    )
    for on_table in (*merges, reload, command(_compact), folders):
        on_table.add_argument("--table", required=True, help="the table's folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    if args.command == "run":
        try:
            args.options = _parse_job_options(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    result = args.action(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
