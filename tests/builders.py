"""Test data builders and fault injection helpers."""

import datetime as dt
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.columns import FLIGHT_FIELDS
from airledger.plans.silver.flights import FEED_FIELDS
from airledger.sources.airport_service import AirportService, make_recorded_service
from airledger.sources.schemas import LANDING_SCHEMAS

Rows = Sequence[Mapping[str, object]]

# The header line of a registry file.
REGISTRY_HEADER = (
    "Razão Social;ICAO IATA;CNPJ;Atividades Aéreas;Endereço Sede;Telefone;E-Mail;"
    "Decisão Operacional;Data Decisão Operacional;Validade Operacional"
)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow landing table with naive timestamps like the feed; omitted columns are null."""
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in to_arrow_schema(LANDING_SCHEMAS[name])
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_landing_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with the schema of the named landing table."""
    return spark.createDataFrame(make_arrow_table(name, rows), LANDING_SCHEMAS[name])


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all landing tables to a folder; omitted tables are written empty."""
    for name in LANDING_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files, preserving their line endings."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def record(
    record_id: int, day: str = "2021-09-10", **changes: object
) -> dict[str, object]:
    """Build a valid raw flight record for ``day``; ``received_at`` increases with the ID."""
    times = [f"{day} {time}:00" for time in ("10:00", "10:05", "11:00", "11:05")]
    values = ["AAA", "1", "N", "XAAA", "XBBB", *times, "REALIZADO", None]
    return {
        "record_id": record_id,
        "source_file": "VRA_20219_1.json",
        "received_at": dt.datetime(2021, 9, 20) + dt.timedelta(minutes=record_id),
        **dict(zip(FLIGHT_FIELDS, values)),
        **changes,
    }


def records(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Build a DataFrame of raw flight records."""
    return make_landing_df(spark, "flights_raw", rows)


def make_flight_line(day: str = "2021-09-10", **changes: object) -> str:
    """Build one line of a JSON flight file using the defaults from :func:`record`."""
    fields = record(0, day, **changes)
    return (
        json.dumps({raw: fields[name] for raw, name in zip(FEED_FIELDS, FLIGHT_FIELDS)})
        + "\n"
    )


def make_registry_row(
    row_id: int, name: str | None, codes: str, **changes: object
) -> dict[str, object]:
    """Build a raw registry row for a fictional company; ``exported_at`` advances one day per ID."""
    exported_at = dt.datetime(2021, 1, 1) + dt.timedelta(days=row_id)
    return {
        "row_id": row_id,
        "source_file": f"CIA_{exported_at:%Y%m%d_%H%M%S}.csv",
        "exported_at": exported_at,
        "razao_social": name,
        "icao_iata": codes,
        "cnpj": "11.222.333/0001-81",
        **changes,
    }


def make_registry_line(name: str, codes: str, decided: str = "01/02/2020") -> str:
    """Build one line of a registry file for a fictional company."""
    return f"{name};{codes};11.222.333/0001-81;CARGA;RUA A;;;DESPACHO;{decided};01/01/2030\n"


def make_stub_airport_service(spark: SparkSession, **names: str) -> AirportService:
    """Build a stub airport service that resolves only the given codes to the given names."""
    fetched_at = dt.datetime(2021, 1, 1)
    responses = [
        {
            "response_id": i,
            "icao": code,
            "fetched_at": fetched_at,
            "body": json.dumps({"name": name}),
        }
        for i, (code, name) in enumerate(names.items())
    ]
    return make_recorded_service(make_landing_df(spark, "airport_responses", responses))


def with_call_recording(
    service: AirportService, requested_codes: list[str]
) -> AirportService:
    """Wrap ``service`` to record every code it receives in ``requested_codes``."""

    def recording_service(codes: DataFrame) -> DataFrame:
        requested_codes.extend(sorted(row.icao for row in codes.collect()))
        return service(codes)

    return recording_service


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_data_file_mtimes(
    folder: Path | str, suffix: str = "parquet"
) -> dict[Path, int]:
    """Return the modification time of each data file under a folder."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob(f"*.{suffix}")}


@contextmanager
def stop_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after a function's nth call and assert the block raises it."""
    original, calls = getattr(owner, name), []

    def inject_failure(*args: object, **kwargs: object) -> object:
        calls.append(name)
        result = original(*args, **kwargs) if after or len(calls) != call else None
        if len(calls) == call:
            raise InterruptedError("simulated stop")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
