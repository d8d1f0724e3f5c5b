"""Synthetic landing tables for edge-case tests, with far dirtier data than any real feed.

Small value pools and coarse timestamps make ties, duplicates, nulls and boundary values common.
A third of the flight records are duplicates or corrections of a single flight.
"""

import datetime as dt
import json
import random
import unicodedata

from airledger.columns import AIRPORT_FIELDS, FLIGHT_FIELDS, REGISTRY_FIELDS
from airledger.plans.silver.flights import FEED_FIELDS
from tests.builders import REGISTRY_HEADER, Rows

_RARE_AIRLINES = ["CCC", "DDD", "EEE", "ZZZ", "aaa", "AAA ", "XAAA", "", None]
_AIRLINES = ["AAA"] * 5 + ["BBB"] * 3 + _RARE_AIRLINES
_KNOWN_AIRPORT_CODES = ["XAAA", "XAAB", "XBBB", "XCCC", "XDDD", "XEEE"]
_EDGE_CASE_AIRPORT_CODES = [
    "XNEW",
    "xaaa",
    " XAAA",
    "XAA",
    "XAAAB",
    "XAAC",
    'X;"\\',
    " ",
    "4:X",
    "",
    None,
]
_FLIGHT_DATES = [
    "2020-09-30",
    "2021-06-30",
    "2021-09-02",
    "2021-09-30",
    "2021-10-29",
    "2021-12-31",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "N/D",
    "2021-02-30 10:00:00",
    "2021-09-30 24:00:00",
    "2021-09-30 10:00:60",
    "2021-09-30T10:00:00",
    "2021-9-30 10:00:00",
    " 2021-09-30 10:00:00",
    "2021-09-30 10:00:00\n",
    "2021-09-30 10:00:00.5",
]
_RECEIVED_AT_BY_FILE = {
    "VRA_20209_1.json": "2020-10-14 23:00:00",
    "VRA_20216_1.json": "2021-07-01 00:00:00",
    "VRA_20219_1.json": "2021-09-16 22:00:00.500",
    "VRA_202109_2.json": "2021-10-01 00:00:00",
    "VRA_202112_1.json": "2021-10-01 00:00:00",
    "VRA 100%+é.json": "2022-01-01 00:00:00",
}
_EXPORT_TIMESTAMPS = [
    "2020-09-30 22:00:00",
    "2021-06-30 21:00:00",
    "2021-06-30 23:00:00",
    "2021-08-01 09:00:00",
    "2021-09-30 22:30:00",
    "2021-10-01 00:00:00",
]
_REGISTRY_DATES = [
    "30/09/2021",
    "02/09/2021",
    "01/01/2030",
    "31/02/2020",
    "1/2/2020",
    "SEM PRAZO",
    "",
    None,
]
_REGISTRY_VALUE_POOLS = [
    ["ALFA", "ALFA", "BETA", "ÁGUIA", "alfa", "ALFA ", "  ", "", None],
    [
        "AAA A1",
        "AAA",
        "BBB  B2",
        "BBB ",
        "CCC C3 X",
        "DDD d4",
        "EEE",
        "FFF",
        " A1",
        "",
        None,
    ],
    [
        "11.222.333/0001-81",
        "11222333000181",
        "11.222.333/0001-80",
        "7",
        "8",
        "9",
        "n/d",
        "",
        None,
    ],
    ["TÁXI, CARGA", "CARGA,CARGA , ,", "carga", "\tCARGA", "", None],
    [" RUA A, Nº 1 ", 'RUA "B" \\', "", None],
    ["(00) 0000-0000", None],
    ["a@b.example", "a@@b.example", "nobody", "", None],
    ["DESPACHO Nº 1"],
    _REGISTRY_DATES,
    _REGISTRY_DATES,
]


def _generate_flight(rng: random.Random) -> list[str | None]:
    scheduled_dep = dt.datetime.fromisoformat(rng.choice(_FLIGHT_DATES))
    scheduled_dep += dt.timedelta(minutes=30 * rng.randrange(38, 54))
    scheduled_arr = scheduled_dep + dt.timedelta(
        seconds=rng.choice([-1800, 0, 1800, 1801, 3599, 3600, 3600])
    )
    actual_dep = scheduled_dep + dt.timedelta(
        seconds=rng.choice([-60, 0, 1800, 1801, 3600])
    )
    actual_arr = scheduled_arr + dt.timedelta(seconds=rng.choice([0, 900, 901, 3600]))
    times = [
        rng.choice(_INVALID_TIMESTAMPS) if rng.random() < 0.1 else str(time)
        for time in (scheduled_dep, actual_dep, scheduled_arr, actual_arr)
    ]
    return [
        rng.choice(_AIRLINES),
        rng.choice(["1", "1", "1", "2", "2", "10", "", None]),
        rng.choice(["N", "I", None]),
        *rng.choices(_KNOWN_AIRPORT_CODES * 6 + _EDGE_CASE_AIRPORT_CODES, k=2),
        *times,
        rng.choice(
            ["REALIZADO"] * 6 + ["CANCELADO", " cancelado ", "CANCELADO\t", "", None]
        ),
        rng.choice(
            ["M1", " M1 ", "m1", "(none)", "ação " * 600, "\U0001f6eb", "Ａ", "", None]
        ),
    ]


def _generate_flights_raw(rng: random.Random, count: int) -> Rows:
    hot_flight = [
        "AAA",
        "7",
        "N",
        "XAAA",
        "XBBB",
        *["2021-09-30 22:00:00"] * 2,
        *_generate_flight(rng)[7:],
    ]
    flights = [_generate_flight(rng) for _ in range(count // 2)]
    for i in range(count - len(flights)):
        variant = list(hot_flight if i % 3 else rng.choice(flights))
        field_idx = rng.randrange(4, 14)
        variant[field_idx : field_idx + 1] = _generate_flight(rng)[
            field_idx : field_idx + 1
        ]
        flights.append(variant)
    records = []
    for record_id, flight in zip(rng.sample(range(-count, 10 * count), count), flights):
        file = rng.choice(list(_RECEIVED_AT_BY_FILE))
        metadata = {
            "source_file": file,
            "received_at": dt.datetime.fromisoformat(_RECEIVED_AT_BY_FILE[file]),
        }
        records.append(
            {"record_id": record_id, **metadata, **dict(zip(FLIGHT_FIELDS, flight))}
        )
    return records


def _generate_flight_lines(rng: random.Random) -> Rows:
    def generate_record() -> dict:
        extra = rng.choice(
            [{}, {"NúmeroVoo": 7}, {"CNPJ": [1]}, {"Linha1": 1, "Linha2": None}]
        )
        return {**dict(zip(FEED_FIELDS, _generate_flight(rng))), **extra}

    def generate_line() -> str | None:
        json_obj = json.dumps(generate_record(), ensure_ascii=rng.random() < 0.5)
        json_array = json.dumps([generate_record() for _ in range(3)])
        edge_cases = [
            None,
            "",
            " ",
            "7",
            "null",
            "[]",
            "{}",
            json_obj[:-9],
            f"{json_obj} x",
            f"[{json_obj},1]",
        ]
        return rng.choice(
            [json_obj, f" {json_obj} ", json_array, rng.choice(edge_cases)]
        )

    received_at = dt.datetime(2022, 1, 1)
    return [
        {
            "source_file": file,
            "line_no": line_no,
            "received_at": received_at,
            "line_text": generate_line(),
        }
        for file in list(_RECEIVED_AT_BY_FILE)[-2:]
        for line_no in range(1, 150)
    ]


def _generate_registry_row(rng: random.Random) -> list[str | None]:
    return [rng.choice(pool) for pool in _REGISTRY_VALUE_POOLS]


def _generate_airlines_raw(rng: random.Random) -> Rows:
    companies = [_generate_registry_row(rng) for _ in range(20)]
    rows = []
    for row_id in rng.sample(range(1000), 60):
        exported_at = dt.datetime.fromisoformat(rng.choice(_EXPORT_TIMESTAMPS))
        metadata = {
            "source_file": f"CIA_{exported_at:%Y%m%d_%H%M%S}.csv",
            "exported_at": exported_at,
        }
        fields = dict(zip(REGISTRY_FIELDS, rng.choice(companies)))
        rows.append({"row_id": row_id, **metadata, **fields})
    return rows


def _generate_registry_lines(rng: random.Random) -> Rows:
    def generate_line() -> str | None:
        csv_line = ";".join(value or "" for value in _generate_registry_row(rng))
        return rng.choice(
            [csv_line] * 8 + [None, "", f"{csv_line};", "a;b", ";" * 9, REGISTRY_HEADER]
        )

    headers = [
        REGISTRY_HEADER,
        unicodedata.normalize("NFD", REGISTRY_HEADER.upper().replace(";", " ;")),
        REGISTRY_HEADER.replace("Telefone;E-Mail", "E-Mail;Telefone"),
        REGISTRY_HEADER.replace("Telefone", "E.Mail") + ";Nº/Ano;;",
        None,
    ]
    rows = [
        {
            "source_file": f"CIA_{file_idx}.csv",
            "line_no": 3 + 2 * line_idx,
            "line_text": text,
        }
        for file_idx, header in enumerate(headers)
        for line_idx, text in enumerate([header, *(generate_line() for _ in range(40))])
    ]
    return rng.sample(rows, len(rows))


def _generate_airports() -> Rows:
    rows = [
        ("XAAA", "AA", "Alfa", "A", "Vale", "S1", "XA", 0.0, 179.5),
        ("XAAB", None, "Alfa", "A", "", "S1", "XA", 0.0, -179.5),
        ("XBBB", "BB", "Beta", None, None, "S2", "XA", 0.0, -0.5),
        ("XCCC", "CC", None, "C", "Serra", None, "XB", float("nan"), 3.0),
        ("XDDD", "DD", "", "D", "Costa", "?", None, 91.0, 3.0),
        ("XEEE", "EE", "Eco", "E", "Costa", "S1", "XB", None, None),
        ("XFFF", "FF", "Unused", "F", "Ilha", "S3", "XC", -90.0, 180.0),
    ]
    return [dict(zip(AIRPORT_FIELDS, row)) for row in rows]


def _generate_responses(rng: random.Random) -> Rows:
    def generate_body(code: str) -> str | None:
        payload = {
            "icao": "OTHER",
            "name": rng.choice(
                [f"Campo {code}", f"Campo {code}", 12, {"pt": ["é", True]}, None]
            ),
            "county": rng.choice(["Vale", ""]),
            "country_iso": "XA",
            "latitude": rng.choice([-12.345678, 7, "7.5", "NaN", None, True]),
            "longitude": 1e-07,
            "extra": rng.choice([{"error": 1}, [], False]),
        }
        body = json.dumps(payload)
        edge_cases = [
            None,
            "",
            "<html>",
            '{"error": null}',
            '{"error": {}}',
            f"[{body}]",
            body[:-1],
            "{}",
        ]
        return body if rng.random() < 0.7 else rng.choice(edge_cases)

    codes = [
        code
        for code in _KNOWN_AIRPORT_CODES + _EDGE_CASE_AIRPORT_CODES
        if code is not None
    ] * 3
    times = [dt.datetime(2021, 1, 1), dt.datetime(2021, 7, 1), dt.datetime(2022, 8, 1)]
    return [
        {
            "response_id": i,
            "icao": code,
            "fetched_at": rng.choice(times),
            "body": generate_body(code),
        }
        for i, code in enumerate(rng.sample(codes, len(codes) - 6))
    ]


def _generate_logs(rng: random.Random) -> dict[str, Rows]:
    statuses = ["ok", "n encontrado", "n encontrado", "OK", "ok "]
    files = list(_RECEIVED_AT_BY_FILE)
    attempts = [
        (files[0], "done"),
        (files[0], "failed"),
        (files[1], "started"),
        (files[2], "DONE"),
        ("gone.json", "done"),
    ]
    started_at = dt.datetime(2022, 1, 2)
    return {
        "lookup_log": [
            {
                "icao": rng.choice(
                    _KNOWN_AIRPORT_CODES[1:] + _EDGE_CASE_AIRPORT_CODES[1:]
                ),
                "status": rng.choice(statuses),
                "run_date": dt.date(2021, 1, rng.randrange(1, 5)),
            }
            for _ in range(80)
        ],
        "load_log": [
            {
                "attempt_id": i,
                "source_file": file,
                "started_at": started_at,
                "status": status,
            }
            for i, (file, status) in enumerate(attempts)
        ],
    }


def generate_edge_case_tables(
    seed: int = 1, num_flights: int = 1500
) -> dict[str, Rows]:
    """Generate all landing tables deterministically from ``seed``."""
    rng = random.Random(seed)
    return {
        "airlines_raw": _generate_airlines_raw(rng),
        "airline_csv_lines": _generate_registry_lines(rng),
        "airports": _generate_airports(),
        "airport_responses": _generate_responses(rng),
        **_generate_logs(rng),
        "flight_json_lines": _generate_flight_lines(rng),
        "flights_raw": _generate_flights_raw(rng, num_flights),
    }
