"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

import datetime as dt
import itertools
import math

import pytest

from airledger.catalog import jobs
from tests.builders import make_registry_row, record, write_tables
from tests.compare import assert_same_rows

AIRPORTS = [
    {"icao": "A", "name": "Norte", "state": "N", "country_iso": "BR"},
    {"icao": "B", "name": "Sul", "state": "N", "country_iso": "BR"},
    {"icao": "C", "name": None, "state": None, "country_iso": "BR"},
    {"icao": "D", "name": "Longe", "state": "N", "country_iso": "AR"},
]
# AAA was renamed, AAB shares its name, and the latest row for NIL has a null name.
REGISTRY = [
    make_registry_row(1, "ANTIGA", "AAA"),
    make_registry_row(2, "ALFA", "AAA A1"),
    make_registry_row(3, "ALFA", "AAB"),
    make_registry_row(4, "BETA", "BBB"),
    make_registry_row(5, "NULA", "NIL"),
    make_registry_row(6, None, "NIL"),
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        job: str, columns: str, flights: list[dict], **table_overrides: list[dict]
    ):
        ids = itertools.count(1)
        raw_flights = [record(next(ids), **flight) for flight in flights]
        tables = {
            "flights_raw": raw_flights,
            "airports": AIRPORTS,
            "airlines_raw": REGISTRY,
        } | table_overrides
        return jobs()[job](spark, write_tables(tmp_path, tables)).select(
            columns.split()
        )

    return run_report


def make_flight_leg(
    airline: str | None,
    origin: str | None,
    destination: str | None,
    **overrides: object,
) -> dict:
    route = {"icao_aerodromo_origem": origin, "icao_aerodromo_destino": destination}
    return {"icao_empresa_aerea": airline, **route, **overrides}


def test_route_counts(report):
    top_route = [
        make_flight_leg("AAA", "B", "A"),
        make_flight_leg("AAB", "B", "A", situacao_voo="CANCELADO"),
    ]
    tied_routes = [make_flight_leg("AAA", "A", "B"), make_flight_leg("AAA", "A", "A")]
    dropped = [make_flight_leg("AAA", "A", "C"), make_flight_leg("AAA", None, "A")]
    dropped += [make_flight_leg("aaa", "A", "B"), make_flight_leg("NIL", "A", "B")]
    columns = (
        "razao_social icao_aerodromo_origem icao_aerodromo_destino qtd share route_rank"
    )
    assert_same_rows(
        report("route_counts", columns, top_route + tied_routes + dropped),
        [
            ("ALFA", "B", "A", 2, 0.5, 1),
            ("ALFA", "A", "A", 1, 0.25, 2),
            ("ALFA", "A", "B", 1, 0.25, 3),
        ],
    )


def test_traffic_rollup(report):
    flights = [
        make_flight_leg("AAA", "A", "D"),
        make_flight_leg("AAA", "B", "D"),
        make_flight_leg("", "C", None),
        make_flight_leg("BBB", "Z", "A"),
    ]
    dropped = [
        make_flight_leg("AAA", "", "A"),
        make_flight_leg("AAA", "A", "B", partida_real="2021-02-30 10:00:00"),
    ]
    columns = "ano grain country_iso state icao departures airlines destinations"
    assert_same_rows(
        report("traffic_rollup", columns, flights + dropped),
        [
            (2021, "airport", "BR", "N", "A", 1, 1, 1),
            (2021, "airport", "BR", "N", "B", 1, 1, 1),
            (2021, "airport", "BR", "?", "C", 1, 0, 0),
            (2021, "airport", "?", "?", "Z", 1, 1, 1),
            (2021, "state", "BR", "N", None, 2, 1, 1),
            (2021, "state", "BR", "?", None, 1, 0, 0),
            (2021, "state", "?", "?", None, 1, 1, 1),
            (2021, "country", "BR", None, None, 3, 1, 1),
            (2021, "country", "?", None, None, 1, 1, 1),
            (2021, "all", None, None, None, 4, 2, 2),
        ],
    )


def test_state_flow_matrix(report):
    days = ["2020-09-01", "2020-09-30", "2021-08-31", "2021-09-01"]
    flights = [
        *(make_flight_leg(None, "A", "D", day=day) for day in days),
        make_flight_leg("AAA", "D", "B"),
    ]
    flights += [
        make_flight_leg("AAA", "A", "B"),
        make_flight_leg("AAA", "A", "C"),
        make_flight_leg("AAA", "A", "B", partida_real=None),
    ]
    columns = "flight_month origin_area destination_area flights flights_year_before year_ratio"
    assert_same_rows(
        report("state_flow_matrix", columns, flights),
        [
            ("202009", "N / BR", "N / AR", 2, 0, None),
            ("202108", "N / BR", "N / AR", 1, 0, None),
            ("202109", "N / BR", "N / AR", 1, 2, 0.5),
            ("202109", "N / AR", "N / BR", 1, 0, None),
            ("202109", "N / BR", "N / BR", 1, 0, None),
        ],
    )


def test_carrier_punctuality_monthly(report):
    arrival_times = ["11:15:00", "11:15:01", "10:59:59"]
    flights = [
        {"chegada_real": f"2021-09-10 {time}", "situacao_voo": None}
        for time in arrival_times
    ]
    flights += [
        {"situacao_voo": " cancelado "},
        {"day": "2021-10-01", "chegada_real": ""},
    ]
    flights += [{"partida_prevista": None}, {"icao_empresa_aerea": ""}]
    columns = "icao_empresa_aerea flight_month flights cancelled measured on_time mean_delay_s"
    assert_same_rows(
        report("carrier_punctuality_monthly", columns, flights),
        [("AAA", "202109", 4, 1, 3, 2, 600.0), ("AAA", "202110", 1, 0, 0, 0, None)],
    )


def test_carrier_distance_flown(report):
    coordinates = {
        "E": (0.0, 179.0),
        "W": (0.0, -179.0),
        "N": (90.0, 0.0),
        "X": (90.5, 0.0),
    }
    coordinates["Y"] = (math.nan, 0.0)
    airports = [
        {"icao": code, "latitude": lat, "longitude": lon}
        for code, (lat, lon) in coordinates.items()
    ]
    flights = [make_flight_leg("AAA", "E", dest) for dest in "WNEXYZ"] + [
        make_flight_leg("BBB", "X", "E"),
        make_flight_leg("", "E", "W"),
    ]
    km_per_degree = 6371 * math.pi / 180
    columns = "icao_empresa_aerea ano flights located total_km longest_km"
    assert_same_rows(
        report("carrier_distance_flown", columns, flights, airports=airports),
        [
            ("AAA", 2021, 6, 3, 92 * km_per_degree, 90 * km_per_degree),
            ("BBB", 2021, 1, 0, None, None),
        ],
    )


def test_flights_column_profile(report):
    flights = [{"numero_voo": number} for number in (None, "", "b", "b", "Z", "é😀é")]
    columns = (
        "received_month column_name records null_values empty_values distinct_values"
    )
    profile = report(
        "flights_column_profile", f"{columns} min_value max_value max_length", flights
    )
    assert profile.count() == 11
    assert_same_rows(
        profile.filter("column_name IN ('numero_voo', 'codigo_justificativa')"),
        [
            ("202109", "numero_voo", 6, 1, 1, 4, "Z", "é😀é", 3),
            ("202109", "codigo_justificativa", 6, 6, 0, 0, None, None, None),
        ],
    )


def test_gold_coverage_audit(report):
    flights = [make_flight_leg("NIL", "C", "C"), make_flight_leg(None, "A", "B")]
    flights += [make_flight_leg("AAA", "C", "Z"), make_flight_leg("AAA", "A", None)]
    flights += [
        make_flight_leg("AAA", "A", "B"),
        make_flight_leg("AAA", "A", "B", partida_prevista=""),
    ]
    assert_same_rows(
        report("gold_coverage_audit", "flight_month outcome records share", flights),
        [
            ("202109", "no_airline", 2, 0.4),
            ("202109", "no_origin", 1, 0.2),
            ("202109", "no_destination", 1, 0.2),
            ("202109", "counted", 1, 0.2),
            ("unknown", "counted", 1, 1.0),
        ],
    )


def test_code_inventory(report):
    flights = [
        make_flight_leg("NIL", "C", "C"),
        make_flight_leg("A1", "NIL", "c"),
        make_flight_leg("", "C", None),
    ]
    columns = "code as_airline as_origin as_destination in_airports in_registry"
    assert_same_rows(
        report("code_inventory", columns, flights),
        [
            ("NIL", 1, 1, 0, False, True),
            ("A1", 1, 0, 0, False, False),
            ("C", 0, 2, 1, True, False),
            ("c", 0, 0, 1, False, False),
        ],
    )


def test_airline_activity_traffic(report):
    airline_activities = [
        ("AAA", "OLD"),
        ("AAA", " CARGA,,TAXI ,CARGA"),
        ("BBB", "CARGA,carga"),
        ("CCC", None),
    ]
    registry = [
        make_registry_row(row_id, "ALFA", codes, atividades_aereas=activities)
        for row_id, (codes, activities) in enumerate(
            [*airline_activities, (" D1", "CARGA")]
        )
    ]
    flights = [
        {},
        {},
        make_flight_leg("BBB", "A", "B", partida_real=None),
        make_flight_leg("CCC", "A", "B"),
    ]
    columns = "activity airlines flying_airlines departures"
    assert_same_rows(
        report("airline_activity_traffic", columns, flights, airlines_raw=registry),
        [("CARGA", 2, 1, 2), ("TAXI", 1, 1, 2), ("carga", 1, 0, 0)],
    )


def test_lookup_history(report):
    hit_days = {"A": [2, 5], "B": [1], "": [1], None: [1]}
    miss_days = {"A": [1, 2, 3, 7, 7, 9], "a": [1, 2]}
    log = [
        {"icao": code, "status": status, "run_date": dt.date(2021, 1, day)}
        for status, days_by_code in (("ok", hit_days), ("n encontrado", miss_days))
        for code, days in days_by_code.items()
        for day in days
    ]
    columns = "icao days_asked days_found first_found flips open_misses"
    assert_same_rows(
        report("lookup_history", columns, [], lookup_log=log),
        [
            ("A", 6, 2, dt.date(2021, 1, 2), 4, 2),
            ("B", 1, 1, dt.date(2021, 1, 1), 0, 0),
            ("a", 2, 0, None, 0, 2),
        ],
    )


def test_top_carrier_restatement(report):
    duplicates = [make_flight_leg("BBB", "A", "B")] * 3
    retracted_departure = [
        make_flight_leg("AAA", "D", None),
        make_flight_leg("AAA", "D", None, partida_real=None),
    ]
    flights = [*duplicates, *retracted_departure, make_flight_leg("AAA", "A", "C")]
    restated_columns = "restated_leader restated_total leader_changes"
    columns = f"icao razao_social qtd_pousos_decolagens {restated_columns}"
    assert_same_rows(
        report("top_carrier_restatement", columns, flights),
        [
            ("A", "BETA", 3, "ALFA", 1, True),
            ("B", "BETA", 3, "BETA", 1, False),
            ("D", "ALFA", 1, None, None, True),
        ],
    )


def test_airport_table_drift(report):
    bodies = {
        "A": '{"name": "Novo", "city": "Vila", "state": "N"}',
        "B": '{"error": "unknown"}',
        "D": '{"name": "Never used"}',
    }
    responses = [
        {
            "response_id": i,
            "icao": code,
            "fetched_at": dt.datetime(2021, 1, 1),
            "body": body,
        }
        for i, (code, body) in enumerate(bodies.items())
    ]
    flights = [make_flight_leg("AAA", "A", "B"), make_flight_leg("AAA", "A", "A")]
    columns = "icao field_name mentions stored_value answered_value"
    assert_same_rows(
        report("airport_table_drift", columns, flights, airport_responses=responses),
        [
            ("A", "name", 3, "Norte", "Novo"),
            ("A", "city", 3, None, "Vila"),
            ("A", "country_iso", 3, "BR", None),
        ],
    )
