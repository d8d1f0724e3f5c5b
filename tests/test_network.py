"""Tests for network jobs that have no SQL reference query."""

import datetime as dt
from collections import Counter

import pytest

from airledger.columns import ROUTE, TIMES
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.operators.skew import MIN_HOT_ROWS_SETTING
from airledger.plans.network.flown import airport_communities, airport_pagerank
from airledger.plans.network.knock_on import delay_root_causes, trace_delays
from airledger.session import temporary_setting
from tests.builders import make_df, record, records
from tests.compare import assert_same_rows, rows, fetch_sql_rows
from tests.graphs import compute_exact_pagerank, modularity

WEIGHTED_LINKS_SQL = """
    SELECT src, dst, count(*) FROM links JOIN movements ON (src, dst) = (icao, other_end)
    WHERE is_departure GROUP BY ALL
"""
LEGS_SQL = """
    SELECT [
            icao_empresa_aerea,
            coalesce(nullif(upper(regexp_replace(registration, '[ -]', '', 'g')), ''), numero_voo)
        ],
        epoch(partida_prevista), epoch(chegada_prevista), icao_aerodromo_origem,
        icao_aerodromo_destino, numero_voo, record_id, epoch(partida_real), epoch(chegada_real)
    FROM flights LEFT JOIN flight_aircraft USING (record_id)
    WHERE icao_empresa_aerea <> '' AND numero_voo <> '' AND icao_aerodromo_origem <> ''
    QUALIFY row_number() OVER (
            PARTITION BY icao_empresa_aerea, numero_voo, icao_aerodromo_origem, partida_prevista
            ORDER BY received_at DESC, record_id DESC
        ) = 1
        AND icao_aerodromo_destino <> '' AND chegada_prevista > partida_prevista
        AND partida_real IS NOT NULL AND NOT is_cancelled
    ORDER BY ALL
"""
DELAY_TRACE_COLUMNS = (
    "record_id",
    "delay_s",
    "inherited_s",
    "hops",
    "root_record_id",
    "root_icao",
)


def test_airport_pagerank_matches_exact_solution(spark, small_dir):
    expected = compute_exact_pagerank(fetch_sql_rows(WEIGHTED_LINKS_SQL, small_dir))
    assert dict(rows(airport_pagerank(spark, small_dir))) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_community_modularity_is_at_least_state_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = fetch_sql_rows(WEIGHTED_LINKS_SQL, data_dir)
    weighted_degrees = Counter()
    for src, dst, weight in edges:
        weighted_degrees.update({src: weight, dst: weight})
    airport_states = fetch_sql_rows("SELECT icao, state FROM airports", data_dir)
    state_groups = {
        icao: (icao,) if state is None else state for icao, state in airport_states
    }

    actual = rows(airport_communities(spark, data_dir))
    communities = {icao: community for icao, _, community in actual}
    assert [row[:2] for row in actual] == sorted(weighted_degrees.items())
    assert all(
        communities[label] == label <= icao for icao, label in communities.items()
    )
    assert modularity(edges, communities) >= max(0, modularity(edges, state_groups))


def test_delay_propagates_until_aircraft_recovers_schedule(spark):
    def make_leg(
        record_id: int, route: str, hour: int, departure_delay: int, arrival_delay: int
    ) -> dict:
        minute_offsets = (0, departure_delay, 90, 90 + arrival_delay)
        timestamps = (
            str(dt.datetime(2021, 9, 1, hour) + dt.timedelta(minutes=m))
            for m in minute_offsets
        )
        fields = dict(zip([*ROUTE, *TIMES], [*route, *timestamps]))
        return record(record_id, numero_voo=str(hour), **fields)

    legs = [
        make_leg(0, "AB", 0, 0, 0),
        make_leg(1, "AB", 0, 60, 50),
        make_leg(2, "BC", 2, 70, 40),
        make_leg(3, "CD", 4, 20, 10),
        make_leg(4, "DE", 6, 30, 30),
        make_leg(5, "XY", 8, 30, 30),
        make_leg(6, "YZ", 10, 30, 30),
    ]
    registrations = [*["XA-A"] * 2, " xaa ", *["XA-A"] * 3, "XA-B"]
    aircraft_df = make_df(
        spark, "record_id long, registration string", list(enumerate(registrations))
    )
    assert rows(
        trace_delays(
            parse_timestamp_columns(records(spark, *legs), TIMES), aircraft_df
        ),
        *DELAY_TRACE_COLUMNS,
    ) == [
        (1, 3600, 0, 0, 1, "A"),
        (2, 4200, 2400, 1, 1, "A"),
        (3, 1200, 1200, 2, 1, "A"),
        (4, 1800, 0, 0, 4, "D"),
        (5, 1800, 0, 0, 5, "X"),
        (6, 1800, 0, 0, 6, "Y"),
    ]


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_delay_root_causes_match_sequential_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    inbound = None
    for (
        aircraft,
        scheduled_dep,
        scheduled_arr,
        origin,
        destination,
        _,
        *actuals,
    ) in fetch_sql_rows(LEGS_SQL, data_dir):
        record_id, actual_dep, actual_arr = actuals
        delay = actual_dep - scheduled_dep
        trace = (0, 0, record_id, origin)
        if (
            delay > 900
            and inbound
            and inbound[0] == (aircraft, origin)
            and inbound[1] <= actual_dep
        ):
            _, inbound_arr, inbound_delay, (_, hops, *root) = inbound
            if (
                inherited_delay := min(
                    delay, inbound_delay, inbound_arr + 1200 - scheduled_dep
                )
            ) > 0:
                trace = (inherited_delay, hops + 1, *root)
        if delay > 900:
            expected.append((record_id, delay, *trace))
        inbound = actual_arr and (
            (aircraft, destination),
            actual_arr,
            actual_arr - scheduled_arr,
            trace,
        )
    with temporary_setting(spark, MIN_HOT_ROWS_SETTING, "1"):
        assert_same_rows(
            delay_root_causes(spark, data_dir).select(*DELAY_TRACE_COLUMNS), expected
        )
