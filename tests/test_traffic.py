"""Boundary tests for the time thresholds in the traffic reports."""

import datetime as dt

from airledger.columns import ROUTE, TIMES
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.plans.traffic.airlines import rank_cancellation_reasons
from airledger.plans.traffic.airports import (
    find_peak_window,
    compute_daily_disruption,
    compute_monthly_concentration,
)
from airledger.plans.traffic.routes import compute_route_degrees, find_service_periods
from airledger.plans.traffic.schedule import count_daily_connections, build_journeys
from tests.builders import record, records
from tests.compare import rows

START = dt.datetime(2021, 9, 1, 22)
MINUTES_PER_DAY = 24 * 60


def leg(route: str, minute: int = 0, **changes: object) -> dict[str, object]:
    """Build an on-time, one-hour flight between one-letter airports, departing ``minute`` minutes after ``START``."""
    times = (
        str(START + dt.timedelta(minutes=minute + offset)) for offset in (0, 0, 60, 60)
    )
    return record(
        minute, **dict(zip(ROUTE, route)), **dict(zip(TIMES, times)), **changes
    )


def flights(spark, *legs):
    return parse_timestamp_columns(records(spark, *legs), TIMES)


def test_journey_continues_from_same_airport_within_three_hours(spark):
    legs = [
        leg("AB"),
        leg("AB"),
        leg("BC", 60),
        leg("CD", 300),
        leg("DE", 541),
        leg("XY", 610),
    ]
    assert rows(
        build_journeys(flights(spark, *legs)), "journey_no", "legs", "stops"
    ) == [
        (1, 3, "A-B-C-D"),
        (2, 1, "D-E"),
        (3, 1, "X-Y"),
    ]


def test_connections_span_midnight_and_exclude_return_flights(spark):
    onward_legs = [leg("HB", 60 + layover) for layover in (29, 30, 30, 180, 181)]
    ineligible_legs = [leg("HA", 120), leg("HC", 120, icao_empresa_aerea="BBB")]
    connections_df = count_daily_connections(
        flights(spark, leg("AH"), leg("AH", -600), *onward_legs, *ineligible_legs)
    )
    assert rows(connections_df.filter("icao = 'H'")) == [
        ("H", START.date(), 2, 3, 2, 1)
    ]


def test_peak_window_spans_midnight_and_excludes_upper_bound(spark):
    legs = [leg("HA", 90), leg("HA", 149), leg("AH", 70), leg("HA", 150), leg("HA", 30)]
    peak_rows = rows(find_peak_window(flights(spark, *legs)).filter("icao = 'H'"))
    assert peak_rows == [("H", dt.datetime(2021, 9, 1, 23, 30), 2, 1, 3)]


def test_gap_over_four_weeks_starts_new_service_period(spark):
    periods_df = find_service_periods(
        flights(spark, *(leg("AB", day * MINUTES_PER_DAY) for day in (0, 0, 28, 57)))
    )
    assert rows(
        periods_df, "first_day", "service_days", "flights", "days_suspended"
    ) == [
        (dt.date(2021, 9, 1), 2, 3, None),
        (dt.date(2021, 10, 28), 1, 1, 29),
    ]


def test_daily_disruption_uses_previous_four_weeks_as_baseline(spark):
    cancelled_legs = [
        leg("AB", day * MINUTES_PER_DAY, situacao_voo="CANCELADO")
        for day in (28, 28, 57, 57)
    ]
    disruption_df = compute_daily_disruption(flights(spark, leg("AB"), *cancelled_legs))
    assert [row[4:] for row in rows(disruption_df)] == [
        (0, 0, False),
        (1, 0, True),
        (0, 0, False),
    ]


def test_leading_airline_is_compared_with_previous_active_month(spark):
    competitor_legs = [
        leg("AB", day * MINUTES_PER_DAY, icao_empresa_aerea="BBB") for day in (0, 100)
    ]
    assert rows(
        compute_monthly_concentration(flights(spark, leg("AB"), *competitor_legs))
    ) == [
        ("A", "202109", 2, 2, 0.5, "AAA", 0.5, False),
        ("A", "202112", 1, 1, 1.0, "BBB", 1.0, True),
    ]


def test_self_loop_route_counts_as_bidirectional(spark):
    degrees_df = compute_route_degrees(
        flights(spark, *map(leg, ["AA", "AB", "AB", "BA", "AC"]))
    )
    assert rows(degrees_df) == [("A", 3, 2, 2), ("B", 1, 1, 1), ("C", 0, 1, 0)]


def test_tied_reasons_share_a_rank(spark):
    reasons = ["M1", " M1 ", None, " ", "m1"]
    legs = [
        leg("AB", situacao_voo="cancelado", codigo_justificativa=reason)
        for reason in reasons
    ]
    ranked_df = rank_cancellation_reasons(flights(spark, leg("AB"), *legs))
    expected = [("(none)", 0.4, 1), ("M1", 0.4, 1), ("m1", 0.2, 3)]
    assert rows(ranked_df, "reason", "share", "reason_rank") == expected
