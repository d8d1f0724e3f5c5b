"""Tests that sketch estimates match the exact values within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from airledger.columns import (
    ACTUAL_DEPARTURE,
    AIRLINE,
    DESTINATION,
    FLIGHT_NUMBER,
    ORIGIN,
    SCHEDULED_DEPARTURE,
)
from airledger.plans.traffic.estimates import (
    approx_delay_quantiles,
    approx_distinct_services,
    approx_heavy_routes,
    estimate_delay_quantiles,
    find_heavy_hitter_routes,
    build_monthly_service_sketches,
    estimate_distinct_services,
)
from tests.compare import rows, fetch_sql_rows

LARGE_ROW_COUNT = 120_000


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def varied_flights(spark):
    """Return flights whose route, service and delay cardinalities exceed sketch capacity."""
    row_id = col("id")
    scheduled_s = row_id % 2 * 31 * 86400
    destination = (
        when(row_id % 3 == 0, "a third")
        .when(row_id % 1500 < 5, "heavy")
        .when(row_id % 3000 > 2994, "light")
    )
    return spark.range(LARGE_ROW_COUNT).withColumns(
        {
            AIRLINE: lit("AAA"),
            FLIGHT_NUMBER: row_id.cast("string"),
            ORIGIN: lit("XAAA"),
            DESTINATION: destination.otherwise(row_id.cast("string")),
            SCHEDULED_DEPARTURE: timestamp_seconds(scheduled_s),
            ACTUAL_DEPARTURE: timestamp_seconds(
                scheduled_s + row_id * 7919 % LARGE_ROW_COUNT
            ),
        }
    )


def test_distinct_service_estimates_within_tolerance(spark, data_dir):
    exact_counts = fetch_sql_rows(
        """
        SELECT icao_aerodromo_origem, month, count(*),
            count(DISTINCT (icao_empresa_aerea, numero_voo, icao_aerodromo_destino))
        FROM flights, unnest([strftime(partida_prevista, '%Y%m'), 'all']) months(month)
        WHERE icao_aerodromo_origem <> '' AND icao_aerodromo_destino <> ''
            AND icao_empresa_aerea <> '' AND numero_voo <> '' AND partida_prevista IS NOT NULL
        GROUP BY ALL
        """,
        data_dir,
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in sorted(exact_counts)
    ]
    assert rows(approx_distinct_services(spark, data_dir)) == expected


def test_delay_quantiles_within_rank_error(spark, data_dir):
    exact_delays = fetch_sql_rows(
        """
        SELECT icao_empresa_aerea, list_sort(list(epoch(partida_real - partida_prevista)))
        FROM flights
        WHERE icao_empresa_aerea <> '' AND partida_real - partida_prevista IS NOT NULL
        GROUP BY ALL
        """,
        data_dir,
    )
    estimates = {
        row[0]: row[1:] for row in rows(approx_delay_quantiles(spark, data_dir))
    }
    assert estimates.keys() == dict(exact_delays).keys()
    for airline, delays in exact_delays:
        flight_count, *quantiles = estimates[airline]
        assert flight_count == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert (
                bisect_left(delays, value) <= (probability + 0.005) * flight_count + 1
            )
            assert (
                bisect_right(delays, value) >= (probability - 0.005) * flight_count - 1
            )


def test_heavy_hitter_routes_within_tolerance(spark, data_dir):
    query = """
        SELECT (icao_aerodromo_origem, icao_aerodromo_destino), count(*) FROM flights_raw
        WHERE icao_aerodromo_origem <> '' AND icao_aerodromo_destino <> '' GROUP BY ALL
    """
    exact_counts = dict(fetch_sql_rows(query, data_dir))
    total = sum(exact_counts.values())
    estimates = {row[:2]: row[2] for row in rows(approx_heavy_routes(spark, data_dir))}
    assert estimates.keys() >= {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    }
    assert min(exact_counts[route] for route in estimates) >= 0.0015 * total
    assert estimates == pytest.approx(
        {route: exact_counts[route] for route in estimates}, abs=0.0005 * total
    )


def test_sketches_stay_within_tolerance_beyond_capacity(varied_flights):
    heavy_hitters = dict(
        rows(find_heavy_hitter_routes(varied_flights), DESTINATION, "flights")
    )
    assert heavy_hitters == pytest.approx(
        {"a third": LARGE_ROW_COUNT / 3, "heavy": LARGE_ROW_COUNT * 0.002},
        abs=LARGE_ROW_COUNT * 0.0005,
    )
    services_df = estimate_distinct_services(
        build_monthly_service_sketches(varied_flights)
    )
    assert dict(rows(services_df, "flight_month", "services")) == pytest.approx(
        {
            "197001": LARGE_ROW_COUNT / 2,
            "197002": LARGE_ROW_COUNT / 2,
            "all": LARGE_ROW_COUNT,
        },
        rel=0.05,
    )
    (quantiles,) = rows(
        estimate_delay_quantiles(varied_flights), "p50_s", "p90_s", "p99_s"
    )
    assert quantiles == pytest.approx(
        (LARGE_ROW_COUNT * 0.5, LARGE_ROW_COUNT * 0.9, LARGE_ROW_COUNT * 0.99),
        abs=LARGE_ROW_COUNT * 0.005,
    )


def test_rejects_share_below_sketch_error_bound(varied_flights):
    with pytest.raises(ValueError, match="too small"):
        find_heavy_hitter_routes(varied_flights, share=0.0001)
