"""Test that approximate aggregates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from railspark.queries import analytics
from tests.support.model import Model
from tests.support.tables import at, index_by, load, collect_rows, write_tables


def check_passengers(spark, folder):
    model = Model(folder)
    profiles_by_group = defaultdict(list)
    for ticket in model.tickets.values():
        stop = model.routes[ticket["travel_id"]].get(ticket["start_stop_number"], {})
        station_id = stop.get("travel_station_stop_id")
        sold_at = ticket["ticket_created_at"]
        if None not in (station_id, sold_at, ticket["profile_id"]):
            for period in (f"{sold_at:%Y-%m}", "ALL"):
                profiles_by_group[station_id, period].append(ticket["profile_id"])
    for row in collect_rows(analytics.approx_station_passengers(spark, folder)):
        profiles = profiles_by_group.pop((row["station_id"], row["period"]))
        assert row["tickets"] == len(profiles)
        assert row["passengers"] == pytest.approx(len(set(profiles)), rel=0.05, abs=2)
    assert not profiles_by_group


def check_quantiles(spark, folder):
    travels = index_by(load(folder, "travel"), "travel_id")
    prices_by_train = defaultdict(list)
    for ticket in load(folder, "ticket"):
        travel = travels.get(ticket["travel_id"])
        price = ticket["ticket_price"]
        if travel and price is not None and ticket["ticket_status"] == "PAID":
            prices_by_train[travel["travel_train"]].append(price)
    for row in collect_rows(analytics.approx_price_quantiles(spark, folder)):
        prices = sorted(prices_by_train.pop(row["travel_train"]))
        assert row["tickets"] == len(prices)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in prices
            assert (
                bisect_left(prices, row[column]) <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                bisect_right(prices, row[column])
                >= (quantile - 0.005) * len(prices) - 1
            )
    assert not prices_by_train


@pytest.mark.parametrize("check", [check_passengers, check_quantiles])
def test_error_bounds_hold_for_small_groups(spark, folder, check):
    check(spark, folder)


@pytest.mark.parametrize("check", [check_passengers, check_quantiles])
def test_error_bounds_hold_for_group_much_larger_than_sketch(spark, tmp_path, check):
    rng = random.Random(8)
    tickets = [
        (
            ticket_id,
            1,
            rng.randrange(60_000),
            None,
            1,
            2,
            Decimal(rng.randrange(10**7)) / 100,
        )
        + (None, at(-rng.randrange(100_000)), "PAID")
        for ticket_id in range(100_000)
    ]
    tables = {
        "travel": [(1, at(0), 60, "A")],
        "travel_route": [(1, 1, 1)],
        "ticket": tickets,
    }
    check(spark, write_tables(tmp_path, **tables))
