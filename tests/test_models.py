"""Test that the models beat simple baselines on held-out data without label leakage."""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from railspark import Snapshot
from railspark.functions.times import timestamp_ntz_lit
from railspark.models import demand, factor_search, outcomes, segments
from railspark.plans.checkpoints import pin
from railspark.queries import all_queries, models
from railspark.queries.inputs import AS_OF, SEED, TRAINING_CUTOFF
from tests.support.metrics import AQE_DISABLED_CONF, get_operator_row_counts
from tests.support.model import Model
from tests.support.tables import (
    assert_same_rows,
    at,
    index_by,
    load,
    only,
    collect_rows,
    write_tables,
)

CUTOFF = TRAINING_CUTOFF
SETTLED_STATUSES = {"PAID", "REFUNDED"}


@pytest.fixture(scope="module")
def history(data_dir):
    """Return the path of a dataset large enough to train on."""
    return str(data_dir / "sf0.01")


def area_under_curve(scored, label_col):
    ranks = scored["probability"].rank()[scored[label_col]]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))


def test_hold_purchase_model_meets_min_auc(spark, history):
    scored = pd.DataFrame(collect_rows(models.predict_hold_purchase(spark, history)))
    assert area_under_curve(scored, "purchased") >= 0.57


def test_refund_model_meets_min_auc(spark, history):
    scored = pd.DataFrame(collect_rows(models.predict_refunds(spark, history)))
    assert area_under_curve(scored, "refunded") >= 0.62


@pytest.mark.parametrize(
    ("cases_of", "table", "created", "status", "statuses"),
    [
        (outcomes.hold_cases, "seat_reservation", "created_at", "status", None),
        (
            outcomes.refund_cases,
            "ticket",
            "ticket_created_at",
            "ticket_status",
            SETTLED_STATUSES,
        ),
    ],
)
def test_scores_all_holdout_rows_without_label_leakage(
    spark, messy, tmp_path, cases_of, table, created, status, statuses
):
    snapshot = Snapshot.open(spark, messy)
    key = snapshot.table(table).columns[0]
    status_map = create_map(
        *map(lit, ["PAID", "REFUNDED", "REFUNDED", "PAID", "HELD", "PURCHASED"])
    )
    flipped_status = when(
        col(created) >= timestamp_ntz_lit(CUTOFF),
        try_element_at(status_map, col(status)),
    )
    flipped_df = (
        snapshot.table(table)
        .withColumn(status, coalesce(flipped_status, status))
        .repartition(3)
    )

    def collect_scores(tables, run_name):
        scored_df = outcomes.fit_and_score(
            cases_of(tables), CUTOFF, str(tmp_path / run_name)
        )
        return collect_rows(scored_df.select(key, "probability"))

    rows = collect_scores(snapshot, "first")
    assert_same_rows(
        collect_scores(snapshot.replacing(**{table: flipped_df}), "second"), rows
    )
    assert all(0 < row["probability"] < 1 for row in rows)
    holdout_rows = [
        row
        for row in load(messy, table)
        if row[created]
        and row[created] >= CUTOFF
        and (not statuses or row[status] in statuses)
    ]
    assert_same_rows(only(rows, key), only(holdout_rows, key))


def test_demand_forecast_beats_mean_baseline(spark, history):
    sold = Counter(
        t["travel_id"] for t in load(history, "ticket") if t["ticket_status"] == "PAID"
    )
    departures = {key: time for key, time in Model(history).departures.items() if time}
    mean = np.mean(
        [sold[travel] for travel, time in departures.items() if time < CUTOFF]
    )
    rows = index_by(
        collect_rows(models.forecast_travel_demand(spark, history)), "travel_id"
    )
    assert rows.keys() == {
        travel for travel, time in departures.items() if time >= CUTOFF
    }
    assert all(row["tickets_sold"] == sold[key] for key, row in rows.items())

    departed = [travel for travel in rows if departures[travel].date() < AS_OF.date()]
    abs_error = sum(abs(rows[travel]["forecast"] - sold[travel]) for travel in departed)
    assert abs_error <= 0.7 * sum(abs(mean - sold[travel]) for travel in departed)


def test_demand_forecast_has_no_label_leakage(spark, messy):
    snapshot = Snapshot.open(spark, messy)
    past_travels_df = snapshot.travel.where(
        col("travel_departure") < timestamp_ntz_lit(CUTOFF)
    )
    training_snapshot = snapshot.replacing(
        ticket=snapshot.ticket.join(past_travels_df, "travel_id", "left_semi")
    )
    with_holdout, without_holdout = (
        collect_rows(demand.forecast_travel_demand(tables, CUTOFF).drop("tickets_sold"))
        for tables in (snapshot, training_snapshot)
    )
    assert_same_rows(without_holdout, with_holdout)
    assert all(0 <= row["forecast"] < float("inf") for row in with_holdout)


def test_segments_are_compact_and_deterministic(spark, history, configure):
    rows = collect_rows(models.passenger_segments(spark, history))
    pdf = pd.DataFrame(rows)
    features = pd.concat(
        [
            np.log1p(pdf.tickets),
            np.log1p(pdf.total_spent.astype(float)),
            pdf.days_since_last,
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf.segment) == set(range(5))
    assert inertia <= 0.4 * features.size

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rerun_df = segments.passenger_segments(
        Snapshot.open(spark, history), AS_OF.date(), SEED
    )
    assert_same_rows(rerun_df, rows)


def test_segment_features_match_reference(spark, folder):
    tickets_by_profile = defaultdict(list)
    today = AS_OF.date()
    for ticket in load(folder, "ticket"):
        if ticket["ticket_status"] == "PAID" and ticket["ticket_created_at"]:
            tickets_by_profile[ticket["profile_id"]].append(ticket)
    expected = [
        {
            "profile_id": profile,
            "tickets": len(tickets),
            "total_spent": sum(
                (t["ticket_price"] or 0 for t in tickets), Decimal("0.00")
            ),
            "days_since_last": min(
                today - t["ticket_created_at"].date() for t in tickets
            ).days,
        }
        for profile, tickets in tickets_by_profile.items()
        if profile is not None
    ]
    assert_same_rows(models.passenger_segments(spark, folder).drop("segment"), expected)


def paid(ticket_id, profile_id, price=Decimal(10), stop=2):
    """A ticket on travel 1 that was paid well before the cutoff."""
    return (
        ticket_id,
        1,
        profile_id,
        None,
        1,
        stop,
        price,
        at(0),
        at(-30 * 24 * 60),
        "PAID",
    )


@pytest.mark.parametrize(
    "cents",
    [[500], [500, 700], [500, 700, 700, 900], [0, *range(100_001, 100_151)]],
    ids=len,
)
def test_few_or_close_points_yield_max_possible_segments(spark, tmp_path, cents):
    tickets = [paid(i, i, Decimal(price) / 100) for i, price in enumerate(cents)]
    rows = models.passenger_segments(
        spark, write_tables(tmp_path, ticket=tickets)
    ).collect()
    assert len(rows) == len(cents)
    assert {row.segment for row in rows} == set(range(min(len(set(cents)), 5)))
    assert len({(row.total_spent, row.segment) for row in rows}) == len(set(cents))


@pytest.mark.parametrize("days", [-30, 0], ids=["before the cutoff", "after it"])
@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in all_queries().items()
        if query.__module__ == models.__name__
    ],
)
def test_model_handles_single_row_input(spark, tmp_path, name, days):
    timestamp = at(days * 24 * 60)
    folder = write_tables(
        tmp_path,
        travel=[(1, timestamp, 60, "X")],
        travel_route=[
            (1, 1, 1, 0, Decimal(0), 0, 0),
            (1, 2, 2, 50, Decimal(10), 60, 60),
        ],
        seat=[(1, 1, 1)],
        ticket=[(1, 1, 1, 1, 1, 2, Decimal(10), timestamp, timestamp, "PAID")],
        seat_reservation=[(1, 1, 1, "PURCHASED", 1, 2, timestamp, timestamp, 1)],
    )
    assert len(all_queries()[name](spark, folder).collect()) <= 1


def collect_and_check_recommendations(spark, folder):
    """Validate recommendations; return recommended, training and holdout stations per passenger."""
    model = Model(folder)
    training = defaultdict(set)
    holdout = defaultdict(set)
    for ticket in model.tickets.values():
        stop = model.routes[ticket["travel_id"]].get(ticket["end_stop_number"], {})
        station = stop.get("travel_station_stop_id")
        sold_at = ticket["ticket_created_at"]
        if ticket["ticket_status"] == "PAID" and None not in (
            station,
            sold_at,
            ticket["profile_id"],
        ):
            (training if sold_at < CUTOFF else holdout)[ticket["profile_id"]].add(
                station
            )
    recommended = defaultdict(dict)
    for row in collect_rows(models.recommend_destinations(spark, folder)):
        recommended[row["profile_id"]][row["station_id"]] = row["place"]

    known_stations = set().union(*training.values())
    assert recommended.keys() <= training.keys()
    for profile, visited in training.items():
        assert recommended[profile].keys() <= known_stations - visited
        assert (
            sorted(recommended[profile].values())
            == [1, 2, 3][: len(known_stations - visited)]
        )
    return recommended, training, holdout


def test_recommendations_are_unvisited_and_complete(spark, folder):
    collect_and_check_recommendations(spark, folder)


def test_recommendations_beat_popularity_baseline(spark, history):
    recommended, training, holdout = collect_and_check_recommendations(spark, history)
    visitor_counts = Counter(
        station for visited in training.values() for station in visited
    )
    popular = sorted(
        visitor_counts, key=lambda station: (-visitor_counts[station], station)
    )
    baseline_hits = sum(
        not holdout[profile].isdisjoint(
            islice((s for s in popular if s not in visited), 3)
        )
        for profile, visited in training.items()
    )
    assert (
        sum(
            not holdout[profile].isdisjoint(recommended[profile])
            for profile in training
        )
        > baseline_hits
    )


def test_recommendations_use_destinations_beyond_top_three(spark, tmp_path):
    """Stations 1 to 3 are everyone's most visited; each rare even station co-occurs with the next."""
    rare_stops = [(10,), (12,)] + [(even, even + 1) for even in range(10, 90, 2)] * 5
    visits = [
        (n, stop)
        for n, stops in enumerate(rare_stops)
        for stop in (1, 1, 2, 2, 3, 3, *stops)
    ]
    folder = write_tables(
        tmp_path,
        travel_route=[(1, stop, stop) for stop in range(1, 90)],
        ticket=[
            paid(i, profile, stop=stop) for i, (profile, stop) in enumerate(visits)
        ],
    )
    recommended, _, _ = collect_and_check_recommendations(spark, folder)
    assert (recommended[0][11], recommended[1][13]) == (1, 1)


@pytest.mark.parametrize(
    ("breadth", "recall"), [(factor_search.SEARCH_BREADTH, 0.9), (float("inf"), 1)]
)
def test_cluster_search_recall_against_brute_force(spark, capsys, breadth, recall):
    rng = np.random.default_rng(4)
    users = rng.integers(-30, 30, (200, 6))
    items = rng.integers(-30, 30, (900, 6))
    seen = [
        (user, item)
        for user in range(200)
        for item in range(user, user + 5 if user else 898)
    ]
    scores = (users @ items.T).astype(float)
    scores[tuple(np.transpose(seen))] = -np.inf
    ranked = np.argsort(-scores, kind="stable")[:, :3]
    expected = {
        (u, n + 1, i) for (u, n), i in np.ndenumerate(ranked) if scores[u, i] > -np.inf
    }

    def to_factors_df(matrix):
        rows = list(enumerate(matrix.astype(float).tolist()))
        return spark.createDataFrame(rows, "id int, features array<float>").coalesce(2)

    visits_df = spark.createDataFrame(seen, "user long, item long").coalesce(2)
    result_df = factor_search.find_top_items(
        to_factors_df(users), to_factors_df(items), visits_df, 3, SEED, breadth
    )
    rows = result_df.collect()
    assert len(rows) == len(expected)
    assert len(expected.intersection(map(tuple, rows))) >= recall * len(expected)
    result_df.explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


def test_recommendations_are_deterministic_for_fixed_seed(spark, history, configure):
    first_run = collect_rows(models.recommend_destinations(spark, history))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(models.recommend_destinations(spark, history), first_run)


def test_factor_search_joins_blocks_instead_of_user_item_pairs(
    spark, configure, monkeypatch
):
    configure(AQE_DISABLED_CONF)
    rng = np.random.default_rng(5)
    users = rng.integers(-4, 4, (90, 3))
    items = rng.integers(-4, 4, (400, 3))
    scores = (users @ items.T).astype(float)
    seen = list(enumerate(scores.argmax(axis=1).tolist()))
    scores[tuple(np.transpose(seen))] = -np.inf
    ranked = np.argsort(-scores, kind="stable")[:, :3]

    def to_factors_df(matrix):
        rows = list(enumerate(matrix.astype(float).tolist()))
        return pin(
            spark.createDataFrame(rows, "id int, features array<float>").coalesce(2)
        )

    monkeypatch.setattr(factor_search, "ITEMS_PER_SHARD", 100)
    monkeypatch.setattr(factor_search, "USERS_PER_BLOCK", 40)
    monkeypatch.setattr(factor_search, "SCORES_AT_ONCE", 150)
    visits_df = spark.createDataFrame(seen, "user long, item long").coalesce(2)
    result_df = factor_search.find_top_items(
        to_factors_df(users), to_factors_df(items), visits_df, 3, SEED, float("inf")
    )
    assert max(
        get_operator_row_counts(result_df, "Join")
        + get_operator_row_counts(result_df, "Generate")
    ) <= 3 * len(items)
    assert sorted(result_df.collect()) == [
        (u, n + 1, i) for (u, n), i in np.ndenumerate(ranked)
    ]
