"""Tests for rule-based attribution models: worked examples and shared invariants."""

from collections import Counter
from datetime import timedelta
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.operators import attribution, credit_reports, lookback
from dealtrail.plans.models import Models
from dealtrail.queries import find
from tests import statements as sql
from tests.compare import assert_same_rows
from tests.rows import at, make_contact, deal, source, values, visit

MODELS = (
    attribution.attribute_first_touch,
    attribution.attribute_last_touch,
    attribution.attribute_u_shaped,
    attribution.attribute_time_decay,
    attribution.attribute_shapley,
)


@pytest.fixture(scope="module")
def journey(spark):
    """Four weekly touches by two contacts at one account, ending the day a deal worth 150 opens."""
    events = [
        visit("2024-06-01", utm_medium="cpc"),
        visit("2024-06-08", "bo", utm_medium="email"),
        visit("2024-06-15", utm_medium="email"),
        visit("2024-06-22", "bo", utm_medium="email"),
    ]
    contacts = [make_contact(), make_contact("bo")]
    deals = [deal("deal", "2024-06-22 12:00", 150)]
    return Models(
        source(spark, web_event=events, crm_contact=contacts, crm_opportunity=deals)
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_tables):
    return Models.from_parquet(spark, awkward_tables)


@pytest.mark.parametrize(
    "model, credit_by_day",
    [
        (attribution.attribute_first_touch, {1: 150}),
        (attribution.attribute_last_touch, {22: 150}),
        (attribution.attribute_u_shaped, {1: 60, 8: 15, 15: 15, 22: 60}),
        (attribution.attribute_time_decay, {1: 10, 8: 20, 15: 40, 22: 80}),
        (attribution.attribute_shapley, {1: 75, 8: 25, 15: 25, 22: 25}),
    ],
)
def test_attributes_expected_revenue_per_touch(journey, model, credit_by_day):
    credit_rows = model(journey.touches, journey.windows).collect()
    actual = {
        row.touchpoint_at.day: row.attributed_revenue_amount for row in credit_rows
    }
    assert actual == pytest.approx(credit_by_day)


def test_lookback_window_includes_start_and_excludes_deal_creation_time(spark):
    created_at = at("2024-09-01 12:00")
    epsilon = timedelta(microseconds=1)
    window_start = created_at - timedelta(days=180)
    events = [
        visit(str(ts))
        for ts in (
            window_start - epsilon,
            window_start,
            created_at - epsilon,
            created_at,
        )
    ]
    deals = [
        deal("a", str(created_at)),
        deal("b", str(created_at), None),
        deal("early", "2023-01-01"),
    ]
    models = Models(
        source(
            spark, web_event=events, crm_contact=[make_contact()], crm_opportunity=deals
        )
    )
    credit_rows = values(
        models.credit, "opportunity_id", "touchpoint_at", "attributed_revenue_amount"
    )
    assert credit_rows == [
        ("a", window_start, 50),
        ("a", created_at - epsilon, 50),
        ("b", window_start, None),
        ("b", created_at - epsilon, None),
    ]
    coverage_df = credit_reports.attribution_coverage(
        models.touches, models.windows, models.deals, models.persons
    )
    assert values(
        coverage_df, "too_old_touches", "eligible_touches", "later_touches", "outcome"
    ) == [
        (0, 0, 4, "outside_window"),
        *[(1, 2, 1, "credited")] * 2,
    ]


def test_every_model_attributes_each_deal_exactly_once(awkward):
    credit_df = union_by_name(
        [awkward.credit, *(model(awkward.touches, awkward.windows) for model in MODELS)]
    )
    totals_df = credit_df.groupBy("attribution_model", "opportunity_id").agg(
        F.sum("attribution_weight"), F.sum("attributed_revenue_amount")
    )
    amounts = dict(awkward.credit.select("opportunity_id", "deal_amount").collect())
    totals = totals_df.collect()
    assert len(totals) == 6 * len(amounts)
    for _, deal_id, weight, revenue in totals:
        assert weight == pytest.approx(1)
        assert revenue == (
            None if amounts[deal_id] is None else pytest.approx(float(amounts[deal_id]))
        )


@pytest.mark.parametrize(
    "days, by",
    [(0, []), (1, ["channel_id"]), (180, []), (31, ["campaign_key", "person_id"])],
)
def test_running_total_rollup_matches_pairwise_join_for_skewed_accounts(
    awkward, monkeypatch, days, by
):
    windows_df = lookback.deal_windows(awkward.deals, days)
    pairwise_df = lookback.roll_up_touches(awkward.touches, windows_df, by)
    deals_per_account = values(windows_df.groupBy("account_id").count(), "count")
    assert deals_per_account[0] < deals_per_account[-1]
    monkeypatch.setattr(lookback, "FEW_DEALS", deals_per_account[0])
    running_total_df = lookback.roll_up_touches(awkward.touches, windows_df, by)
    assert Counter(running_total_df.collect()) == Counter(pairwise_df.collect())


def test_closed_form_shapley_matches_brute_force(spark):
    mediums_by_deal = {"a": "x", "b": "xy", "c": "xyz", "d": "yzw"}
    amounts = {"a": 10, "b": 200, "c": 3000, "d": 70}
    raw = source(
        spark,
        crm_contact=[make_contact(name, name) for name in mediums_by_deal],
        crm_opportunity=[
            deal(name, "2024-02-01", amounts[name], name) for name in mediums_by_deal
        ],
        web_event=[
            visit(f"2024-01-0{day + 1}", name, utm_medium=medium)
            for name, mediums in mediums_by_deal.items()
            for day, medium in enumerate(mediums + mediums[0])
        ],
    )

    def coalition_value(members):
        return sum(
            amounts[name]
            for name, mediums in mediums_by_deal.items()
            if set(mediums) <= set(members)
        )

    expected = dict.fromkeys("xyzw", 0.0)
    for order in permutations("xyzw"):
        for size, channel in enumerate(order):
            marginal_contribution = coalition_value(
                order[: size + 1]
            ) - coalition_value(order[:size])
            expected[channel] += marginal_contribution / factorial(4)
    models = Models(raw)
    credit_df = attribution.attribute_shapley(models.touches, models.windows)
    channel_revenue_df = credit_df.groupBy(F.right("channel_id", F.lit(1))).sum(
        "attributed_revenue_amount"
    )
    assert dict(channel_revenue_df.collect()) == pytest.approx(expected)


def test_attribution_ignores_row_order_and_duplicate_events(awkward):
    def read_shuffled_with_duplicates(name):
        df = awkward.raw(name)
        return (df.unionAll(df) if name == "web_event" else df).repartition(5)

    assert_same_rows(Models(read_shuffled_with_duplicates).credit, awkward.credit)
