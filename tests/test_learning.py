"""Test estimates and ML models against brute-force references and held-out outcomes."""

from collections import Counter
from datetime import date
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pytest
from dealtrail.functions.frames import create_literal_df
from dealtrail.learning import markov
from dealtrail.learning.passage import wins_through
from dealtrail.plans.catalog import SCORES
from dealtrail.plans.models import Models
from dealtrail.queries.marts import approx_channel_reach
from tests import statements as sql
from tests.compare import run_sql
from tests.rows import make_contact, deal, source, values, visit


def run_reference_query(name, data_dir):
    return run_sql(sql.statement(name), data_dir).to_pandas()


def pairwise_auc(scores, labels):
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def get_closed_journeys(data_dir):
    """Return the attributed touchpoints of each closed deal in chronological order."""
    attribution_rows = run_sql(sql.statement("attribute_linear"), data_dir).to_pylist()
    attribution_rows.sort(
        key=itemgetter("opportunity_id", "touchpoint_at", "touchpoint_key")
    )
    closed_rows = (row for row in attribution_rows if row["is_closed"])
    return [
        list(rows) for _, rows in groupby(closed_rows, itemgetter("opportunity_id"))
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_channel_reach_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_pdf = run_reference_query("exact_channel_reach", data_dir)
    approx_pdf = approx_channel_reach(spark, data_dir).toPandas()
    joined_pdf = exact_pdf.merge(
        approx_pdf, on=["channel_name", "period", "event_count"]
    )
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    abs_error = abs(joined_pdf.visitor_estimate - joined_pdf.visitor_count)
    assert (abs_error <= np.maximum(0.05 * joined_pdf.visitor_count, 2)).all()


def compute_win_probability(transitions: Counter, removed_channel: str | None) -> float:
    states = sorted({state for state, _ in transitions} - {removed_channel})
    out_counts = {
        a: sum(n for (src, _), n in transitions.items() if src == a) for a in states
    }
    probs = np.array(
        [[transitions[a, b] / out_counts[a] for b in [*states, "won"]] for a in states]
    )
    return np.linalg.solve(np.eye(len(states)) - probs[:, :-1], probs[:, -1])[
        states.index("start")
    ]


@pytest.mark.parametrize(
    "tables, limit", [("awkward_tables", 2000), ("medium_tables", 30)]
)
def test_markov_removal_effects_match_brute_force(spark, request, tables, limit):
    data_dir = request.getfixturevalue(tables)
    journeys = get_closed_journeys(data_dir)
    paths = [
        [
            "start",
            *(row["channel_id"] for row in journey),
            "won" if journey[0]["is_won"] else "lost",
        ]
        for journey in journeys
    ]
    transitions = Counter(edge for path in paths for edge in pairwise(path))
    deal_counts = Counter(channel for path in paths for channel in set(path[1:-1]))
    removal_effects = {
        channel: 1
        - compute_win_probability(transitions, channel)
        / compute_win_probability(transitions, None)
        for channel in deal_counts
    }
    won_revenue = float(
        sum(
            journey[0]["deal_amount"] or 0
            for journey in journeys
            if journey[0]["is_won"]
        )
    )

    models = Models.from_parquet(spark, data_dir)
    actual = markov.attribute_markov(models.touches, models.windows, limit).collect()
    assert sorted(row[:2] for row in actual) == sorted(deal_counts.items())
    for row in actual:
        share = removal_effects[row.channel_id] / sum(removal_effects.values())
        expected = (removal_effects[row.channel_id], share, share * won_revenue)
        assert row[2:] == pytest.approx(expected, rel=1e-8, abs=1e-8)


def test_markov_attribution_is_zero_without_won_deals(spark):
    events = [visit("2024-01-01")]
    lost_deals = [deal("lost", "2024-02-01", is_closed=True, is_won=None)]
    models = Models(
        source(
            spark,
            web_event=events,
            crm_contact=[make_contact()],
            crm_opportunity=lost_deals,
        )
    )
    actual = markov.attribute_markov(models.touches, models.windows).collect()
    assert actual == [("none__none", 1, 0.0, 0.0, 0.0)]


def test_wins_through_matches_matrix_inverse_on_large_ill_conditioned_chain(spark):
    rng = np.random.default_rng(2)
    transitions = Counter()
    for outcome in ["won", "lost", "lost"] * 20:
        path = [f"{channel_index}__x" for channel_index in rng.zipf(1.3, 60) % 400]
        transitions.update(pairwise([*path, outcome]))
        transitions.update({(path[0], path[1]): 10**6, (path[1], path[0]): 10**6})
    states = sorted({src for src, _ in transitions})
    counts = np.array(
        [[transitions[a, b] for b in [*states, "won", "lost"]] for a in states], float
    )
    inverse = np.linalg.inv(np.diag(counts.sum(axis=1)) - counts[:, :-2])
    expected = dict(zip(states, inverse @ counts[:, -2] / inverse.diagonal()))
    transition_rows = ((*edge, count) for edge, count in transitions.items())
    transitions_df = create_literal_df(
        spark, transition_rows, "i string, j string, taken long"
    )
    assert dict(wins_through(transitions_df).collect()) == pytest.approx(
        expected, rel=1e-7
    )
