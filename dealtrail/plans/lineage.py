"""The model dependency graph and step selection for partial builds."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from dealtrail.errors import NotFoundError
from dealtrail.plans import catalog
from dealtrail.sources.raw import CORE_TABLES
from dealtrail.sources.specs import TableSpec

# Layers built by default. "reports" and "outcomes" are built on request.
CORE_LAYERS = ("staging", "intermediate", "unified", "marts", "features")


class Step(NamedTuple):
    """A model with its layer and upstream dependencies. A step without a ``spec`` is a view."""

    name: str
    layer: str
    needs: tuple[str, ...] = ()
    spec: TableSpec | None = None


def _view_step(name: str, *dependencies: str) -> Step:
    return Step(name, "intermediate", dependencies)


def _table_step(spec: TableSpec, layer: str, *dependencies: str) -> Step:
    return Step(spec.name, layer, dependencies, spec)


_ATTRIBUTION_INPUTS = ("unf_touchpoint", "unf_person", "unf_opportunity")

# Each stage depends only on earlier stages, so its tables can be written concurrently.
STAGES = (
    tuple(Step(table, "staging") for table in CORE_TABLES),
    (
        _view_step("int_person_merged", "crm_contact", "crm_lead"),
        _view_step("int_session_stitched", "web_event"),
        _view_step("int_ad_platforms_unioned", "search_campaign_stats"),
    ),
    (
        _view_step("int_identity_map", "web_event", "int_person_merged"),
        _table_step(catalog.ACCOUNTS, "unified", "crm_account"),
        _table_step(catalog.PERSONS, "unified", "int_person_merged"),
        _table_step(catalog.OPPORTUNITIES, "unified", "crm_opportunity"),
        _table_step(
            catalog.CAMPAIGNS, "unified", "crm_campaign", "search_campaign_history"
        ),
        _table_step(catalog.CHANNELS, "unified", "web_event"),
        _table_step(catalog.DAILY_AD_SPEND, "unified", "int_ad_platforms_unioned"),
    ),
    (
        _table_step(catalog.STAGE_TRANSITIONS, "unified", "unf_person"),
        _table_step(
            catalog.TOUCHPOINTS,
            "unified",
            "web_event",
            "crm_campaign_member",
            "crm_lead",
            "int_identity_map",
            "int_person_merged",
            "unf_campaign",
        ),
    ),
    (
        _table_step(catalog.ATTRIBUTION, "marts", *_ATTRIBUTION_INPUTS, "unf_channel"),
        _table_step(
            catalog.PERSON_FEATURES, "features", "unf_touchpoint", "unf_person"
        ),
        _table_step(catalog.ATTRIBUTION_BY_MODEL, "reports", *_ATTRIBUTION_INPUTS),
        _table_step(
            catalog.ACCOUNT_SIGNALS, "reports", *_ATTRIBUTION_INPUTS, "unf_account"
        ),
        _table_step(
            catalog.DEAL_INFLUENCE,
            "reports",
            *_ATTRIBUTION_INPUTS,
            "unf_campaign",
            "unf_account",
        ),
        _table_step(
            catalog.CHANNEL_CONVERSION,
            "reports",
            *_ATTRIBUTION_INPUTS,
            "unf_channel",
            "unf_stage_transition",
        ),
        _table_step(
            catalog.CAMPAIGN_ROI,
            "reports",
            *_ATTRIBUTION_INPUTS,
            "unf_channel",
            "unf_campaign",
            "unf_daily_ad_spend",
        ),
        _table_step(
            catalog.PERSON_JOURNEY,
            "reports",
            *_ATTRIBUTION_INPUTS,
            "unf_channel",
            "unf_campaign",
            "unf_account",
            "unf_stage_transition",
        ),
    ),
    (
        _table_step(
            catalog.LEAD_OUTCOMES,
            "outcomes",
            "feat_person_scoring",
            "unf_stage_transition",
        ),
        _table_step(
            catalog.ACCOUNT_OUTCOMES,
            "outcomes",
            "feat_account_signals",
            "unf_touchpoint",
            "unf_person",
        ),
    ),
)
STEPS = tuple(step for stage in STAGES for step in stage)
MATERIALIZED_STEPS = {step.name: step for step in STEPS if step.spec}


def select_steps(selectors: Iterable[str]) -> list[Step]:
    """Return the steps matching any selector, in build order.

    A selector is a layer or model name. A trailing ``+`` adds all downstream steps in the core
    layers, and ``++`` adds those in every layer.
    """
    selected: set[str] = set()
    for selector in selectors:
        target = selector.rstrip("+")
        matched = {step.name for step in STEPS if target in (step.name, step.layer)}
        if not matched:
            raise NotFoundError(f"there is no layer or model named {target}")
        for step in STEPS:
            include_downstream = selector.endswith(
                "+" if step.layer in CORE_LAYERS else "++"
            )
            if include_downstream and matched.intersection(step.needs):
                matched.add(step.name)
        selected |= matched
    return [step for step in STEPS if step.name in selected]
