"""A unified campaign table for the CRM and the ad platforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import keep_last
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.text import campaign_slug, surrogate_key
from dealtrail.sources.raw import CRM, LINKEDIN_ADS, META_ADS, SEARCH_ADS
from dealtrail.sources.social_feeds import DELIVERY_ORDER

_COLUMN_TYPES = {
    "campaign_id": "string",
    "campaign_name": "string",
    "campaign_type": "string",
    "platform": "string",
    "objective": "string",
    "campaign_status": "string",
    "start_date": "date",
    "end_date": "date",
    "budget_amount": "decimal(18,2)",
}
_SOCIAL_COLUMNS = {
    "campaign_id": "id",
    "campaign_name": "name",
    "campaign_type": "'Paid Social'",
    "campaign_status": "status",
}


def campaign_key() -> Column:
    """Return the campaign surrogate key. It includes the platform, as ids overlap across them."""
    return surrogate_key("campaign_id", "platform").alias("campaign_key")


def _conform_to_campaign_schema(
    rows: DataFrame, platform: str, **expressions: str
) -> DataFrame:
    """Fill campaign columns from SQL ``expressions``, falling back to a name match, then null."""
    column_exprs = (
        {name: name for name in rows.columns}
        | expressions
        | {"platform": f"'{platform}'"}
    )
    cast_exprs = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype})"
        for name, dtype in _COLUMN_TYPES.items()
    )
    return rows.selectExpr(*cast_exprs).toDF(*_COLUMN_TYPES).select(campaign_key(), "*")


def build_campaigns(crm_campaigns: DataFrame, search_versions: DataFrame) -> DataFrame:
    """Union CRM campaigns with the latest version of each search-ad campaign."""
    search = keep_last(search_versions, ["campaign_id"], ["updated_at"])
    return union_by_name(
        [
            _conform_to_campaign_schema(
                crm_campaigns, CRM, budget_amount="budgeted_cost_amount"
            ),
            _conform_to_campaign_schema(
                search, SEARCH_ADS, campaign_type="'Paid Search'"
            ),
        ]
    )


def build_social_campaigns(
    linkedin_versions: DataFrame, meta_versions: DataFrame
) -> DataFrame:
    """Return the latest version of each social-ad campaign, in the ``build_campaigns`` schema."""
    linkedin = _conform_to_campaign_schema(
        keep_last(linkedin_versions, ["id"], ["last_modified_time", *DELIVERY_ORDER]),
        LINKEDIN_ADS,
        objective="objective_type",
        budget_amount="daily_budget_amount",
        **_SOCIAL_COLUMNS,
    )
    meta = _conform_to_campaign_schema(
        keep_last(meta_versions, ["id"], ["updated_time", *DELIVERY_ORDER]),
        META_ADS,
        start_date="start_time",
        end_date="stop_time",
        budget_amount="coalesce(lifetime_budget, daily_budget)",
        **_SOCIAL_COLUMNS,
    )
    return union_by_name([linkedin, meta])


def link_campaigns(campaigns: DataFrame) -> DataFrame:
    """Match each ad campaign to the CRM campaign with the same slug, if there is one."""
    slugs = campaigns.select(
        "platform", "campaign_id", campaign_slug("campaign_name").alias("slug")
    )
    candidates = (
        slugs.filter(f"platform = '{CRM}' AND slug <> ''")
        .groupBy("slug")
        .agg(
            F.count("*").alias("candidate_count"),
            F.min("campaign_id").alias("crm_campaign_id"),
        )
    )
    return skew_join(
        slugs, candidates, "slug", where=f"platform <> '{CRM}'"
    ).withColumns(
        {
            "candidate_count": F.zeroifnull("candidate_count"),
            "unified_campaign_id": F.coalesce("crm_campaign_id", "campaign_id"),
        }
    )
