"""Denormalized marts for analysts: campaign ROI, deal influence, funnel and person journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import safe_divide
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import asof_join_forward
from dealtrail.functions.text import campaign_slug
from dealtrail.functions.times import to_calendar_date, days_between
from dealtrail.operators.channels import with_channel_labels
from dealtrail.operators.credit_reports import sum_credit_where
from dealtrail.operators.lookback import (
    roll_up_touches,
    filter_credited_touches,
    compute_linear_shares,
)
from dealtrail.operators.persons import MQL, QUALIFIED, get_first_stage_entries
from dealtrail.operators.touches import TOUCH_ORDER
from dealtrail.sources.raw import CRM
from dealtrail.sources.scratch import materialize

# Maps each funnel rate to its (numerator, denominator) count columns.
FUNNEL_RATES = {
    "lead_to_mql_rate": ("mql_count", "new_leads_count"),
    "mql_to_sql_rate": ("sql_count", "mql_count"),
    "sql_to_opportunity_rate": ("opportunity_count", "sql_count"),
    "opportunity_to_closed_won_rate": ("closed_won_count", "opportunity_count"),
}


def campaign_roi(
    campaigns: DataFrame,
    ad_spend: DataFrame,
    touches: DataFrame,
    windows: DataFrame,
    channel_labels: DataFrame,
) -> DataFrame:
    """Compute spend, traffic, linearly attributed won revenue, open pipeline and ROI per campaign.

    Each fact table is pre-aggregated by campaign, so the joins are one-to-one.
    """
    spend = ad_spend.groupBy("campaign_key").agg(
        F.sum("spend_amount").alias("spend"),
        F.sum("impressions_count").alias("impressions"),
        F.sum("clicks_count").alias("clicks"),
    )
    traffic = (
        with_channel_labels(
            touches.groupBy("campaign_key", "channel_id").count(), channel_labels
        )
        .groupBy("campaign_key", "channel_name")
        .agg(F.sum("count").alias("count"))
        .groupBy("campaign_key")
        .agg(
            F.sum("count").alias("touches"),
            F.expr(
                "min_by(channel_name, struct(-count, channel_name)) AS channel_name"
            ),
        )
    )
    attribution = (
        compute_linear_shares(touches, windows, "campaign_key")
        .groupBy("campaign_key")
        .agg(
            sum_credit_where("is_won").alias("revenue"),
            F.expr("sum(deal_amount) FILTER (WHERE NOT is_closed) AS open_amount"),
        )
    )
    facts = campaigns
    for totals in (spend, traffic, attribution):
        facts = facts.join(totals, "campaign_key", "left")
    measures = ("spend", "impressions", "clicks", "touches", "revenue", "open_amount")
    return facts.withColumns({name: F.zeroifnull(name) for name in measures}).select(
        "campaign_key",
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "channel_name",
        "platform",
        "start_date",
        "end_date",
        "budget_amount",
        F.col("spend").alias("total_spend_amount"),
        F.col("impressions").alias("total_impressions_count"),
        F.col("clicks").alias("total_clicks_count"),
        safe_divide("clicks", "impressions").alias("click_through_rate"),
        safe_divide("spend", "clicks").alias("cost_per_click_amount"),
        F.col("touches").alias("total_touchpoint_count"),
        F.col("revenue").alias("total_attributed_revenue_amount"),
        F.col("open_amount").cast("double").alias("total_open_amount"),
        safe_divide(F.col("revenue") - F.col("spend"), "spend").alias("roi"),
        safe_divide("revenue", "spend").alias("roas"),
    )


def aggregate_roi_by_link_tag(roi_by_campaign: DataFrame) -> DataFrame:
    """Aggregate the ``campaign_roi`` output by link tag, across ad platforms.

    A touch carries only its tag, so attribution among campaigns that share a tag is arbitrary and
    only their combined ROI is meaningful. Each unnamed campaign gets its own row. CRM campaigns
    are excluded, since their emails and events are not funded by ad spend.
    """
    tag = campaign_slug(F.nullif("campaign_name", F.lit("")))
    spend = F.sum("total_spend_amount")
    revenue = F.sum("total_attributed_revenue_amount")
    group_key = F.coalesce(tag, "campaign_key")
    return (
        roi_by_campaign.filter(F.col("platform") != CRM)
        .groupBy(tag.alias("link_tag"), group_key.alias("unit"))
        .agg(
            F.min("campaign_key").alias("campaign_key"),
            F.array_join(F.sort_array(F.collect_set("platform")), ", ").alias(
                "platforms"
            ),
            F.count("*").alias("campaign_count"),
            spend.cast("decimal(28,2)").alias("spend_amount"),
            F.sum("total_clicks_count").alias("clicks_count"),
            F.sum("total_touchpoint_count").alias("touchpoint_count"),
            revenue.alias("attributed_revenue_amount"),
            safe_divide(revenue - spend, spend).alias("roi"),
        )
        .drop("unit")
    )


def deal_influence(
    touches: DataFrame,
    windows: DataFrame,
    deals: DataFrame,
    campaigns: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Compute each campaign's linear attribution share of each deal.

    The share of touches without a campaign is omitted, not redistributed.
    """
    deals_with_accounts = skew_join(
        deals, accounts.select("account_id", "account_name"), "account_id"
    )
    shares = compute_linear_shares(touches, windows, "campaign_key").filter(
        "campaign_key IS NOT NULL"
    )
    enriched_shares = shares.join(
        deals_with_accounts.select(
            "opportunity_id", "opportunity_name", "account_name"
        ),
        "opportunity_id",
    )
    campaign_names = campaigns.select("campaign_key", "campaign_name")
    return skew_join(enriched_shares, campaign_names, "campaign_key").selectExpr(
        "campaign_key",
        "campaign_name",
        "opportunity_id",
        "opportunity_name",
        "account_name",
        "opportunity_stage",
        "deal_amount",
        "is_closed",
        "is_won",
        "touch_count AS touchpoint_count",
        "first_touch.touchpoint_at AS first_touchpoint_at",
        "last_touch.touchpoint_at AS last_touchpoint_at",
        "attribution_weight",
        "attributed_revenue_amount",
        "if(NOT is_closed, deal_amount, 0) AS influenced_open_amount",
    )


def channel_conversion(
    touches: DataFrame,
    windows: DataFrame,
    persons: DataFrame,
    transitions: DataFrame,
    channel_labels: DataFrame,
) -> DataFrame:
    """Build the funnel from lead to won deal, with persons cohorted by first-touch channel and month.

    A deal counts toward every cohort that has a credited touch on it, so a rate can exceed 1.
    """
    first_touches = (
        touches.groupBy("person_id")
        .agg(F.min(F.struct(*TOUCH_ORDER, "channel_id")).alias("first"))
        .join(persons.select("person_id"), "person_id", "left_semi")
        .selectExpr(
            "person_id", "first.touchpoint_at AS arrived_at", "first.channel_id"
        )
    )
    month = F.trunc(to_calendar_date("arrived_at"), "month").alias("period_start_date")
    cohort = F.struct("channel_name", "channel_group", month).alias("cohort")
    labelled_touches = with_channel_labels(first_touches, channel_labels)
    cohort_members = materialize(
        labelled_touches.select("person_id", "arrived_at", cohort), "cohorts"
    )

    # A person's earliest credited deal is the one that follows their earliest credited touch.
    first_credited_touches = (
        filter_credited_touches(touches, windows)
        .groupBy("person_id", "account_id")
        .agg(F.min("touchpoint_at").alias("credited_at"))
    )
    deal_creations = windows.select("account_id", "created_at")
    first_deals = asof_join_forward(
        first_credited_touches,
        deal_creations,
        "account_id",
        "credited_at",
        "created_at",
        "first_deal",
    )
    lead_metrics = (
        cohort_members.join(
            get_first_stage_entries(transitions, MQL, "mql_at"), "person_id", "left"
        )
        .join(
            get_first_stage_entries(transitions, QUALIFIED, "qualified_at"),
            "person_id",
            "left",
        )
        .join(first_deals, "person_id", "left")
        .groupBy("cohort")
        .agg(
            F.count("*").alias("new_leads_count"),
            F.count("mql_at").alias("mql_count"),
            F.count("qualified_at").alias("sql_count"),
            F.avg(days_between("arrived_at", "mql_at")).alias("to_mql"),
            F.avg(days_between("arrived_at", "first_deal.created_at")).alias("to_deal"),
        )
    )

    cohort_touches = skew_join(
        touches, cohort_members.select("person_id", "cohort"), "person_id", "inner"
    )
    deal_metrics = (
        roll_up_touches(cohort_touches, windows, ["cohort"])
        .groupBy("cohort")
        .agg(
            F.count("*").alias("opportunity_count"),
            F.count_if("is_won").alias("closed_won_count"),
        )
    )
    funnel = lead_metrics.join(deal_metrics, "cohort", "left")
    return funnel.fillna(0, ["opportunity_count", "closed_won_count"]).select(
        "cohort.*",
        F.last_day("cohort.period_start_date").alias("period_end_date"),
        "new_leads_count",
        *(numerator for numerator, _ in FUNNEL_RATES.values()),
        *(
            safe_divide(*count_cols).alias(rate)
            for rate, count_cols in FUNNEL_RATES.items()
        ),
        F.col("to_mql").alias("avg_days_to_mql"),
        F.col("to_deal").alias("avg_days_to_opportunity"),
    )


def person_journey(
    timeline: DataFrame,
    persons: DataFrame,
    transitions: DataFrame,
    deals: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
    channel_labels: DataFrame,
) -> DataFrame:
    """Enrich each touch with its person, account, campaign, channel and the account's next deal."""
    has_name = F.coalesce("first_name", "last_name").isNotNull()
    person_details = (
        persons.filter("is_current")
        .join(get_first_stage_entries(transitions, MQL, "mql_at"), "person_id", "left")
        .withColumn(
            "person_name", F.when(has_name, F.concat_ws(" ", "first_name", "last_name"))
        )
        .select("person_id", "person_name", "email", "person_status", "mql_at")
    )
    deal_creations = deals.select(
        "account_id", "created_at", "opportunity_id", "deal_amount"
    )
    journey = asof_join_forward(
        timeline, deal_creations, "account_id", "touchpoint_at", "created_at", "deal"
    )
    journey = skew_join(
        journey, accounts.select("account_id", "account_name"), "account_id"
    )
    journey = skew_join(
        journey, campaigns.select("campaign_key", "campaign_name"), "campaign_key"
    )
    journey = skew_join(journey, person_details, "person_id")
    return with_channel_labels(journey, channel_labels).selectExpr(
        "person_id",
        "person_name",
        "email",
        "account_name",
        "person_status",
        "touchpoint_sequence",
        "touchpoint_at",
        "touchpoint_type",
        "campaign_name",
        "channel_name",
        "page_url",
        "days_since_previous_touchpoint",
        "(mql_at > touchpoint_at) IS TRUE AS is_pre_mql",
        "deal IS NOT NULL AS is_pre_opportunity",
        "deal.opportunity_id",
        "deal.deal_amount",
    )
