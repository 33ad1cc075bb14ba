"""Ad metrics for all platforms at a common grain (platform, campaign and day), in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import keep_last
from dealtrail.functions.frames import union_by_name
from dealtrail.operators.campaigns import campaign_key
from dealtrail.sources.raw import LINKEDIN_ADS, META_ADS, SEARCH_ADS
from dealtrail.sources.social_feeds import DELIVERY_ORDER

AD_GRAIN = ("platform", "campaign_id", "report_date")
AD_METRICS = {
    "clicks": "bigint",
    "impressions": "bigint",
    "spend_amount": "decimal(28,6)",
    "conversions_count": "decimal(28,6)",
    "conversions_value_amount": "decimal(28,6)",
}


def total_ad_metrics(slices: DataFrame) -> DataFrame:
    """Sum metrics by platform, campaign and day, unrounded so they can be re-aggregated."""
    sums = (F.sum(name).cast(dtype).alias(name) for name, dtype in AD_METRICS.items())
    return slices.groupBy(*AD_GRAIN).agg(*sums)


def aggregate_search_ad_metrics(stats: DataFrame) -> DataFrame:
    """Sum staged search-ad stats across ad accounts. Identical rows are not deduplicated."""
    return total_ad_metrics(stats.withColumn("platform", F.lit(SEARCH_ADS)))


def build_daily_ad_spend(metrics: DataFrame) -> DataFrame:
    """Build the unified spend table. Spend is rounded to cents only here, after aggregation.

    A conversion count that overflows its type becomes null, so one bad record can't fail the build.
    """
    return metrics.select(campaign_key(), "*").selectExpr(
        "campaign_key",
        "platform",
        "report_date AS spend_date",
        "impressions AS impressions_count",
        "clicks AS clicks_count",
        "CAST(spend_amount AS decimal(18,2)) AS spend_amount",
        "try_cast(conversions_count AS decimal(18,6)) AS conversions_count",
        "CAST(conversions_value_amount AS decimal(18,6)) AS conversions_value_amount",
    )


def linkedin_campaign_days(lines: DataFrame) -> DataFrame:
    """Return the last delivered record per LinkedIn campaign and day, with spend in dollars."""
    daily_metrics = lines.selectExpr(
        "CAST(campaign_id AS string) AS campaign_id",
        "day AS report_date",
        "clicks",
        "impressions",
        "cost_in_local_currency",
        "cost_in_usd AS spend_amount",
        "external_website_conversions",
        "one_click_leads",
        *DELIVERY_ORDER,
    )
    return keep_last(daily_metrics, ["campaign_id", "report_date"], DELIVERY_ORDER)


def meta_ad_days(lines: DataFrame) -> DataFrame:
    """Return the last delivered record per Meta ad and day, using link clicks as ``clicks``."""
    daily_metrics = lines.selectExpr(
        "CAST(ad_id AS string) AS ad_id",
        "date AS report_date",
        "CAST(account_id AS string) AS account_id",
        "ad_name",
        "CAST(adset_id AS string) AS adset_id",
        "adset_name",
        "CAST(campaign_id AS string) AS campaign_id",
        "impressions",
        "inline_link_clicks AS clicks",
        "spend AS spend_amount",
        "reach",
        "frequency",
        *DELIVERY_ORDER,
    )
    return keep_last(daily_metrics, ["ad_id", "report_date"], DELIVERY_ORDER)


def union_ad_platforms(
    search: DataFrame, linkedin: DataFrame, meta: DataFrame
) -> DataFrame:
    """Combine all platforms' metrics by campaign and day. Unreported metrics stay null."""
    platforms = {
        SEARCH_ADS: search,
        LINKEDIN_ADS: linkedin.withColumnRenamed(
            "external_website_conversions", "conversions_count"
        ),
        META_ADS: meta,
    }
    return total_ad_metrics(
        union_by_name(
            df.withColumn("platform", F.lit(name)) for name, df in platforms.items()
        )
    )
