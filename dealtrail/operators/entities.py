"""The unified account and deal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealtrail.functions.text import surrogate_key


def build_accounts(accounts: DataFrame) -> DataFrame:
    """Return one row per staged account, with a surrogate key."""
    return accounts.select(
        surrogate_key("account_id").alias("account_key"),
        "account_id",
        "account_name",
        "industry",
        "employee_count",
        "annual_revenue_amount",
        "account_type",
        "source_system",
    )


def build_opportunities(deals: DataFrame) -> DataFrame:
    """Return one row per staged deal, with a surrogate key, regardless of amount or account."""
    return deals.select(
        surrogate_key("opportunity_id").alias("opportunity_key"),
        "opportunity_id",
        "account_id",
        "opportunity_name",
        "opportunity_stage",
        "deal_amount",
        "close_date",
        "probability",
        "is_closed",
        "is_won",
        "lead_source",
        "created_at",
        "source_system",
    )
