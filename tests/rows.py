"""Helpers for building raw test data. All persons, companies and emails are synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealtrail.functions.frames import create_literal_df
from dealtrail.sources.raw import RAW_SCHEMAS, RawSource

at = datetime.fromisoformat

DEFAULTS = {
    "is_deleted": False,
    "is_converted": False,
    "event_date": "",
    "event_name": "page_view",
    **dict.fromkeys(
        [
            "created_date",
            "last_modified_date",
            "system_modstamp",
            "updated_at",
            "synced_at",
        ],
        at("2023-01-01"),
    ),
}


def raw_rows(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a raw DataFrame from partial rows, filling omitted columns with defaults or nulls."""
    column_names = StructType.fromDDL(RAW_SCHEMAS[table]).names
    assert all(name in column_names for row in rows for name in row)
    filled_rows = (
        [(DEFAULTS | row).get(name) for name in column_names] for row in rows
    )
    return create_literal_df(spark, filled_rows, RAW_SCHEMAS[table])


def source(spark: SparkSession, **tables: list[dict]) -> RawSource:
    """Return a raw source backed by the given rows. Unspecified tables are empty."""
    return lambda name: raw_rows(spark, name, tables.get(name, []))


def make_event(timestamp: str, cookie_id: str | None = "cookie", **columns) -> dict:
    return {"event_timestamp": at(timestamp), "user_pseudo_id": cookie_id, **columns}


def visit(timestamp: str, person: str = "ann", **columns) -> dict:
    """Build a signed-in web event with the person's cookie ID."""
    return make_event(
        timestamp, f"cookie-{person}", user_id=f"{person}@firm.example", **columns
    )


def make_contact(name: str = "ann", account: str | None = "firm", **columns) -> dict:
    return {
        "id": name,
        "account_id": account,
        "email": f"{name}@firm.example",
        **columns,
    }


def deal(
    deal_id: str,
    created_at: str,
    amount: int | None = 100,
    account: str = "firm",
    **columns,
) -> dict:
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "id": deal_id,
        "account_id": account,
        "created_date": at(created_at),
        "amount": decimal_amount,
        **columns,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in sorted order as tuples, or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
