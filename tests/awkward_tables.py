"""Generate small raw tables full of edge cases: ties, boundary values, nulls and unusual strings.

All names, emails and feed lines are synthetic test data; the malformed ones are intentional.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealtrail.sources.raw import RAW_SCHEMAS
from dealtrail.sources.social_feeds import (
    DATE,
    DECIMAL,
    FIELDS_BY_FEED,
    INTEGER,
    TEXT,
    TIME,
)

ROW_COUNTS = {
    "crm_account": 8,
    "crm_contact": 40,
    "crm_lead": 50,
    "crm_opportunity": 60,
    "crm_campaign": 12,
    "crm_campaign_member": 300,
    "crm_person_change": 500,
    "search_campaign_history": 30,
    "search_campaign_stats": 300,
    "social_ad_feed": 800,
    "web_event": 3000,
    "compute_usage": 300,
}

# A small set of timestamps, spaced to hit the boundaries of 7-, 30-, 60- and 180-day windows,
# days and hours, the session gap and the quarterly runs.
_DAYS_BEFORE = (270, 181, 180, 179, 90, 61, 60, 31, 30, 29, 8, 7, 4, 1)
_DAYS_AFTER = (0, 1, 3, 29, 30, 31, 33, 62, 63, 85, 90, 91, 92)
DAYS = [
    date(2024, 10, 1) + timedelta(n)
    for n in (*(-n for n in _DAYS_BEFORE), *_DAYS_AFTER)
]
TIMES_OF_DAY = [
    timedelta(seconds=s) for s in (0, 0, 1e-6, 1800, 3600.000002, 21600, 86399.999999)
]

EMAILS = [
    *(f"user{n}@firm.example" for n in range(30)),
    " USER1@firm.example ",
    "user2@firm.example\t",
    "ÉLO@firm.example",
    "élo@firm.example",
    "",
    "  ",
]
EDGE_CASE_TAGS = ["social", "none", "(not set)", "", "Émis"]
CAMPAIGN_NAMES = [
    "Spring Sale",
    "spring sale",
    "Spring  Sale",
    "Été Promo",
    "",
    " Launch",
]
STATUSES = ["New", "MQL", "mql", "Qualified", " MQL", "Converted", ""]
EDGE_CASE_STRINGS = [
    "a",
    "A",
    "",
    " b ",
    'say "hi", \\ ok',
    "two\nlines",
    "tab\t",
    "NA",
    "#1",
    "😀",
    "ｚ",
]

COLUMNS_CHANGED_ON_RESEND = [
    "utm_campaign",
    "page_location",
    "user_pseudo_id",
    "utm_medium",
]

# Maps each field type to (valid values, plausible but invalid values).
FEED_VALUES = {
    INTEGER: (
        ["1", "2", "002", "-0", "123456789012345678"],
        ["+1", " 1", "1.0", "١", "1\n", "9" * 19],
    ),
    DECIMAL: (
        ["1", "-2.005", "0.000001", "999999999999.994999"],
        [".5", "5.", "1e3", "0.1234567"],
    ),
    DATE: (
        ["2024-02-29", "2024-09-30"],
        ["2023-02-29", "2024-9-30", "0000-01-01", "2024-09-30 "],
    ),
    TIME: (
        ["2024-02-29T23:59:59", "2024-09-30T00:00:00"],
        [
            f"2024-02-{suffix}"
            for suffix in ("29T24:00:00", "29 10:00:00", "30T10:00:00", "29T10:00:60")
        ],
    ),
    TEXT: ([*CAMPAIGN_NAMES, '15" wide'], ["one,too many"]),
}


def _foreign_key_values(table_name: str) -> list[str]:
    """Return a CRM table's row IDs, followed by one dangling foreign key."""
    return [
        f"{table_name[4:]}-{index:03d}" for index in range(ROW_COUNTS[table_name] + 1)
    ]


VALUES_BY_COLUMN = {
    "account_id": _foreign_key_values("crm_account"),
    "lead_id": _foreign_key_values("crm_lead"),
    "contact_id": [*_foreign_key_values("crm_contact"), *[""] * 5, *[None] * 30],
    "converted_contact_id": _foreign_key_values("crm_contact")[-15:],
    "person_id": _foreign_key_values("crm_contact")[5:]
    + _foreign_key_values("crm_lead")[5:],
    "is_deleted": [False] * 12 + [True],
    "email": EMAILS,
    "user_id": EMAILS + ["stranger@else.example"] + [None] * 600,
    "user_pseudo_id": [f"cookie{n}" for n in range(40)]
    + ["busy"] * 20
    + ["", EMAILS[0]],
    "status": STATUSES,
    "person_status": STATUSES,
    "title": ["CEO", "ceo"],
    "campaign_name": CAMPAIGN_NAMES,
    "campaign_type": ["Webinar", "EMAIL", "email ", "Content"],
    "utm_source": [*EDGE_CASE_TAGS, "Search", "search"] + [None] * 4,
    "utm_medium": ["cpc", "CPC", "cpc ", "email", "Email", "organic", *EDGE_CASE_TAGS]
    + [None] * 4,
    "utm_campaign": [
        "spring-sale",
        "SPRING-SALE",
        "ÉTÉ-promo",
        "-launch",
        "",
        "",
        None,
        None,
    ],
    "page_location": ["/", "", "😀", "ｚ", None],
    "event_name": ["page_view"] * 5
    + ["Page_View", "scroll", "form_submit", "demo_request", "content_download"],
    "event_date": [
        "20240229",
        "20230229",
        "2024-02-29",
        "2024022",
        "20240229\n",
        "00000101",
        "",
    ],
    "cost_micros": [0, 4_999, 5_000, -5_000, 1_234_567],
    "warehouse_name": ["etl", "ETL", "bi"],
}


def _random_value(rng: Random, column: str, dtype: str):
    if column in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[column])
    if dtype == "timestamp_ntz":
        return datetime.combine(rng.choice(DAYS), time()) + rng.choice(TIMES_OF_DAY)
    if dtype.startswith("decimal"):
        return Decimal(rng.choice(["0", "-7.50", "0.01", "1", "2", "100", "999.99"]))
    strings = (
        _foreign_key_values("crm_campaign")
        if column == "campaign_id"
        else EDGE_CASE_STRINGS
    )
    values_by_type = {
        "date": DAYS,
        "bigint": range(4),
        "boolean": [True, False],
        "string": strings,
    }
    return rng.choice(values_by_type[dtype])


def _random_feed_line(rng: Random, line_number: int) -> dict:
    feed = rng.choice(list(FIELDS_BY_FEED))
    fields = [
        rng.choice(rng.choices([*FEED_VALUES[field.type], [""]], [40, 1, 4])[0])
        for field in FIELDS_BY_FEED[feed]
    ]
    line_text = rng.choices(
        [",".join(fields), ",".join(fields[:-1]), "", None], [40, 1, 1, 1]
    )[0]
    return {
        "file_name": rng.choice(["a.csv", "B.csv", "é.csv"]),
        "line_number": line_number,
        "feed": feed.upper() if line_number % 50 == 0 else feed,
        "line_text": line_text,
        "synced_at": datetime(2024, 10, 1) + timedelta(days=rng.choice([-1, 0, 1])),
    }


def _rows(rng: Random, table_name: str, schema: StructType) -> list[dict]:
    non_null_cols = {
        "event_date",
        "event_name",
        "person_id",
        "warehouse_name",
        "report_date",
    }
    if table_name == "search_campaign_stats":
        non_null_cols |= {"campaign_id", "customer_id"}
    rows = []
    for index in range(ROW_COUNTS[table_name]):
        row = {}
        for column in schema:
            dtype = column.dataType.simpleString()
            is_required_ts = (
                dtype == "timestamp_ntz" and column.name != "first_responded_date"
            )
            is_populated = (
                is_required_ts or column.name in non_null_cols or rng.random() > 0.08
            )
            row[column.name] = (
                _random_value(rng, column.name, dtype) if is_populated else None
            )
        if table_name == "social_ad_feed":
            row = _random_feed_line(rng, index)
        elif table_name == "crm_person_change":
            row["change_id"] = index
        elif table_name == "search_campaign_history":
            row |= {"id": index % 9 + 1, "updated_at": datetime(2024, 12, 1 + index, 6)}
        elif table_name == "web_event" and rows and index % 3 == 0:
            changed_cols = rng.sample(COLUMNS_CHANGED_ON_RESEND, 1)
            row = rng.choice(rows) | {
                name: row[name] for name in [*changed_cols, "synced_at"]
            }
        if "is_deleted" in row:
            rows.append(row | {"id": _foreign_key_values(table_name)[index]})
        else:
            rows += [row] * (2 if index % 10 == 0 else 1)
    return rows


def write_tables(output_dir: Path, seed: int | None) -> str:
    """Write all raw tables to ``output_dir``, empty if ``seed`` is None. Needs a Spark session."""
    rng = Random(seed)
    for table_name, ddl in RAW_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [] if seed is None else _rows(rng, table_name, schema)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)
