"""Test ingestion of CSV extracts, JSON exports and social ad feeds. Malformed files are synthetic."""

import csv
import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.types import StructType

from dealtrail.sources import social_feeds
from dealtrail.sources.extracts import load_extracts, warehouse_source
from dealtrail.sources.raw import RAW_SCHEMAS
from dealtrail.streaming.web_events import EXPORTED_EVENTS, load_web_exports
from tests.rows import at, raw_rows, values

EDGE_CASE_NAMES = [
    " padded ",
    "\ttabs\t",
    'Comma, "Quote" & Sons',
    '"',
    '""',
    "back\\slash\\",
    "line\nbreak",
    "windows\r\nbreak",
    "return\r",
    "\n\n",
    "#hash",
    "NA",
    "null",
    " ",
    "Øresund ✨",
    "x" * 100_000,
]


def write_extract(extract_dir, rows, table="crm_account", header=None, line_end="\n"):
    columns = StructType.fromDDL(RAW_SCHEMAS[table]).names
    (extract_dir / table).mkdir(parents=True)
    with open(
        extract_dir / table / "part.csv", "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [header or columns, *([row.get(col) for col in columns] for row in rows)]
        )
    return str(extract_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_extracts_preserves_strings_exactly(warehouse, tmp_path, line_end):
    rows = [{"id": name, "account_name": name} for name in EDGE_CASE_NAMES * 2]
    extract_dir = write_extract(tmp_path / "in", rows, line_end=line_end)
    for _ in range(2):
        loaded_df = load_extracts(extract_dir, warehouse, ["crm_account"])(
            "crm_account"
        )
        assert values(loaded_df, "id", "account_name") == sorted(
            (n, n) for n in EDGE_CASE_NAMES * 2
        )


def test_load_extracts_parses_values_as_schema_types(warehouse, tmp_path):
    row = {
        "id": "007",
        "account_name": "",
        "annual_revenue": "-12.50",
        "created_date": "2024-03-10T02:30:00.000001",
        "system_modstamp": "2024-03-10T02:30:00",
        "is_deleted": "false",
    }
    extract_dir = write_extract(tmp_path / "in", [row], line_end="\r\n")
    loaded_df = load_extracts(extract_dir, warehouse, ["crm_account"])("crm_account")
    assert values(loaded_df, *row) == [
        (
            "007",
            None,
            Decimal("-12.50"),
            at(row["created_date"]),
            at(row["system_modstamp"]),
            False,
        )
    ]


@pytest.mark.parametrize(
    "fault", ["swapped header", "short header", "bad number", "bad time"]
)
def test_malformed_extract_leaves_table_unchanged_while_others_load(
    warehouse, tmp_path, fault
):
    load_extracts(
        write_extract(tmp_path / "good", [{"id": "old"}]), warehouse, ["crm_account"]
    )
    first, second, *rest = StructType.fromDDL(RAW_SCHEMAS["crm_account"]).names
    header = {
        "swapped header": [second, first, *rest],
        "short header": [first, second],
    }.get(fault)
    invalid_values = {
        "bad number": {"number_of_employees": "many"},
        "bad time": {"created_date": "2024-02-30T00:00:00"},
    }.get(fault, {})
    write_extract(tmp_path / "bad", [{"id": "new", **invalid_values}], header=header)
    extract_dir = write_extract(tmp_path / "bad", [{"id": "sound"}], "crm_contact")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_extracts(extract_dir, warehouse, ["crm_account", "crm_contact"])
    assert values(warehouse_source(warehouse)("crm_account"), "id") == ["old"]
    assert values(warehouse_source(warehouse)("crm_contact"), "id") == ["sound"]


def test_warehouse_source_raises_for_missing_table(warehouse):
    with pytest.raises(LookupError):
        warehouse_source(warehouse)("crm_lead")


def write_export(export_dir, file_name, *epoch_micros):
    export_dir.mkdir(exist_ok=True)
    lines = (
        json.dumps({"event_timestamp": ts, "event_name": "page_view"})
        for ts in epoch_micros
    )
    (export_dir / file_name).write_text("\n".join(lines))


def test_web_exports_load_exactly_once_and_late_events_are_appended(
    warehouse, tmp_path
):
    export_dir = tmp_path / "exports"
    new_year_micros = 1_704_067_200_000_000
    write_export(export_dir, "first.json", new_year_micros + 1, new_year_micros + 1)
    load_web_exports(str(export_dir), warehouse)
    write_export(export_dir, "late.json", new_year_micros - 1, new_year_micros)
    for _ in range(2):
        assert values(
            load_web_exports(str(export_dir), warehouse).read(), "event_at"
        ) == [
            at("2023-12-31 23:59:59.999999"),
            at("2024-01-01"),
            *[at("2024-01-01 00:00:00.000001")] * 2,
        ]


def test_malformed_web_export_fails_batch_until_fixed(warehouse, tmp_path):
    export_dir = tmp_path / "exports"
    write_export(export_dir, "sound.json", 1)
    write_export(export_dir, "broken.json", "x")
    with pytest.raises(StreamingQueryException):
        load_web_exports(str(export_dir), warehouse)
    assert not warehouse.table(EXPORTED_EVENTS).exists()
    write_export(export_dir, "broken.json", 222)
    assert load_web_exports(str(export_dir), warehouse).read().count() == 2


def test_feed_lines_are_staged_or_quarantined_with_first_validation_error(
    spark, warehouse
):
    verdicts_by_line = {
        "007,2024-02-29,,1,0.5,-2,,": ("ok", None),
        "": ("empty", None),
        "7,2024-02-29,1": ("field_count", None),
        ",2023-02-29,n/a,,,,,": ("bad_value", "day"),
        "7,2024-02-29, 1,,,,,": ("bad_value", "clicks"),
        ",,1,,,,,": ("missing_key", "campaign_id"),
    }
    lines = [
        {
            "file_name": "f",
            "line_number": line_number,
            "feed": "linkedin_daily",
            "line_text": text,
        }
        for line_number, text in enumerate(verdicts_by_line)
    ]
    result_df = social_feeds.stage_feeds(
        raw_rows(spark, "social_ad_feed", lines * 2), warehouse
    )
    expected = sorted((text, *verdict) for text, verdict in verdicts_by_line.items())
    assert values(result_df, "line_text", "verdict", "bad_field") == expected
    staged_df = warehouse.table(
        social_feeds.get_staged_table_spec("linkedin_daily")
    ).read()
    assert values(staged_df, "campaign_id", "clicks", "cost_in_usd") == [
        (7, None, Decimal(-2))
    ]
    assert warehouse.table(social_feeds.QUARANTINE).read().count() == 5
    assert all(
        warehouse.table(social_feeds.get_staged_table_spec(feed)).exists()
        for feed in social_feeds.FIELDS_BY_FEED
    )
