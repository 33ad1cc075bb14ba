"""Tests for sessions, persons and touchpoints built from web and CRM data. Emails are synthetic."""

from datetime import date

from dealtrail.operators.identity import find_identity_conflicts
from dealtrail.operators.sessions import gap_sessions
from dealtrail.plans.models import Models
from tests.rows import at, make_contact, make_event, source, values, visit


def make_converted_lead(lead_id, contact_id, day=None):
    conversion = {
        "is_converted": True,
        "converted_contact_id": contact_id,
        "converted_date": day,
    }
    return {"id": lead_id, "status": lead_id, **conversion}


def test_drops_records_where_is_deleted_is_true_or_null(spark):
    contacts = [
        make_contact("live"),
        make_contact("gone", is_deleted=True),
        make_contact("odd", is_deleted=None),
    ]
    assert values(Models(source(spark, crm_contact=contacts)).persons, "person_id") == [
        "live"
    ]


def test_session_uses_first_event_utm_tags_even_if_null(spark):
    events = [
        make_event(
            "2024-01-01 10:00:00.9", page_location="/in", event_name="form_submit"
        ),
        make_event("2024-01-01 12:00:00.1", page_location="/out", utm_source="ad"),
    ]
    sessions = Models(source(spark, web_event=events)).sessions
    columns = (
        "landing_page",
        "exit_page",
        "utm_source",
        "session_duration_sec",
        "has_conversion",
    )
    assert values(sessions, *columns) == [("/in", "/out", None, 7200, True)]


def test_gap_session_ends_only_when_inactivity_exceeds_30_minutes(spark):
    times = ["10:00:00", "10:30:00", "11:00:00.000001", "11:29:00"]
    events = Models(
        source(spark, web_event=[make_event(f"2024-01-01 {time}") for time in times])
    ).events
    assert values(gap_sessions(events), "session_end_at", "event_count") == [
        (at("2024-01-01 10:30"), 2),
        (at("2024-01-01 11:29"), 2),
    ]


def test_contact_inherits_status_from_latest_converted_lead(spark):
    leads = [
        make_converted_lead("early", "ann", date(2024, 1, 1)),
        make_converted_lead("late", "ann", date(2024, 2, 1)),
        make_converted_lead("dated", "bo", date(2024, 2, 1)),
        make_converted_lead("undated", "bo"),
        {"id": "open", "status": "New"},
        {"id": "unflagged", "is_converted": None},
    ]
    raw = source(
        spark,
        crm_contact=[make_contact("ann"), make_contact("bo"), make_contact("cy")],
        crm_lead=leads,
    )
    assert values(
        Models(raw).merged_persons, "person_id", "person_status", "is_converted"
    ) == [
        ("ann", "late", True),
        ("bo", "undated", True),
        ("cy", None, False),
        ("open", "New", False),
    ]


def test_estimated_mql_transition_rounds_half_day_away_from_zero(spark):
    leads = [
        make_converted_lead("after", "ann", date(2024, 1, 15)),
        make_converted_lead("before", "bo", date(2024, 1, 5)),
        make_converted_lead("undated", "cy"),
    ]
    contacts = [
        make_contact(name, created_date=at("2024-01-10 09:00"))
        for name in ("ann", "bo", "cy")
    ]
    transitions = Models(
        source(spark, crm_contact=contacts, crm_lead=leads)
    ).transitions
    assert values(
        transitions.filter("to_stage = 'MQL'"), "person_id", "transitioned_at"
    ) == [
        ("ann", at("2024-01-13 09:00")),
        ("bo", at("2024-01-07 09:00")),
    ]


def test_identity_resolution_uses_only_first_email_per_cookie(spark):
    events = [
        make_event("2024-01-01", "padded", user_id="  "),
        make_event("2024-01-02", "padded", user_id=" ANN@firm.example"),
        make_event("2024-01-03", "padded", user_id="ann@firm.example"),
        make_event("2024-01-01", "stranger", user_id="nobody@else.example"),
        make_event("2024-01-02", "stranger", user_id="ann@firm.example"),
    ]
    same_email_contacts = [
        make_contact("ann"),
        make_contact("twin", email="Ann@firm.example"),
    ]
    models = Models(source(spark, web_event=events, crm_contact=same_email_contacts))
    assert values(models.identity, "user_pseudo_id", "person_id") == [
        ("padded", "ann"),
        ("padded", "twin"),
        ("stranger", None),
    ]
    conflicts = find_identity_conflicts(models.events)
    assert values(conflicts, "user_pseudo_id", "losing_email") == [
        ("stranger", "ann@firm.example")
    ]


def test_utm_medium_requires_exact_match_unless_tags_are_normalized(spark):
    events = [
        make_event("2024-01-01", utm_source=tag, utm_medium=tag)
        for tag in ("CPC", "none")
    ]
    raw = source(spark, web_event=events)
    assert values(Models(raw).channel_labels, "channel_id", "channel_name") == [
        ("cpc__cpc", "Other"),
        ("none__none", "Direct"),
    ]
    normalized_models = Models(raw, clean_tags=True)
    assert values(normalized_models.channels, "channel_name") == [
        "Direct",
        "Paid Search",
    ]


def test_timeline_includes_pre_identification_events_and_drops_duplicates(spark):
    events = [
        make_event("2024-01-01 23:59", "cookie-ann", page_location=""),
        make_event("2024-01-01 23:59", "cookie-ann", page_location=None),
        visit("2024-01-02 00:01", event_name="form_submit", utm_campaign="SPRING-sale"),
        visit("2024-01-02 00:02", event_name="scroll"),
        make_event("2024-01-03", "anonymous"),
    ]
    member = {"campaign_id": "talk", "lead_id": "lead", "contact_id": ""}
    raw = source(
        spark,
        web_event=events * 2,
        crm_contact=[make_contact()],
        crm_lead=[make_converted_lead("lead", "ann")],
        crm_campaign=[{"id": "talk", "campaign_type": "WEBINAR"}],
        crm_campaign_member=[member | {"created_date": at("2024-01-09")}],
        search_campaign_history=[{"id": 1, "campaign_name": "Spring Sale"}],
    )
    timeline = Models(raw).timeline.selectExpr(
        "*", "campaign_key IS NOT NULL AS tagged"
    )
    columns = (
        "touchpoint_sequence",
        "touchpoint_type",
        "days_since_previous_touchpoint",
        "tagged",
    )
    assert values(timeline, *columns) == [
        (1, "page_view", None, False),
        (2, "form_submit", 1, True),
        (3, "event_attended", 7, True),
    ]


def test_views_can_be_queried_and_previewed(spark, small_tables):
    models = Models.from_parquet(spark, small_tables)
    models.publish_views()
    assert (
        spark.sql("SELECT count(*) FROM stg_crm_lead").first()[0]
        == models.leads.count()
    )
    assert models.preview("stg_web_event").count() == 10
    assert models.preview("int_session_stitched", 3).count() == 3
