"""The declared schema and layout of every table that the batch jobs store.

Schemas are enforced on write: mismatched columns or types are rejected, so readers can rely on them.
"""

from __future__ import annotations

from dealtrail.quality.checks import REPORT_SCHEMA
from dealtrail.sources.social_feeds import DELIVERY_COLUMNS, get_staged_table_spec
from dealtrail.sources.specs import TableSpec, partition_by_month, partition_by_value

_LOADED_AT_DDL = "loaded_at timestamp_ntz"
_AUDIT_COLUMNS_DDL = "inserted_at timestamp_ntz, updated_at timestamp_ntz"

ACCOUNTS = TableSpec(
    "unf_account",
    f"""account_key string, account_id string, account_name string, industry string,
    employee_count bigint, annual_revenue_amount decimal(18,2), account_type string,
    source_system string, {_LOADED_AT_DDL}""",
    key=("account_id",),
)

PERSONS = TableSpec(
    "unf_person",
    f"""person_key string, person_id string, account_id string, email string, first_name string,
    last_name string, title string, person_status string, lead_source string,
    is_converted boolean, converted_at date, source_system string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean, {_LOADED_AT_DDL}""",
    key=("person_id",),
    cluster_by=("account_id", "person_id"),
)

PERSONS_V2 = TableSpec(
    "unf_person_v2",
    f"{PERSONS.columns}, job_title string, engagement_score bigint",
    key=PERSONS.key,
    cluster_by=PERSONS.cluster_by,
)

OPPORTUNITIES = TableSpec(
    "unf_opportunity",
    f"""opportunity_key string, opportunity_id string, account_id string,
    opportunity_name string, opportunity_stage string, deal_amount decimal(18,2),
    close_date date, probability decimal(5,2), is_closed boolean, is_won boolean,
    lead_source string, created_at timestamp_ntz, source_system string, {_LOADED_AT_DDL}""",
    key=("opportunity_id",),
)

CAMPAIGNS = TableSpec(
    "unf_campaign",
    f"""campaign_key string, campaign_id string, campaign_name string, campaign_type string,
    platform string, objective string, campaign_status string, start_date date, end_date date,
    budget_amount decimal(18,2), {_LOADED_AT_DDL}""",
    key=("campaign_id", "platform"),
)

CHANNELS = TableSpec(
    "unf_channel",
    f"""channel_key string, channel_id string, channel_name string, utm_source string,
    utm_medium string, channel_group string, {_LOADED_AT_DDL}""",
    key=("utm_source", "utm_medium"),
)

TOUCHPOINTS = TableSpec(
    "unf_touchpoint",
    f"""touchpoint_key string, person_id string, campaign_key string, channel_id string,
    account_id string, touchpoint_at timestamp_ntz, touchpoint_type string,
    touchpoint_source string, is_conversion boolean, session_id string, page_url string,
    touchpoint_sequence bigint, days_since_previous_touchpoint bigint, {_LOADED_AT_DDL}""",
    key=("touchpoint_key",),
    cluster_by=("person_id", "touchpoint_at"),
    arrives_dealt=True,
)

STAGE_TRANSITIONS = TableSpec(
    "unf_stage_transition",
    f"""transition_key string, person_id string, from_stage string, to_stage string,
    transitioned_at timestamp_ntz, {_LOADED_AT_DDL}""",
    key=("person_id", "to_stage"),
)

DAILY_AD_SPEND = TableSpec(
    "unf_daily_ad_spend",
    f"""campaign_key string, platform string, spend_date date, impressions_count bigint,
    clicks_count bigint, spend_amount decimal(18,2), conversions_count decimal(18,6),
    conversions_value_amount decimal(18,6), {_LOADED_AT_DDL}""",
    key=("campaign_key", "spend_date"),
)

ATTRIBUTION = TableSpec(
    "mrt_attribution",
    f"""touchpoint_key string, opportunity_id string, person_id string, campaign_key string,
    channel_id string, channel_name string, touchpoint_at timestamp_ntz, touchpoint_type string,
    attribution_model string, attribution_weight double, attributed_revenue_amount double,
    deal_amount decimal(18,2), opportunity_stage string, is_won boolean, is_closed boolean,
    days_to_opportunity bigint, {_LOADED_AT_DDL}""",
    key=("touchpoint_key", "opportunity_id"),
    cluster_by=("opportunity_id", "campaign_key"),
    arrives_dealt=True,
)

ATTRIBUTION_BY_MODEL = TableSpec(
    "mrt_attribution_by_model",
    f"""touchpoint_key string, opportunity_id string, person_id string, campaign_key string,
    channel_id string, touchpoint_at timestamp_ntz, attribution_model string,
    attribution_weight double, attributed_revenue_amount double, {_LOADED_AT_DDL}""",
    key=("attribution_model", "touchpoint_key", "opportunity_id"),
)

CAMPAIGN_ROI = TableSpec(
    "mrt_campaign_roi",
    f"""campaign_key string, campaign_id string, campaign_name string, campaign_type string,
    channel_name string, platform string, start_date date, end_date date,
    budget_amount decimal(18,2), total_spend_amount decimal(28,2),
    total_impressions_count bigint, total_clicks_count bigint, click_through_rate double,
    cost_per_click_amount double, total_touchpoint_count bigint,
    total_attributed_revenue_amount double, total_open_amount double, roi double, roas double,
    {_LOADED_AT_DDL}""",
    key=("campaign_key",),
)

CHANNEL_CONVERSION = TableSpec(
    "mrt_channel_conversion",
    f"""channel_name string, channel_group string, period_start_date date, period_end_date date,
    new_leads_count bigint, mql_count bigint, sql_count bigint, opportunity_count bigint,
    closed_won_count bigint, lead_to_mql_rate double, mql_to_sql_rate double,
    sql_to_opportunity_rate double, opportunity_to_closed_won_rate double,
    avg_days_to_mql double, avg_days_to_opportunity double, {_LOADED_AT_DDL}""",
    key=("channel_name", "period_start_date"),
)

DEAL_INFLUENCE = TableSpec(
    "mrt_deal_influence",
    f"""campaign_key string, campaign_name string, opportunity_id string,
    opportunity_name string, account_name string, opportunity_stage string,
    deal_amount decimal(18,2), is_closed boolean, is_won boolean, touchpoint_count bigint,
    first_touchpoint_at timestamp_ntz, last_touchpoint_at timestamp_ntz,
    attribution_weight double, attributed_revenue_amount double,
    influenced_open_amount decimal(18,2), {_LOADED_AT_DDL}""",
    key=("campaign_key", "opportunity_id"),
)

PERSON_JOURNEY = TableSpec(
    "mrt_person_journey",
    f"""person_id string, person_name string, email string, account_name string,
    person_status string, touchpoint_sequence bigint, touchpoint_at timestamp_ntz,
    touchpoint_type string, campaign_name string, channel_name string, page_url string,
    days_since_previous_touchpoint bigint, is_pre_mql boolean, is_pre_opportunity boolean,
    opportunity_id string, deal_amount decimal(18,2), {_LOADED_AT_DDL}""",
    key=("person_id", "touchpoint_sequence"),
)

PERSON_FEATURES = TableSpec(
    "feat_person_scoring",
    f"""person_id string, as_of_date date, person_status string, lead_source string,
    days_since_first_touch bigint, days_since_last_touch bigint, touchpoint_count_7d bigint,
    touchpoint_count_30d bigint, touchpoint_count_all bigint, distinct_channel_count_30d bigint,
    page_view_count_7d bigint, page_view_count_30d bigint, form_submit_count_all bigint,
    content_download_count_all bigint, has_demo_request boolean, session_count_30d bigint,
    avg_days_between_touchpoints double, {_AUDIT_COLUMNS_DDL}""",
    key=("person_id", "as_of_date"),
    cluster_by=("as_of_date", "person_id"),
    partitioning=partition_by_value("as_of_date"),
    arrives_dealt=True,
)

ACCOUNT_SIGNALS = TableSpec(
    "feat_account_signals",
    f"""account_id string, as_of_date date, active_person_count_30d bigint,
    total_touchpoint_count_30d bigint, total_touchpoint_count_prior_30d bigint,
    engagement_momentum bigint, distinct_channel_count_30d bigint, person_count bigint,
    has_open_opportunity boolean, open_deal_amount decimal(28,2),
    avg_days_since_last_touch double, {_AUDIT_COLUMNS_DDL}""",
    key=("account_id", "as_of_date"),
    cluster_by=("as_of_date", "account_id"),
    partitioning=partition_by_value("as_of_date"),
)

LEAD_OUTCOMES = TableSpec(
    "feat_lead_outcome",
    f"""person_id string, as_of_date date, will_convert_to_mql_30d boolean, already_mql boolean,
    is_mature boolean, {_LOADED_AT_DDL}""",
    key=PERSON_FEATURES.key,
    partitioning=partition_by_value("as_of_date"),
)

ACCOUNT_OUTCOMES = TableSpec(
    "feat_account_outcome",
    f"account_id string, as_of_date date, went_silent boolean, is_mature boolean, {_LOADED_AT_DDL}",
    key=ACCOUNT_SIGNALS.key,
    partitioning=partition_by_value("as_of_date"),
)

SCORES = TableSpec(
    "mrt_score",
    """model_name string, entity_id string, as_of_date date, score double, trained_through date,
    scored_at timestamp_ntz""",
    key=("model_name", "entity_id", "as_of_date"),
    partitioning=partition_by_value("as_of_date"),
)

# Partitioned so that a snapshot overwrites current versions and only appends expired ones.
PERSON_HISTORY = TableSpec(
    "unf_person_history",
    """person_key string, person_id string, person_status string, title string,
    account_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean""",
    key=("person_id", "valid_from"),
    partitioning=partition_by_value("is_current"),
)

LINKEDIN_VERSIONS = TableSpec(
    "int_linkedin_campaign_version",
    get_staged_table_spec("linkedin_history").columns,
    key=("id", "last_modified_time"),
)

META_VERSIONS = TableSpec(
    "int_meta_campaign_version",
    get_staged_table_spec("meta_history").columns,
    key=("id", "updated_time"),
)

LINKEDIN_CAMPAIGN_DAYS = TableSpec(
    "int_linkedin_campaign_day",
    f"""campaign_id string, report_date date, clicks bigint, impressions bigint,
    cost_in_local_currency decimal(18,6), spend_amount decimal(18,6),
    external_website_conversions bigint, one_click_leads bigint, {DELIVERY_COLUMNS}""",
    key=("campaign_id", "report_date"),
    partitioning=partition_by_month("report_date"),
)

META_AD_DAYS = TableSpec(
    "int_meta_ad_day",
    f"""ad_id string, report_date date, account_id string, ad_name string, adset_id string,
    adset_name string, campaign_id string, impressions bigint, clicks bigint,
    spend_amount decimal(18,6), reach bigint, frequency decimal(18,6), {DELIVERY_COLUMNS}""",
    key=("ad_id", "report_date"),
    partitioning=partition_by_month("report_date"),
)

CHECK_RESULTS = TableSpec(
    "audit_check_result",
    f"check_group string, {REPORT_SCHEMA}, run_at timestamp_ntz",
    key=("run_at", "table_name", "check_type", "column_name"),
)

FRESHNESS_RESULTS = TableSpec(
    "audit_source_freshness",
    """table_name string, newest_at timestamp_ntz, age_hours double, status string,
    is_stale boolean, run_at timestamp_ntz""",
    key=("run_at", "table_name"),
)

INCIDENTS = TableSpec(
    "audit_incident",
    """monitor string, subject string, incident_date date, severity string, observed double,
    respond_by timestamp_ntz""",
    key=("monitor", "subject", "incident_date"),
)

# Tables that accumulate rows across runs.
ACCUMULATING_TABLES = (
    PERSON_HISTORY,
    SCORES,
    CHECK_RESULTS,
    FRESHNESS_RESULTS,
    INCIDENTS,
)
