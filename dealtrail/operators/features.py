"""Point-in-time features and labels. Features use only events before the start of the as-of date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import transform_by_key
from dealtrail.functions.times import to_calendar_date, start_of_day, add_days
from dealtrail.operators.persons import MQL, get_first_stage_entries
from dealtrail.operators.weekly import (
    Calendar,
    build_distinct_count_spans,
    aggregate_spans_by_week,
)
from dealtrail.sources.scratch import materialize

HORIZON_DAYS = 30

TOUCH_FEATURES = (
    "days_since_first_touch",
    "days_since_last_touch",
    "touchpoint_count_7d",
    "touchpoint_count_30d",
    "touchpoint_count_all",
    "distinct_channel_count_30d",
    "page_view_count_7d",
    "page_view_count_30d",
    "form_submit_count_all",
    "content_download_count_all",
    "has_demo_request",
    "session_count_30d",
    "avg_days_between_touchpoints",
)
ACCOUNT_SIGNALS = (
    "active_person_count_30d",
    "total_touchpoint_count_30d",
    "total_touchpoint_count_prior_30d",
    "engagement_momentum",
    "distinct_channel_count_30d",
    "person_count",
    "has_open_opportunity",
    "open_deal_amount",
    "avg_days_since_last_touch",
)

# Count name -> (touchpoint type filter, expiry week column). None means no filter or no expiry.
_TOUCH_COUNTS = {
    "touchpoint_count_7d": (None, "until_7d"),
    "touchpoint_count_30d": (None, "until_30d"),
    "touchpoint_count_all": (None, None),
    "page_view_count_7d": ("page_view", "until_7d"),
    "page_view_count_30d": ("page_view", "until_30d"),
    "form_submit_count_all": ("form_submit", None),
    "content_download_count_all": ("content_download", None),
    "demo_request_count_all": ("demo_request", None),
}
_PERSON_DISTINCT_COUNTS = {
    "distinct_channel_count_30d": "channel_id",
    "session_count_30d": "session_id",
}
_ACCOUNT_DISTINCT_COUNTS = {
    "active_person_count_30d": "person_id",
    "distinct_channel_count_30d": "channel_id",
}


def _with_week_bounds(
    touches: DataFrame, calendar: Calendar, available_at: Column | str
) -> DataFrame:
    """Add the week each touch becomes available and the week it expires from each rolling window."""
    expiry_weeks = {
        f"until_{days}d": calendar.week_after("touchpoint_at", days)
        for days in (7, 30, 60)
    }
    bounded_touches = touches.withColumns(
        {
            "day": to_calendar_date("touchpoint_at"),
            "week": calendar.week_after(available_at),
            **expiry_weeks,
        }
    )
    return bounded_touches.filter(F.col("week") <= calendar.last_week)


def _select_touch_feature_inputs(
    touches: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Select only the columns needed for person features, to reduce shuffle size."""
    touch_date = to_calendar_date("touchpoint_at").alias("touchpoint_at")
    return touches.select(
        "person_id",
        touch_date,
        "touchpoint_type",
        "channel_id",
        "session_id",
        *extra_columns,
    )


def _build_person_spans(bounded_touches: DataFrame) -> DataFrame:
    counts = bounded_touches.groupBy("person_id", "week", "until_7d", "until_30d").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        *(
            (
                F.count_if(F.col("touchpoint_type") == touch_type)
                if touch_type
                else F.count("*")
            ).alias(name)
            for name, (touch_type, _) in _TOUCH_COUNTS.items()
        ),
    )
    return union_by_name(
        [
            counts,
            build_distinct_count_spans(
                bounded_touches, "person_id", "until_30d", _PERSON_DISTINCT_COUNTS
            ),
        ]
    )


def _build_touch_features(
    spans: DataFrame,
    persons: DataFrame,
    calendar: Calendar,
    status_expr: str,
    *max_columns: str,
) -> DataFrame:
    """Build weekly feature rows. ``status_expr`` is SQL over person columns and ``max_columns``."""
    expiry_by_metric = {
        name: expiry_column for name, (_, expiry_column) in _TOUCH_COUNTS.items()
    }
    expiry_by_metric |= dict.fromkeys(_PERSON_DISTINCT_COUNTS, "until_30d")
    attributes = persons.select("person_id", "person_status", "lead_source")
    weekly_aggregates = aggregate_spans_by_week(
        spans,
        attributes,
        "person_id",
        calendar,
        expiry_by_metric,
        ["first_day"],
        ["last_day", *max_columns],
    )
    feature_exprs = {name: f"coalesce({name}, 0)" for name in expiry_by_metric} | {
        "days_since_first_touch": "bigint(datediff(as_of_date, first_day))",
        "days_since_last_touch": "bigint(datediff(as_of_date, last_day))",
        "has_demo_request": "demo_request_count_all > 0",
        "avg_days_between_touchpoints": (
            "try_divide(datediff(last_day, first_day), touchpoint_count_all - 1)"
        ),
    }
    return weekly_aggregates.filter("touchpoint_count_all > 0").selectExpr(
        "person_id",
        "as_of_date",
        f"{status_expr} AS person_status",
        "lead_source",
        *(f"{feature_exprs[name]} AS {name}" for name in TOUCH_FEATURES),
    )


def person_features(
    touches: DataFrame, persons: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build lead-scoring features for each person and as-of date with an earlier touch.

    Status, lead source and cookie ownership use current values, which leaks future information.
    Use ``build_point_in_time_person_features`` for status and cookie ownership as of each date.
    """

    def build_features(touch_inputs: DataFrame) -> DataFrame:
        spans = _build_person_spans(
            _with_week_bounds(touch_inputs, calendar, "touchpoint_at")
        )
        return _build_touch_features(
            spans, persons.filter("is_current"), calendar, "person_status"
        )

    return transform_by_key(
        _select_touch_feature_inputs(touches), ["person_id"], build_features
    )


def build_person_features_with_historical_status(
    touches: DataFrame,
    merged_persons: DataFrame,
    states: DataFrame,
    calendar: Calendar,
    available_at: Column | str = "touchpoint_at",
) -> DataFrame:
    """Build person features with the status as of each date, counting touches from ``available_at``.

    The status comes from the person's records in ``states``. Before their first record, it falls
    back to the status of the lead they were converted from.
    """
    statuses = states.select(
        "person_id",
        calendar.week_after("valid_from").alias("week"),
        F.struct("valid_from", "person_status").alias("own"),
    )
    lead_statuses = skew_join(
        statuses.toDF("original_lead_id", "week", "as_lead"),
        merged_persons.filter("original_lead_id <> person_id").select(
            "original_lead_id", "person_id"
        ),
        "original_lead_id",
        "inner",
    )
    status_changes = materialize(
        union_by_name([statuses, lead_statuses.drop("original_lead_id")]), "statuses"
    )
    touch_inputs = _select_touch_feature_inputs(
        touches, to_calendar_date(available_at).alias("seen_on")
    )

    def build_features(events: DataFrame) -> DataFrame:
        bounded_touches = _with_week_bounds(
            events.filter("week IS NULL"), calendar, "seen_on"
        )
        status_spans = events.filter("week IS NOT NULL").select(*status_changes.columns)
        spans = union_by_name([_build_person_spans(bounded_touches), status_spans])
        status_expr = "coalesce(own, as_lead).person_status"
        return _build_touch_features(
            spans, merged_persons, calendar, status_expr, "own", "as_lead"
        )

    return transform_by_key(
        union_by_name([touch_inputs, status_changes]), ["person_id"], build_features
    )


def build_point_in_time_person_features(
    touches: DataFrame, merged_persons: DataFrame, states: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build features with historical status, counting a touch only once its cookie is identified."""
    available_at = F.greatest("touchpoint_at", "known_at")
    return build_person_features_with_historical_status(
        touches, merged_persons, states, calendar, available_at
    )


def get_feature_dates(
    touches: DataFrame, persons: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the ``person_id`` and ``as_of_date`` of each feature row without computing features."""
    first_weeks = touches.groupBy("person_id").agg(
        calendar.week_after(F.min("touchpoint_at")).alias("week")
    )
    return calendar.repeat_weekly(first_weeks.join(persons, "person_id", "left_semi"))


def is_mature(run_date: date) -> Column:
    """Return whether a row's prediction horizon has fully elapsed, making its label final."""
    return F.col("as_of_date") <= run_date - timedelta(days=HORIZON_DAYS)


def with_conversion_labels(
    df: DataFrame, transitions: DataFrame, run_date: date
) -> DataFrame:
    """Label whether each person is already an MQL on the as-of date or converts within 30 days."""
    horizon_start = start_of_day("as_of_date")
    mql_at = F.col("mql_at")
    labels = {
        "will_convert_to_mql_30d": (mql_at > horizon_start)
        & (mql_at <= add_days(horizon_start, HORIZON_DAYS)),
        "already_mql": mql_at <= horizon_start,
        "is_mature": is_mature(run_date),
    }
    return (
        df.join(
            get_first_stage_entries(transitions, MQL, "mql_at"), "person_id", "left"
        )
        .withColumns({name: label.eqNullSafe(True) for name, label in labels.items()})
        .drop("mql_at")
    )


def _build_recency_spans(bounded_touches: DataFrame) -> DataFrame:
    """Build per-account spans for the count of touched persons and the sum of their last touch dates."""
    last_touch_days = bounded_touches.groupBy("account_id", "person_id", "week").agg(
        F.unix_date(F.max("day")).cast("bigint").alias("last_day")
    )
    previous_last_day = F.lag("last_day").over(
        Window.partitionBy("account_id", "person_id").orderBy("week")
    )
    return last_touch_days.select(
        "account_id",
        "week",
        previous_last_day.isNull().cast("bigint").alias("touched_persons"),
        (F.col("last_day") - F.zeroifnull(previous_last_day)).alias("last_day_total"),
    )


def account_signals(
    touches: DataFrame,
    accounts: DataFrame,
    persons: DataFrame,
    deals: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Build engagement and open-deal metrics for each account and as-of date with an earlier touch.

    A deal counts as open from its creation until the day after its known close date.
    """
    bounded_touches = _with_week_bounds(
        touches.filter("account_id IS NOT NULL"), calendar, "touchpoint_at"
    )
    touch_spans = bounded_touches.groupBy(
        "account_id", "week", "until_30d", "until_60d"
    ).agg(F.count("*").alias("touches_30d"), F.count("*").alias("touches_60d"))
    person_spans = persons.filter("is_current").select(
        "account_id",
        calendar.week_after("valid_from").alias("week"),
        F.lit(1).alias("person_count"),
    )
    has_closed = F.expr("is_closed AND close_date IS NOT NULL")
    deal_spans = deals.select(
        "account_id",
        calendar.week_after("created_at").alias("week"),
        F.when(has_closed, calendar.week_after("close_date")).alias("until_closed"),
        F.lit(1).alias("open_deals"),
        F.col("deal_amount").alias("open_amount"),
    )
    distinct_spans = build_distinct_count_spans(
        bounded_touches, "account_id", "until_30d", _ACCOUNT_DISTINCT_COUNTS
    )
    expiry_by_metric = {
        **dict.fromkeys(["touches_30d", *_ACCOUNT_DISTINCT_COUNTS], "until_30d"),
        "touches_60d": "until_60d",
        **dict.fromkeys(["open_deals", "open_amount"], "until_closed"),
        **dict.fromkeys(["person_count", "touched_persons", "last_day_total"]),
    }
    spans = union_by_name(
        [
            touch_spans,
            distinct_spans,
            _build_recency_spans(bounded_touches),
            person_spans,
            deal_spans,
        ]
    )
    return (
        aggregate_spans_by_week(
            spans,
            accounts.select("account_id"),
            "account_id",
            calendar,
            expiry_by_metric,
        )
        .filter("touched_persons > 0")
        .withColumns({name: F.zeroifnull(name) for name in expiry_by_metric})
        .selectExpr(
            "account_id",
            "as_of_date",
            "active_person_count_30d",
            "touches_30d AS total_touchpoint_count_30d",
            "touches_60d - touches_30d AS total_touchpoint_count_prior_30d",
            "2 * touches_30d - touches_60d AS engagement_momentum",
            "distinct_channel_count_30d",
            "person_count",
            "open_deals > 0 AS has_open_opportunity",
            "CAST(open_amount AS decimal(28,2)) AS open_deal_amount",
            """try_divide(unix_date(as_of_date) * touched_persons - last_day_total, touched_persons)
               AS avg_days_since_last_touch""",
        )
    )


def with_churn_labels(
    signals: DataFrame, touches: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add ``went_silent``: whether the account has no touches in the 30 days from the as-of date."""
    horizons = touches.filter("account_id IS NOT NULL").select(
        "account_id",
        calendar.week_after("touchpoint_at", -HORIZON_DAYS).alias("week"),
        (calendar.week_after("touchpoint_at") - 1).alias("last_week"),
    )
    active_dates = calendar.repeat_weekly(
        horizons.filter("week <= last_week").distinct(), F.col("last_week")
    ).selectExpr("account_id", "as_of_date", "false AS went_silent")
    labelled = signals.join(
        active_dates.distinct(), ["account_id", "as_of_date"], "left"
    )
    return labelled.fillna(True, ["went_silent"])
