"""Which operator feeds which: every model, from the raw tables to the marts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from dealtrail.errors import NotFoundError
from dealtrail.functions.concurrency import run_concurrently
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.running import transform_by_key
from dealtrail.operators import (
    ads,
    attribution,
    campaigns,
    channels,
    entities,
    features,
    history,
    identity,
    marts,
    persons,
    sessions,
    staging,
    touches,
)
from dealtrail.operators.lookback import deal_windows
from dealtrail.operators.weekly import Calendar
from dealtrail.plans import catalog
from dealtrail.plans.options import Options
from dealtrail.plans.social_ads import FEED_TABLES, transform_feed
from dealtrail.quality.monitors import count_daily_rows
from dealtrail.sources import social_feeds
from dealtrail.sources.raw import (
    CORE_TABLES,
    CRM_TABLES,
    RAW_SCHEMAS,
    RawSource,
    parquet_source,
)
from dealtrail.sources.scratch import materialize

STAGING_VIEWS = {f"stg_{table}": table for table in CORE_TABLES}
PREVIEW_ROWS = 10

_TIMELINE_ONLY_COLUMNS = (
    "page_url",
    "touchpoint_source",
    "is_conversion",
    "touchpoint_sequence",
    "days_since_previous_touchpoint",
)
_ATTRIBUTE_BY_NAME: dict[str, str] = {}


def _register_model(
    name: str,
) -> Callable[[Callable[[Models], DataFrame]], cached_property]:
    """Give a model the name under which it is checked, queried in SQL or stored."""

    def decorate(derive: Callable[[Models], DataFrame]) -> cached_property:
        _ATTRIBUTE_BY_NAME[name] = derive.__name__

        @wraps(derive)
        def stored_or_derived(models: Models) -> DataFrame:
            return models.stored[name] if name in models.stored else derive(models)

        return cached_property(stored_or_derived)

    return decorate


@dataclass(frozen=True)
class Models(Options):
    """The models of one set of raw tables, each derived when it is first used.

    Attributes:
        raw: Gives the raw tables.
        run_date: The end of the weekly feature calendar; today by default.
        stored: Tables, by name, to read instead of deriving them.
        touches_are_current: Stored touches were built together with the persons, so their
            accounts need not be looked up again.
        edits_until: The time that ``states_from_edits`` goes back to.
    """

    raw: RawSource
    run_date: date = field(default_factory=lambda: datetime.now(UTC).date())
    stored: Mapping[str, DataFrame] = field(default_factory=dict)
    touches_are_current: bool = False
    edits_until: datetime = datetime.max

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, **options) -> Models:
        """The models of the raw Parquet tables in a folder."""
        return cls(parquet_source(spark, folder), **options)

    def table(self, name: str) -> DataFrame:
        """A model by its published name. A raw table's name gives its rows that aren't deleted."""
        if name in _ATTRIBUTE_BY_NAME:
            return getattr(self, _ATTRIBUTE_BY_NAME[name])
        if name in STAGING_VIEWS:
            return self.staged(STAGING_VIEWS[name])
        if name not in RAW_SCHEMAS:
            raise NotFoundError(f"there is no model named {name}")
        return staging.live(self.raw(name)) if name in CRM_TABLES else self.raw(name)

    def checked_table(self, name: str) -> DataFrame:
        """Like ``table``, but derived touches aren't numbered, since no check looks at that."""
        if name == catalog.TOUCHPOINTS.name and name not in self.stored:
            return self._distinct_touches
        return self.table(name)

    def preview(self, name: str, rows: int = PREVIEW_ROWS) -> DataFrame:
        """The first rows of a model, without storing it."""
        return self.table(name).limit(rows)

    def publish_views(
        self, names: Iterable[str] = tuple(STAGING_VIEWS), prefix: str = ""
    ) -> None:
        """Make models queryable in this session's SQL under their names, without a stored copy."""
        for name in names:
            self.table(name).createOrReplaceTempView(f"`{prefix}{name}`")

    def staged(self, table: str) -> DataFrame:
        """The staging view of a raw table."""
        return staging.STAGING_FUNCTION_BY_TABLE[table](self.raw(table))

    def social_feed(self, feed: str) -> DataFrame:
        """What one social-ad feed has delivered: its stored table, or else its valid lines."""
        name = FEED_TABLES[feed].name
        return (
            self.stored[name]
            if name in self.stored
            else transform_feed(self._validated_lines, feed)
        )

    @cached_property
    def _validated_lines(self) -> DataFrame:
        return social_feeds.validate_lines(self.raw("social_ad_feed"))

    @cached_property
    def events(self) -> DataFrame:
        """Staged web events."""
        events = self.staged("web_event")
        return channels.normalize_utm_tags(events) if self.clean_tags else events

    @cached_property
    def leads(self) -> DataFrame:
        """Staged leads."""
        return self.staged("crm_lead")

    @_register_model("int_session_stitched")
    def session_view(self) -> DataFrame:
        """Web sessions as a plan that runs nothing yet, for readers of their keys and times."""
        return sessions.stitch_sessions(self.events)

    @cached_property
    def sessions(self) -> DataFrame:
        """Web sessions, for readers of their pages and tags too."""
        return sessions.stitch_sessions_in_bounded_tasks(self.events)

    @cached_property
    def _person_records(self) -> DataFrame:
        merged = persons.merge_persons(self.staged("crm_contact"), self.leads)
        if not self.states_from_edits:
            return merged
        return history.get_persons_known_at(
            merged, self.raw("crm_person_change"), self.edits_until
        )

    @cached_property
    def _survivors(self) -> DataFrame:
        return persons.dedupe_by_email(self._person_records)

    @_register_model("int_person_merged")
    def merged_persons(self) -> DataFrame:
        """Contacts and unconverted leads."""
        if self.dedupe_persons:
            return persons.get_surviving_persons(self._person_records, self._survivors)
        return self._person_records

    @_register_model("int_identity_map")
    def identity(self) -> DataFrame:
        """The cookie-to-person map."""
        return identity.resolve_identity(self.events, self.merged_persons)

    @_register_model("int_ad_platforms_unioned")
    def ad_metrics(self) -> DataFrame:
        """Ad metrics per platform, campaign and day."""
        search = self.staged("search_campaign_stats")
        if not self.social_ads:
            return ads.aggregate_search_ad_metrics(search)
        linkedin = self.social_feed("linkedin_daily")
        meta = self.social_feed("meta_ad_daily")
        return ads.union_ad_platforms(search, linkedin, meta)

    @_register_model(catalog.ACCOUNTS.name)
    def accounts(self) -> DataFrame:
        """Firms."""
        return entities.build_accounts(self.staged("crm_account"))

    @_register_model(catalog.PERSONS.name)
    def persons(self) -> DataFrame:
        """The current version of each person; a stored table may hold earlier ones too."""
        return persons.build_persons(self.merged_persons)

    @cached_property
    def _persons_since_creation(self) -> DataFrame:
        if self.person_versions:
            return history.backdate_current_versions(self.persons, self.merged_persons)
        return self.persons

    @_register_model(catalog.OPPORTUNITIES.name)
    def deals(self) -> DataFrame:
        """Deals."""
        return entities.build_opportunities(self.staged("crm_opportunity"))

    @_register_model(catalog.CAMPAIGNS.name)
    def campaigns(self) -> DataFrame:
        """CRM and ad campaigns."""
        core = campaigns.build_campaigns(
            self.staged("crm_campaign"), self.staged("search_campaign_history")
        )
        if not self.social_ads:
            return core
        linkedin = self.social_feed("linkedin_history")
        meta = self.social_feed("meta_history")
        return union_by_name([core, campaigns.build_social_campaigns(linkedin, meta)])

    @_register_model(catalog.CHANNELS.name)
    def channels(self) -> DataFrame:
        """Sources and mediums."""
        return channels.build_channels(self.events)

    @cached_property
    def channel_labels(self) -> DataFrame:
        """The name and group of each channel id, written out so that joins know how small it is."""
        return materialize(channels.channel_labels(self.channels), "channel-labels")

    @_register_model(catalog.DAILY_AD_SPEND.name)
    def ad_spend(self) -> DataFrame:
        """Spend per campaign and day."""
        # A social ad may lack its campaign, whereas such a search row is for the checks to find.
        metrics = self.ad_metrics
        if self.social_ads:
            metrics = metrics.filter("campaign_id IS NOT NULL")
        return ads.build_daily_ad_spend(metrics)

    @_register_model(catalog.STAGE_TRANSITIONS.name)
    def transitions(self) -> DataFrame:
        """Estimated lifecycle steps."""
        return persons.estimate_stage_transitions(self._persons_since_creation)

    @cached_property
    def crm_touches(self) -> DataFrame:
        """Campaign memberships as touches."""
        rows = touches.crm_touches(
            self.staged("crm_campaign_member"), self.leads, self.campaigns
        )
        return (
            persons.remap_to_survivor_ids(rows, self._survivors)
            if self.dedupe_persons
            else rows
        )

    @cached_property
    def _recorded_touches(self) -> DataFrame:
        # Spark can't estimate the size of a join's result, and would broadcast the events instead.
        resolved = identity.resolve_identity(
            self.events, self.merged_persons, "account_id"
        )
        cookies = materialize(resolved, "cookies", compact=True)
        carried = ("account_id", "first_identified_at")
        web = touches.build_web_touches(self.events, cookies, self.campaigns, *carried)
        recorded = touches.union_known_person_touches(
            web, self.crm_touches, self.merged_persons
        )
        return materialize(recorded, "recorded", compact=True)

    @cached_property
    def _distinct_touches(self) -> DataFrame:
        return transform_by_key(
            self._recorded_touches, ["person_id"], touches.distinct_touches
        )

    @cached_property
    def touches(self) -> DataFrame:
        """The touches of known persons as credit and features need them, computed once."""
        if catalog.TOUCHPOINTS.name in self.stored:
            return self.timeline.drop(*_TIMELINE_ONLY_COLUMNS)
        return materialize(
            self._distinct_touches.drop(*_TIMELINE_ONLY_COLUMNS),
            "touches",
            compact=True,
        )

    @_register_model(catalog.TOUCHPOINTS.name)
    def timeline(self) -> DataFrame:
        """The touches, numbered per person."""
        return touches.build_timeline(self._recorded_touches)

    @cached_property
    def account_touches(self) -> DataFrame:
        """The touches under their persons' current accounts."""
        if self.touches_are_current or catalog.TOUCHPOINTS.name not in self.stored:
            return self.touches
        moved = touches.with_current_account(self.touches, self.persons)
        return materialize(moved, "touches", compact=True)

    def _touches_and_labels(self) -> list[DataFrame]:
        """Both take jobs of their own and neither needs the other, so those run side by side."""
        names = ("account_touches", "channel_labels")
        return run_concurrently(
            self.events.sparkSession, lambda name: getattr(self, name), names
        )

    @cached_property
    def named_touches(self) -> DataFrame:
        """``account_touches`` with the name and group of their channel."""
        return channels.with_channel_labels(*self._touches_and_labels())

    @cached_property
    def windows(self) -> DataFrame:
        """The lookback window of each deal."""
        return deal_windows(self.deals, self.lookback_days)

    @_register_model(catalog.ATTRIBUTION.name)
    def credit(self) -> DataFrame:
        """Linear credit per touch and deal."""
        credited, labels = self._touches_and_labels()
        return attribution.attribute_linear(credited, self.windows, labels)

    @_register_model(catalog.ATTRIBUTION_BY_MODEL.name)
    def credit_by_model(self) -> DataFrame:
        """Credit per touch and deal under each of the six rule-based models."""
        return attribution.attribute_all_models(self.account_touches, self.windows)

    @_register_model(catalog.CAMPAIGN_ROI.name)
    def campaign_roi(self) -> DataFrame:
        """Return per campaign."""
        return marts.campaign_roi(
            self.campaigns,
            self.ad_spend,
            self.account_touches,
            self.windows,
            self.channel_labels,
        )

    @_register_model(catalog.DEAL_INFLUENCE.name)
    def deal_influence(self) -> DataFrame:
        """Credit per campaign and deal."""
        return marts.deal_influence(
            self.account_touches,
            self.windows,
            self.deals,
            self.campaigns,
            self.accounts,
        )

    @_register_model(catalog.CHANNEL_CONVERSION.name)
    def channel_conversion(self) -> DataFrame:
        """The funnel per acquisition channel and month."""
        return marts.channel_conversion(
            self.account_touches,
            self.windows,
            self.persons,
            self.transitions,
            self.channel_labels,
        )

    @_register_model(catalog.PERSON_JOURNEY.name)
    def person_journey(self) -> DataFrame:
        """The timeline with everything about each touch."""
        return marts.person_journey(
            self.timeline,
            self.persons,
            self.transitions,
            self.deals,
            self.accounts,
            self.campaigns,
            self.channel_labels,
        )

    @cached_property
    def calendar(self) -> Calendar:
        """Every weekly feature date up to the run date."""
        return Calendar.from_first_touch(self.touches, self.run_date)

    def person_features_on(self, calendar: Calendar) -> DataFrame:
        """Lead-scoring features for the dates of a calendar."""
        if self.status_as_of:
            return features.build_person_features_with_historical_status(
                self.touches, self.merged_persons, self.person_states, calendar
            )
        return features.person_features(self.touches, self.persons, calendar)

    def account_signals_on(self, calendar: Calendar) -> DataFrame:
        """Account signals for the dates of a calendar."""
        return features.account_signals(
            self.account_touches,
            self.accounts,
            self._persons_since_creation,
            self.deals,
            calendar,
        )

    @_register_model(catalog.PERSON_FEATURES.name)
    def person_features(self) -> DataFrame:
        """Lead-scoring features for all dates."""
        return self.person_features_on(self.calendar)

    @_register_model(catalog.ACCOUNT_SIGNALS.name)
    def account_signals(self) -> DataFrame:
        """Account signals for all dates."""
        return self.account_signals_on(self.calendar)

    @_register_model(catalog.LEAD_OUTCOMES.name)
    def lead_outcomes(self) -> DataFrame:
        """For every row of the person features, whether the person then became an MQL."""
        dates = self.person_features.select(*catalog.PERSON_FEATURES.key)
        return features.with_conversion_labels(dates, self.transitions, self.run_date)

    @_register_model(catalog.ACCOUNT_OUTCOMES.name)
    def account_outcomes(self) -> DataFrame:
        """For every row of the account signals, whether the account then fell silent."""
        dates = self.account_signals.select(*catalog.ACCOUNT_SIGNALS.key)
        (first,) = dates.selectExpr("min(as_of_date)").first()
        calendar = Calendar.through(first or self.run_date, self.run_date)
        labelled = features.with_churn_labels(dates, self.account_touches, calendar)
        return labelled.withColumn("is_mature", features.is_mature(self.run_date))

    @cached_property
    def daily_volumes(self) -> DataFrame:
        """The rows per day of events, ad metrics and touches."""
        watched = (
            ("web_event", self.raw("web_event"), "event_timestamp"),
            ("search_campaign_stats", self.raw("search_campaign_stats"), "report_date"),
            ("unf_touchpoint", self.touches, "touchpoint_at"),
        )
        return union_by_name(count_daily_rows(*one) for one in watched)

    @cached_property
    def person_states(self) -> DataFrame:
        """Each person's state after every CRM edit."""
        return history.recorded_states(self.raw("crm_person_change"))

    @cached_property
    def person_history(self) -> DataFrame:
        """Each person's versions, from the log of CRM edits."""
        return history.backfill_history(self.person_states)
