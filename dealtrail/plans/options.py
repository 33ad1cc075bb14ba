"""Build options that affect model contents. The defaults produce the standard build."""

from __future__ import annotations

from dataclasses import dataclass

from dealtrail.operators.lookback import LOOKBACK_DAYS


@dataclass(frozen=True, kw_only=True)
class Options:
    """Configuration options for a build.

    Attributes:
        lookback_days: Length of the attribution lookback window before a deal, in days.
        clean_tags: Normalize the UTM source and medium of all events before use.
        social_ads: Include LinkedIn and Meta in campaigns, spend and UTM tag matching.
        dedupe_persons: Deduplicate persons by email and reassign touches to the surviving record.
        status_as_of: Use point-in-time status for each feature row instead of the current status.
        person_versions: Snapshot persons on every run and retain their version history.
        states_from_edits: Reconstruct persons as of the run time from the CRM change log.
    """

    lookback_days: int = LOOKBACK_DAYS
    clean_tags: bool = False
    social_ads: bool = False
    dedupe_persons: bool = False
    status_as_of: bool = False
    person_versions: bool = False
    states_from_edits: bool = False
