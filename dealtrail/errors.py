"""Exceptions raised when a job aborts deliberately, as opposed to failing unexpectedly."""

from __future__ import annotations

from collections.abc import Mapping


class Refusal(Exception):
    """Base class for expected job failures. The message explains the cause to the operator."""


class NotFoundError(Refusal, LookupError):
    """The requested resource does not exist or has not been built yet."""


class BadArgument(Refusal, ValueError):
    """An argument is invalid for the job."""


class BusinessRuleError(Refusal):
    """A job's output violates a business rule."""


class SchemaMismatchError(Refusal):
    """A write was rejected because ``columns`` are missing, unexpected or of the wrong type."""

    def __init__(self, table: str, mismatches: Mapping[str, str]):
        details = "; ".join(
            f"{column} {reason}" for column, reason in mismatches.items()
        )
        super().__init__(f"refusing to write {table}: {details}")
        self.columns = list(mismatches)
