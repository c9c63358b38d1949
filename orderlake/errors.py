"""Exceptions raised by jobs, each with the details an operator needs to fix the failure."""

from __future__ import annotations

from collections.abc import Mapping


class OrderlakeError(Exception):
    """Base class for all orderlake errors."""


class MissingInputError(OrderlakeError):
    """Input folders are missing or contain no data files. `states` maps each invalid path to its state."""

    def __init__(self, states: Mapping[str, str]):
        self.states = dict(states)
        super().__init__(
            "; ".join(
                f"input {path} is {state.lower()}" for path, state in states.items()
            )
        )


class SchemaDriftError(OrderlakeError):
    """An input no longer matches its declared schema. `problems` maps each affected column to its mismatch."""

    # Extracts the first mismatched column from an error message stored in the audit log.
    COLUMN_PATTERN = r": column (\S+) is "

    def __init__(self, location: str, problems: Mapping[str, str]):
        self.problems = dict(problems)
        details = "; ".join(
            f"column {column} {problem}" for column, problem in problems.items()
        )
        super().__init__(f"{location}: {details}")


class DuplicateKeyError(OrderlakeError):
    """Rows violate a unique key constraint."""


class AccessDeniedError(OrderlakeError):
    """The caller is unknown, or the access policy denies the request."""


class ConcurrentWriteError(OrderlakeError):
    """Another writer committed to a table while this one was preparing its change."""


class IngestionError(OrderlakeError):
    """One or more loads in a run failed. `failures` maps each failed object to its error message."""

    def __init__(self, run_id: str, failures: Mapping[str, str]):
        self.run_id = run_id
        self.failures = dict(failures)
        details = "; ".join(f"{name}: {message}" for name, message in failures.items())
        super().__init__(f"run {run_id} failed to load {details}")
