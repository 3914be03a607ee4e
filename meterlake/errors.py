"""Exceptions raised when a job's input or destination fails validation."""

from __future__ import annotations

from collections.abc import Sequence


class LandingError(ValueError):
    """The landing data cannot be loaded; `names` lists the items that failed validation."""

    def __init__(self, message: str, names: Sequence[str]) -> None:
        super().__init__(f"{message}: {', '.join(names)}")
        self.names = tuple(names)


class MissingFilesError(LandingError):
    """Expected landing files have not arrived."""

    def __init__(self, names: Sequence[str]) -> None:
        super().__init__("Missing landing files", names)


class MissingColumnsError(LandingError):
    """The `source` file is missing required columns."""

    def __init__(self, names: Sequence[str], source: str | None = None) -> None:
        super().__init__("Missing required columns", names)
        self.source = source


class UnmetExpectationsError(LandingError):
    """Landing files contain more invalid rows than the data quality expectations allow."""

    def __init__(self, names: Sequence[str]) -> None:
        super().__init__("Unmet expectations", names)


class PublishError(RuntimeError):
    """A dataset cannot be read or written without risking incorrect results or data loss."""


class UnavailableFormatError(PublishError):
    """The Spark runtime cannot read or write a storage format."""


class DeclarationError(ValueError):
    """A table cannot be built from its configuration."""


class ReconciliationError(RuntimeError):
    """Row counts do not reconcile across the landing, Silver and Gold layers."""
