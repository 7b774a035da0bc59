"""Exceptions raised when a data quality or integrity check fails."""

from __future__ import annotations


class CheckFailed(RuntimeError):
    """Base class for failed checks on a job's input or output."""


class ChecksumError(CheckFailed):
    """A source file does not match its published checksum."""


class RowCountError(CheckFailed):
    """A job's output row count does not match its input row count."""


class ConversionError(CheckFailed):
    """Not all valid source rows were written to the tree."""


class IncompleteTreeError(CheckFailed):
    """A table is missing source rows, so query results would be misleading."""


class LandingError(CheckFailed):
    """The rows read from a landing folder do not match the rows exported to it."""


class ReproductionError(CheckFailed):
    """A rebuild differs from its baseline."""


class ReleaseError(CheckFailed):
    """The published files do not match the validated files."""
