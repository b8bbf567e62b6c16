"""Exceptions that callers can handle. None of them leaves a store partially updated."""


class ApportionError(Exception):
    """Base class for this library's exceptions."""


class MissingTableError(ApportionError):
    """A required table or feed is missing from a folder."""


class SchemaMismatchError(ApportionError):
    """A declared column is missing from a table or has the wrong data type."""


class StoreError(ApportionError):
    """A store is missing, or its state does not allow the change."""


class RejectedLinesError(ApportionError):
    """A strict load encountered invalid records."""


class ConstraintViolationError(ApportionError):
    """A write would violate a table constraint."""


class ExportPathError(ApportionError):
    """An export has no output folder, or would overwrite data that was not written by an export."""


class RuleConflictError(ApportionError):
    """Multiple rules would allocate an entry to the same cohort."""


class UnbalancedJournalError(ApportionError):
    """A journal's debits and credits do not balance."""
