"""Exception types that callers may want to handle separately."""


class QuaylineError(Exception):
    """Base class for all Quayline exceptions."""


class SchemaError(QuaylineError):
    """A required column is missing, or two headers resolve to the same column."""


class RatesError(QuaylineError):
    """No usable exchange rates are available."""


class ReconciliationError(QuaylineError):
    """The rows written do not reconcile with the rows read."""


class StorageError(QuaylineError):
    """The file system state makes it unsafe for the job to continue."""
