"""Exception types raised by meterbook."""


class MeterbookError(Exception):
    """Base class for all meterbook exceptions."""


class SchemaError(MeterbookError):
    """A table is missing a required column or has conflicting column names or types."""


class SettingsError(MeterbookError):
    """A projection spec or settings file is incomplete or inconsistent."""


class NotFoundError(MeterbookError):
    """A table, snapshot or section does not exist."""


class StoreError(MeterbookError):
    """Output could not be published or failed read-back verification."""


class DuplicateKeyError(MeterbookError):
    """A comparison that requires unique keys found a duplicate."""


class TooManyRowsError(MeterbookError):
    """A table expected to be small, such as the site registry, exceeds its row limit."""


class UnreadableSiteError(MeterbookError):
    """A job that requires all sites failed to read at least one. The first failure is chained as the cause."""


class StageError(MeterbookError):
    """A stage of the full refresh failed. The original exception is chained as the cause."""

    def __init__(self, number: int, name: str) -> None:
        super().__init__(f"stage {number} ({name}) failed")
        self.number = number
        self.name = name
