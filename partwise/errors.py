"""Exceptions raised by partwise."""


class PartwiseError(Exception):
    """Base class for all partwise exceptions."""


class ConfigurationError(PartwiseError):
    """The Spark session is missing a required setting."""


class DefinitionError(PartwiseError):
    """A table's name, schema, format or location is invalid."""


class TableExistsError(PartwiseError):
    """The table already exists and replacement was not requested."""


class TableNotFoundError(PartwiseError):
    """The table does not exist."""


class PartitionSpecError(PartwiseError):
    """A partition spec does not match the table's partition columns."""


class PartitionExistsError(PartwiseError):
    """The partition being added is already registered."""


class SourceNotFoundError(PartwiseError):
    """An input path matches no files."""


class QueueError(PartwiseError):
    """A request ID is missing or duplicated."""


class CheckpointError(PartwiseError):
    """A stream's checkpoint is behind its table, so new batches would be treated as replays."""

    def __init__(self, table: object, batch_id: int):
        super().__init__(
            f"{table} has taken batches after {batch_id}; use its own checkpoint"
        )


class VerificationError(PartwiseError):
    """Stored data failed verification, so the subsequent destructive step was aborted."""


class SizeLimitError(PartwiseError):
    """Metadata, such as a request queue or a partition list, is too large to fit in memory."""
