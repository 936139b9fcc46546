"""Exceptions raised when invalid data fails a run."""

from collections.abc import Mapping


class DataError(Exception):
    """A non-retryable validation failure. ``faults`` maps each rule to its violating row count."""

    stage: str

    def __init__(self, faults: Mapping[str, int]):
        self.faults = dict(faults)
        super().__init__(
            ", ".join(f"{rule}: {count}" for rule, count in self.faults.items())
        )


class FormatError(DataError):
    """An export has an unexpected header or records with the wrong number of fields."""

    stage = "extraccion"


class QualityError(DataError):
    """The staged lines failed the quality gate."""

    stage = "calidad"


class ConstraintError(DataError):
    """Rows violate the warehouse table constraints."""

    stage = "carga"
