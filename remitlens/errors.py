"""Exceptions and warnings that callers may want to handle separately."""


class DataCheckError(ValueError):
    """The data failed a check that the job was asked to enforce."""


class TableStateError(RuntimeError):
    """A stored table isn't in the state that the job requires, so it was left unchanged."""


class ConvergenceWarning(UserWarning):
    """A model fit reached its iteration limit, so the result may not be optimal."""
