"""Custom exceptions raised by jobs."""

from collections.abc import Iterator
from contextlib import contextmanager


class InputError(ValueError):
    """Raised when an input is missing, empty, malformed or invalid for the job."""


class TooLargeError(ValueError):
    """Raised when data that must fit on one machine, such as a model's class labels, exceeds its size limit."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


class StepError(RuntimeError):
    """Raised when a named step of a multi-step job fails. The original exception is chained."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


@contextmanager
def named_step(name: str) -> Iterator[None]:
    """Wrap any exception raised inside the block in a ``StepError`` for the step ``name``."""
    try:
        yield
    except Exception as error:
        raise StepError(name, error) from error
