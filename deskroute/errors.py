"""Exceptions that callers can catch and handle."""


class DeskrouteError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InvalidCorpus(DeskrouteError):
    """A required training column is missing from the labelled table or has the wrong type."""


class EmptyCorpus(DeskrouteError):
    """The labelled table has no row with an assignee."""


class UnknownAlgorithm(DeskrouteError):
    """No classifier is registered under the given name."""


class ModelNotFound(DeskrouteError):
    """The model store has no complete model with the given name."""


class MemoryLimitExceeded(DeskrouteError):
    """Data that must fit in a single process's memory exceeds its size limit."""


class ConcurrentWrite(DeskrouteError):
    """Another writer committed first; nothing was changed."""
