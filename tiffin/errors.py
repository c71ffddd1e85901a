"""Exceptions raised by the library."""


class TiffinError(Exception):
    """Base class for errors with an actionable, user-facing message."""

    def __str__(self) -> str:
        return "; ".join(map(str, self.args))


class FeedLayoutError(TiffinError, ValueError):
    """A feed is missing columns required by the warehouse."""


class IntegrityError(TiffinError, ValueError):
    """Rows would violate a primary key, NOT NULL or foreign key constraint."""


class MissingTableError(TiffinError, KeyError):
    """A required table does not exist."""


class ConcurrentWriteError(TiffinError, RuntimeError):
    """A concurrent writer committed first; none of this writer's changes are visible."""


class ReportCallError(TiffinError, ValueError):
    """A report name is unknown, or its argument is missing, unexpected or of the wrong type."""


class UnclearQuestionError(TiffinError, ValueError):
    """A natural-language question could not be translated into a query."""


class NoConvergenceError(TiffinError, RuntimeError):
    """An iterative algorithm did not converge to the requested tolerance."""
