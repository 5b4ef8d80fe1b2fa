"""Custom exceptions raised by jobs."""


class DataQualityError(Exception):
    """Raised to stop a job from publishing data that failed a quality check."""
