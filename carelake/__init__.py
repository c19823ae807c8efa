"""carelake: hospital operations analytics, reports, change rules and
retention jobs as PySpark DataFrame plans."""

__version__ = "0.1.0"
