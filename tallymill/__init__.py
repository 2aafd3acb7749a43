"""Word counts, inverted indexes and subscriber traffic totals on Apache Spark."""

__version__ = "0.1.0"
