"""Live chat sentiment, windowed voting and decision jobs on Apache Spark."""

__version__ = "0.1.0"
