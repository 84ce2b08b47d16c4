"""Spark-native pipeline and analytics for American-football game results."""

__version__ = "0.1.0"
