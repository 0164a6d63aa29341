"""Spark jobs that turn drive telemetry and taxi trip files into tested, analysis-ready tables."""

__version__ = "0.1.0"
