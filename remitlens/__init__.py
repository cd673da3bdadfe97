"""Load, validate and analyse labelled bank payments with Apache Spark."""

__version__ = "0.1.0"
