"""Address geocoding and test-member generation on Apache Spark."""

__version__ = "0.1.0"
