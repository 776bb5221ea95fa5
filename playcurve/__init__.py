"""Game store analytics on Spark: from landed responses to release-aligned retention curves."""

__version__ = "0.1.0"
