"""Spark analytics for card payments, cities, road works, identities and person records."""

__version__ = "0.1.0"
