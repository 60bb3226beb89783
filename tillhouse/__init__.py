"""Tillhouse: a medallion (bronze, silver, gold) data lake and analytics for retail transactions."""

__version__ = "0.1.0"
