"""Eventloom: normalize feeds with different field names into one canonical event stream."""

__version__ = "0.1.0"
