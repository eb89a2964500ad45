"""Daybook computes validated revenue data from a shop's daily order and item exports."""

__version__ = "0.1.0"
