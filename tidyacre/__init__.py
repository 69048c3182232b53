"""Acquire, profile, clean, split, scale and cluster tables with Spark."""

__version__ = "0.1.0"
