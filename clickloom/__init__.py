"""Clickstream warehouse jobs for Spark: fact tables, their refreshes, and downstream analytics."""

from clickloom.settings import Settings

__all__ = ["Settings"]
