"""Funnel, page, session, traffic and user reports.

Unless noted otherwise, reports read `Sources.clean`: rows with a non-null user and time, deduplicated to the
latest version of each record. Names, tags and locations are matched exactly, and null is treated as a distinct value.
"""
