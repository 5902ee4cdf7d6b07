"""Marketing attribution for conversions.

Every session is a *touchpoint*. A conversion's touchpoints are the user's sessions that start within the
preceding attribution window, including the converting session, ordered by time and then session id.
"""
