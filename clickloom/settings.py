"""Business definitions shared by all jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal, get_args, get_origin, get_type_hints


@dataclass(frozen=True)
class Settings:
    """Site-specific configuration for funnels, conversions, sessionization and fact table storage.

    Attributes:
        funnel_events: Event names in funnel order. The first opens a cart, the last is the order.
        conversion_events: Event names that count as a conversion.
        conversion_scope: Which conversion events mark a session as converted: only those that are funnel steps
            (``"funnel"``) or any of them (``"all"``).
        own_domain: The site's domain; self-referred sessions are assigned a separate channel.
        pageview_event: The event name for page loads in the event log.
        session_gap_seconds: Inactivity timeout between pageviews. A longer gap starts a new session.
        mobile_gap_seconds: Inactivity timeout between app events. A longer gap starts a new session.
        attribution_days: The lookback window in which a touchpoint earns credit for a conversion.
        resolve_identities: Whether fact tables store the resolved user id instead of the originally tracked id.
        channel_source: Whether the sessions fact is labelled by the ``"built_in"`` channels or the loaded ``"rules"``.
        fact_layout: How newly built fact tables are partitioned; see `clickloom.storage.layouts`. ``"published"``
            hash-distributes the events fact and partitions the others by day.
    """

    funnel_events: tuple[str, ...] = (
        "add_to_cart",
        "checkout_step_viewed",
        "order_submitted",
    )
    conversion_events: tuple[str, ...] = ("account_created", "order_submitted")
    conversion_scope: Literal["funnel", "all"] = "funnel"
    own_domain: str = "shop.example.com"
    pageview_event: str = "pageview"
    session_gap_seconds: int = 30 * 60
    mobile_gap_seconds: int = 5 * 60
    attribution_days: int = 14
    resolve_identities: bool = False
    channel_source: Literal["built_in", "rules"] = "built_in"
    fact_layout: Literal["by_week", "by_day", "distributed", "published", "plain"] = (
        "by_week"
    )

    def __post_init__(self) -> None:
        if not all(
            isinstance(names, tuple)
            for names in (self.funnel_events, self.conversion_events)
        ):
            raise ValueError(
                "funnel_events and conversion_events must be tuples of names"
            )
        if not self.funnel_events or len(set(self.funnel_events)) != len(
            self.funnel_events
        ):
            raise ValueError(
                "funnel_events must name at least one event, and none twice"
            )
        for name, hint in get_type_hints(Settings).items():
            if get_origin(hint) is Literal and getattr(self, name) not in get_args(
                hint
            ):
                raise ValueError(f"{name} must be one of {', '.join(get_args(hint))}")
        if (
            min(
                self.session_gap_seconds, self.mobile_gap_seconds, self.attribution_days
            )
            <= 0
        ):
            raise ValueError("session gaps and attribution_days must be positive")

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file keyed by attribute name. Omitted keys use their defaults."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )

    @property
    def funnel_steps(self) -> range:
        """The 1-based funnel step numbers."""
        return range(1, len(self.funnel_events) + 1)

    @property
    def session_conversion_events(self) -> tuple[str, ...]:
        """The event names that mark a session as converted."""
        if self.conversion_scope == "all":
            return self.conversion_events
        return tuple(
            name for name in self.conversion_events if name in self.funnel_events
        )

    @property
    def attribution_window(self) -> timedelta:
        return timedelta(days=self.attribution_days)


DEFAULTS = Settings()
