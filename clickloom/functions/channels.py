"""Built-in rules for classifying sessions by marketing channel."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel labels used in reports, and the referrer substrings that identify a search engine.
PAID_FACEBOOK = "Facebook Paid"
PAID_BING = "Paid Bing Search"
PAID_GOOGLE = "Paid Google Search"
DIRECT = "Direct"
ORGANIC_SEARCH = "Organic Search"
UNATTRIBUTED = "Unattributed"
PAID_CHANNELS = (PAID_FACEBOOK, PAID_BING, PAID_GOOGLE)
SEARCH_ENGINES = ("google", "bing", "yahoo", "duckduck")


def channel_names(own_domain: str) -> tuple[str, ...]:
    """Return all labels that `channel` can produce."""
    return (*PAID_CHANNELS, DIRECT, ORGANIC_SEARCH, own_domain, UNATTRIBUTED)


def channel(
    own_domain: str,
    utm_source: str = "utm_source",
    utm_medium: str = "utm_medium",
    referrer: str = "referrer",
    landing_page_query: str = "landing_page_query",
) -> Column:
    """Return the label of the first rule that matches the given columns. Matching is case-sensitive."""
    source, medium, referrer_url, query = map(
        F.col, (utm_source, utm_medium, referrer, landing_page_query)
    )
    is_cpc = medium.contains("cpc")
    is_untagged = F.coalesce(source, medium).isNull()
    is_search_referral = reduce(or_, map(referrer_url.contains, SEARCH_ENGINES))
    rules = {
        PAID_FACEBOOK: is_cpc & (source == "facebook"),
        PAID_BING: is_cpc & source.contains("bing"),
        PAID_GOOGLE: referrer_url.contains("google")
        & (is_cpc | query.contains("gclid")),
        DIRECT: referrer_url.isNull(),
        ORGANIC_SEARCH: is_search_referral & is_untagged,
        own_domain: referrer_url.contains(own_domain),
    }
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()),
        F.lit(UNATTRIBUTED),
    )
