"""Tests for column expressions. All URLs, including the malformed ones, are synthetic."""

import hashlib
import itertools
import re
from datetime import date, datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from clickloom.functions.channels import channel
from clickloom.functions.events import funnel_position, is_conversion
from clickloom.functions.text import (
    matches_pattern,
    query_parameter,
    safe_name,
    surrogate_key,
    url_decoded,
    url_host,
)
from clickloom.functions.times import (
    epoch_seconds,
    truncate_to_hour,
    seconds_between,
    timestamp,
    truncate_to_week,
)
from clickloom.settings import DEFAULTS
from tests.comparing import tuples
from tests.tables import make_df

GOOGLE_REFERRER = "https://www.google.com/"


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in tuples(df.select(expression(F.col("text"))))]


def test_first_matching_channel_rule_wins(spark):
    cases = [
        ("facebook", "cpc", None, None, "Facebook Paid"),
        ("facebook", "fb_cpc", GOOGLE_REFERRER, None, "Facebook Paid"),
        ("Facebook", "cpc", "https://x.org", None, "Unattributed"),
        ("bing_ads", "cpc", GOOGLE_REFERRER, None, "Paid Bing Search"),
        ("google", "cpc", GOOGLE_REFERRER, None, "Paid Google Search"),
        (None, None, GOOGLE_REFERRER, "?gclid=1", "Paid Google Search"),
        (None, None, GOOGLE_REFERRER, None, "Organic Search"),
        (None, None, "https://duckduckgo.com/", None, "Organic Search"),
        ("google", "cpc", None, None, "Direct"),
        (None, "email", "https://www.bing.com/", None, "Unattributed"),
        (None, None, "https://my_shop.example/a", None, "my_shop.example"),
        (None, None, "https://my-shop.example/a", None, "Unattributed"),
        (None, None, "", None, "Unattributed"),
        (None, "CPC", GOOGLE_REFERRER, None, "Unattributed"),
    ]
    schema = "utm_source string, utm_medium string, referrer string, landing_page_query string, channel string"
    assert (
        tuples(
            make_df(spark, schema, cases).withColumn(
                "channel", channel("my_shop.example")
            )
        )
        == cases
    )


def test_event_names_match_exactly(spark):
    names = [
        "add_to_cart",
        "order_submitted",
        "account_created",
        "Add_To_Cart",
        "add_to_cart ",
        None,
    ]
    assert evaluate_expression(
        spark, lambda name: funnel_position(name, DEFAULTS.funnel_events), names
    ) == [1, 3, 0, 0, 0, 0]
    flags = evaluate_expression(
        spark, lambda name: is_conversion(name, DEFAULTS.conversion_events), names
    )
    assert flags == [False, True, True, False, False, None]


def test_event_lists_can_contain_quotes_or_be_empty(spark):
    assert evaluate_expression(
        spark, lambda name: funnel_position(name, ["a", "it's"]), ["it's"]
    ) == [2]
    assert evaluate_expression(
        spark, lambda name: is_conversion(name, []), ["a", None]
    ) == [False, None]


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    df = make_df(spark, "a long, b string", [(1, "0"), (1, ""), (1, None)])
    keys = [key for (key,) in tuples(df.select(surrogate_key("a", "b")))]
    assert keys[0] == hashlib.md5(b"1-0").hexdigest()
    assert len(set(keys)) == 3


def test_safe_names_are_unique_ignoring_case(spark):
    texts = [
        "a",
        "A",
        " a",
        "a ",
        "",
        None,
        "unnamed",
        "a/b",
        "a_b",
        "選択",
        "x" * 500,
        "x" * 501,
    ]
    names = evaluate_expression(spark, safe_name, texts)
    assert len(set(names)) == len(texts)
    assert all(re.fullmatch("[a-z0-9_]{1,70}", name) for name in names)


def test_url_host(spark):
    urls = [
        "HTTPS://News.Example:80/x",
        "http://a.b?x",
        "file:///tmp",
        "a.b/c",
        "x1://a",
        None,
    ]
    assert evaluate_expression(spark, url_host, urls) == [
        "news.example",
        "a.b",
        None,
        None,
        None,
        None,
    ]


def test_query_parameter_returns_first_exact_match(spark):
    queries = ["?k=1&k=2", "kk=1&k=a=b", "?k&k=", "??k=1", "x=k=1", None]
    assert evaluate_expression(
        spark, lambda query: query_parameter(query, "k"), queries
    ) == ["1", "a=b", "", None, None, None]


def test_url_decoding_leaves_malformed_values_unchanged(spark):
    tokens = [
        "a",
        "+",
        "%",
        "%2",
        "%2B",
        "%C3",
        "%a9",
        "%EF%BF%BD",
        "%F0%9F%98%80",
        "%ED%A0%80",
        "é",
        "%-1",
    ]
    values = ["".join(parts) for parts in itertools.product(tokens, repeat=3)]

    def decode_in_python(value):
        try:
            return (
                value
                if re.search("%(?![0-9a-fA-F]{2})", value)
                else unquote_plus(value, errors="strict")
            )
        except UnicodeDecodeError:
            return value

    assert evaluate_expression(spark, url_decoded, values) == list(
        map(decode_in_python, values)
    )


def test_only_percent_and_underscore_are_special_in_patterns(spark):
    texts = [
        "".join(parts)
        for size in range(4)
        for parts in itertools.product("a\\.\n😀", repeat=size)
    ]
    patterns = [
        "".join(parts)
        for size in range(4)
        for parts in itertools.product("a\\%_😀", repeat=size)
    ]
    patterns += [
        "%".join(parts) for parts in itertools.product(["", "_", "\\", "😀"], repeat=4)
    ] + ["%.%\n%"]
    actual = evaluate_expression(
        spark,
        lambda _: F.array(*(matches_pattern("text", pattern) for pattern in patterns)),
        texts,
    )
    regexes = [
        "".join({"%": ".*", "_": "."}.get(c) or re.escape(c) for c in pattern)
        for pattern in patterns
    ]
    assert actual == [
        [bool(re.fullmatch(regex, text, re.DOTALL)) for regex in regexes]
        for text in texts
    ]


def test_pattern_with_many_wildcards_handles_long_input(spark):
    texts = ["/" * 100_000, "/" * 100_000 + "x"]
    assert evaluate_expression(
        spark, lambda _: matches_pattern("text", "%/%/%/%/%x"), texts
    ) == [False, True]


@pytest.mark.parametrize(
    ("moment", "seconds", "monday"),
    [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), -1, date(1969, 12, 29)),
        (datetime(2024, 1, 1, 0, 0, 0, 999_999), 1_704_067_200, date(2024, 1, 1)),
        (datetime(2024, 3, 10, 2, 30), 1_710_037_800, date(2024, 3, 4)),
        (datetime(9999, 12, 31, 23, 59, 59), 253_402_300_799, date(9999, 12, 27)),
    ],
)
def test_datetime_functions_ignore_session_time_zone(strained, moment, seconds, monday):
    time_col = timestamp(moment)
    origin = datetime(2024, 1, 1)
    columns = (
        epoch_seconds(time_col),
        truncate_to_week(time_col),
        truncate_to_hour(time_col),
        seconds_between(timestamp(origin), time_col),
    )
    hour = moment.replace(minute=0, second=0, microsecond=0)
    assert tuples(strained.range(1).select(*columns)) == [
        (seconds, monday, hour, (moment - origin).total_seconds())
    ]
