"""Text expressions on hand-worked inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.channels import referrer_site, sales_channel
from orderlens.functions.lexicon import all_matches, first_match
from orderlens.functions.parsing import local_timestamp, parse_integer, parse_money
from orderlens.functions.text import normalize_title, strip_suffix, trim_whitespace


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("raw, clean", [
    ("[SALE] rose  QUARTZ bracelet (8mm)", "Rose Quartz Bracelet"),
    ("*NEW* tiger's eye ring", "Tiger's Eye Ring"),
    ("a (b [c] d) e", "A D E"),
    ("jade (unclosed", "Jade"),
    ("a(b*c", "Ac"),
    ("blue-green 8MM", "Blue-green 8mm"),
    ("[all]", ""),
    ("  (Restock)  Moon   teapot ]", "Moon Teapot"),
])
def test_normalize_title(spark, raw, clean):
    assert apply(spark, normalize_title, [raw]) == [clean]


def test_normalize_title_keeps_null(spark):
    assert apply(spark, normalize_title, [None]) == [None]


@pytest.mark.parametrize("url, site", [
    ("android-app://com.mailio.android/", "mailio"),
    ("https://blog.tealeaf.example/", "blog"),
    ("https://sg.search.lookup.example/", None),
    ("google.com", None),
    ("http://localhost/x", None),
    (None, None),
    ("https://WWW.FindWise.Example/?q=a.b", "findwise"),
    ("https://l.instagram.com/?u=x", "instagram"),
])
def test_referrer_site(spark, url, site):
    assert apply(spark, referrer_site, [url]) == [site]


def test_sales_channel(spark):
    tags = ["shopee", "Instagram, vip", " SHOPEE, instagram ", None, "vip"]
    assert apply(spark, sales_channel, tags) == ["Shopee", "Instagram", "Shopee", "Shopify", "Shopify"]


def test_strip_suffix_keeps_the_space(spark):
    got = apply(spark, strip_suffix, ["Jar (Not found on Shopify)", "Jar", None, "(not found on shopify)"])
    assert got == ["Jar ", "Jar", None, "(not found on shopify)"]


def test_trim_whitespace_is_unicode_aware(spark):
    got = apply(spark, trim_whitespace, ["\t a b  \n", "\u00a0 ", None, "\u200bx "])
    assert got == ["a b", "", None, "\u200bx"]


def test_lexicon_order_decides(spark):
    df = spark.createDataFrame([("moss agate ring",), ("jade earring",), (None,)], "t string")
    got = df.select(first_match(F.col("t"), ["agate", "moss agate"]).alias("a"),
                    all_matches(F.col("t"), ["earring", "ring"]).alias("b")).collect()
    assert [r["a"] for r in got] == ["agate", "others", "others"]
    assert [r["b"] for r in got] == [["ring"], ["earring", "ring"], []]


def test_money_and_integers(spark):
    values = [" 45.00\t", "103.9", "12.345", "abc", None, "4500000139895.0", "12"]
    assert apply(spark, parse_money, values) == [
        Decimal("45.00"), Decimal("103.90"), Decimal("12.35"), None, None, Decimal("4500000139895.00"),
        Decimal("12.00")]
    assert apply(spark, parse_integer, values) == [None, None, None, None, None, 4500000139895, 12]


def test_offset_timestamps_become_shop_local(spark):
    texts = ["2022-03-01T00:30:00+08:00", "2022-02-28T16:30:00Z", "2022-03-01T00:30:00", "not a date", None]
    got = apply(spark, lambda c: local_timestamp(c, F.lit(480)), texts)
    local = dt.datetime(2022, 3, 1, 0, 30)
    assert got == [local, local, local, None, None]
