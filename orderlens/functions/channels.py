"""Sales channel and referring-site labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered (substring of lower-cased tags, channel) rules; the first hit wins.
DEFAULT_CHANNEL_RULES = (("shopee", "Shopee"), ("instagram", "Instagram"))
DEFAULT_CHANNEL = "Shopify"

# URL pieces that never name a referrer by themselves.
REFERRER_STOP_LABELS = (
    "www", "m", "l", "com", "org", "r", "sg", "lm", "live", "ee", "mail",
    "captcha", "search", "com/",
)


def sales_channel(tags: Column, rules: Sequence[tuple[str, str]] = DEFAULT_CHANNEL_RULES,
                  default: str = DEFAULT_CHANNEL) -> Column:
    """Channel implied by free-text tags; null tags give the default."""
    lowered = F.lower(tags)
    expr = None
    for needle, label in rules:
        cond = F.coalesce(lowered.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def referrer_site(url: Column, stop_labels: Sequence[str] = REFERRER_STOP_LABELS) -> Column:
    """Short site label from a referring URL, lower case.

    The text after the first ``//`` is split on dots; the candidates are the
    first piece, then the second piece cut at its first ``/``. The first
    candidate that is not a stop label wins. URLs without ``//`` or without a
    dot after it give null, as do URLs whose candidates are all stop labels.
    """
    lowered = F.lower(url)
    pos = F.instr(lowered, "//")
    rest = F.substr(lowered, pos + F.lit(2))
    pieces = F.split(rest, r"\.")
    first = F.get(pieces, 0)
    second = F.substring_index(F.get(pieces, 1), "/", 1)
    stops = F.array(*[F.lit(s) for s in stop_labels])
    usable = (pos > 0) & rest.contains(".")
    return (
        F.when(~usable | url.isNull(), F.lit(None).cast("string"))
        .when(~F.array_contains(stops, first), first)
        .when(~F.array_contains(stops, second), second)
        .otherwise(F.lit(None).cast("string"))
    )
