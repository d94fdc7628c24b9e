"""Selecting values by rank against sorting."""

import random

import pytest

from orderlens.operators import ranking


@pytest.mark.parametrize("parts", [3, ranking.PARTS])
def test_values_at_ranks(spark, monkeypatch, parts):
    monkeypatch.setattr(ranking, "PARTS", parts)
    rng = random.Random(2)
    values = {"a": [rng.randint(-5000, 10 ** 12) for _ in range(80)], "b": [7] * 30, "c": [rng.randint(-3, 3) for _ in range(99)]}
    rows = [(key, v, own.count(v)) for key, own in values.items() for v in set(own)]
    ranks = {key: [0, 1, len(own) // 3, len(own) - 1] for key, own in values.items()}
    found = ranking.values_at_ranks(spark.createDataFrame(rows, "key string, value long, weight long"), ranks)
    assert found == {(key, rank): sorted(values[key])[rank] for key in values for rank in ranks[key]}
