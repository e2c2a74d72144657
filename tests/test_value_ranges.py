"""Ranges for exact running counts; all prices are made up."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from tidyzone.operators.stats import running_counts, value_ranges


@pytest.fixture(scope="module")
def prices():
    rnd = random.Random(3)
    near = {Decimal(rnd.randrange(90_000, 130_000)) / 100 for _ in range(4000)}
    return [*near, Decimal("0"), Decimal("-7.5"), Decimal("-0.01"), Decimal("0.02"), Decimal("999999999999.99")]


def test_an_extreme_price_leaves_the_others_spread(spark, prices):
    table = spark.createDataFrame([(1, p) for p in prices], "seg long, v decimal(18,2)")
    sizes = Counter(r["_slice"] for r in value_ranges(table, ["seg"], "v").collect())
    assert max(sizes.values()) < 0.02 * len(prices)


def test_running_counts_are_exact(spark, prices):
    rnd = random.Random(4)
    rows = [(seg, p, rnd.randint(1, 9)) for seg in (1, None) for p in prices]
    found = running_counts(spark.createDataFrame(rows, "seg long, v decimal(18,2), n long"), ["seg"], "v", "n")
    got = {(r["seg"], r["v"]): (r["_cum"], r["_tot"]) for r in found.collect()}
    for seg in (1, None):
        mine, so_far = sorted((v, n) for s, v, n in rows if s == seg), 0
        total = sum(n for _, n in mine)
        for v, n in mine:
            so_far += n
            assert got[seg, v] == (so_far, total)
