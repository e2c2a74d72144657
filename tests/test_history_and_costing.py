"""Stored versions, first-in first-out costs and product pairs; all rows are made up."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest

from tidyzone.operators.baskets import frequent_pairs
from tidyzone.operators.fifo import fifo_profit_month
from tidyzone.plans import history

DAYS = [dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1)]
COLUMNS = "id long, name string, age int"


def lists():
    rnd = random.Random(2)
    people = [(i, rnd.choice(["ana", "", None]), rnd.choice([30, None])) for i in range(40)]
    for _ in DAYS:
        people = [(i, name, rnd.choice([age, 31]) if rnd.random() < 0.3 else age) for i, name, age in people]
        yield [p for p in people if rnd.random() < 0.8]


def test_every_loaded_list_can_be_rebuilt(spark, tmp_path):
    root, loaded = str(tmp_path), dict(zip(DAYS, lists()))
    for day, rows in loaded.items():
        history.apply_load(spark, root, spark.createDataFrame(rows, COLUMNS), day)
    versions = history.history(spark, root)
    found = sorted(map(tuple, versions.collect()), key=repr)
    for day, rows in loaded.items():
        assert sorted(map(tuple, history.as_of(versions, day).collect()), key=repr) == sorted(rows, key=repr)
    # An unchanged row doesn't start a new version.
    for row in {r[:3] for r in found}:
        spans = sorted(r[3:] for r in found if r[:3] == row)
        assert all(a[1] is not None and a[1] < b[0] for a, b in zip(spans, spans[1:]))
    latest = spark.createDataFrame(loaded[DAYS[-1]], COLUMNS)
    for again in (DAYS[-1], dt.date(2025, 1, 1)):
        history.apply_load(spark, root, latest, again)
        assert sorted(map(tuple, history.history(spark, root).collect()), key=repr) == found
    with pytest.raises(ValueError, match="already loaded"):
        history.apply_load(spark, root, latest, DAYS[0])


def test_a_stopped_load_is_invisible_and_an_empty_list_ends_all(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(ValueError, match="no complete load"):
        history.history(spark, root)
    one = spark.createDataFrame([(1, "ana", 30)], COLUMNS)
    history.apply_load(spark, root, one, DAYS[0])
    # Files of a load that never reached the log.
    one.withColumns({"valid_from": one["age"]}).write.parquet(f"{root}/versions/{DAYS[1]}")
    assert history.history(spark, root).count() == 1
    history.apply_load(spark, root, one.limit(0), DAYS[1])
    history.apply_load(spark, root, one.limit(0), DAYS[2])
    history.apply_load(spark, root, one, DAYS[3])
    found = sorted(tuple(r)[3:] for r in history.history(spark, root).collect())
    assert found == [(DAYS[0], DAYS[1]), (DAYS[3], None)]


def unit_by_unit(sales, purchases):
    found = {}
    usable = lambda r: None not in r[1:4] and r[4] is not None and r[4] > 0
    for product in {r[1] for r in sales if usable(r)}:
        lots = sorted((r[2], r[0], r[3], r[4]) for r in purchases if usable(r) and r[1] == product)
        costs = iter([price for _, _, price, units in lots for _ in range(units)])
        for _, _, day, price, units in sorted((r for r in sales if usable(r) and r[1] == product), key=lambda r: r[2]):
            month = found.setdefault((product, day.replace(day=1)), [0, Decimal(0), Decimal(0), 0])
            taken = [next(costs, None) for _ in range(units)]
            month[0] += units
            month[1] += price * units
            month[2] += sum(c for c in taken if c is not None)
            month[3] += taken.count(None)
    return {k: (*m, None if m[3] else m[1] - m[2]) for k, m in found.items()}


def test_fifo_equals_unit_by_unit_matching(spark):
    rnd = random.Random(4)

    def rows(n, most):
        for i in range(n):
            product = rnd.choice([1, 1, 1, 1, 2, 3, None])  # one very busy product
            day = rnd.choice([None, *(dt.date(2022, m, d) for m in (1, 2, 3) for d in (1, 1, 2, 28))])
            yield i, product, day, rnd.choice([None, Decimal("1.25"), Decimal("3.10")]), rnd.randint(-1, most)

    sales, purchases = list(rows(500, 4)), list(rows(300, 6))
    sales += [(900, 4, DAYS[0], Decimal(5), 2)]  # never bought
    types = "Fecha date, Precio decimal(18,2), Cantidad int"
    sold = spark.createDataFrame(sales, f"IdVenta long, IdProducto long, {types}").repartition(3)
    bought = spark.createDataFrame(purchases, f"IdCompra long, IdProducto long, {types}").repartition(3)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in fifo_profit_month(sold, bought).collect()}
    assert found == unit_by_unit(sales, purchases)
    assert fifo_profit_month(sold.limit(0), bought).count() == 0


def test_frequent_pairs_equal_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 80), int(rnd.paretovariate(0.6))) for _ in range(1500)]
    rows += [(500, p) for p in range(400)]  # bought everything
    rows += [(None, 1), (3, None), rows[0]]
    baskets = {}
    for customer, product in rows:
        if customer is not None and product is not None:
            baskets.setdefault(customer, set()).add(product)
    both, single = {}, {}
    for basket in baskets.values():
        for product in basket:
            single[product] = single.get(product, 0) + 1
        for pair in combinations(sorted(basket), 2):
            both[pair] = both.get(pair, 0) + 1
    n = len(baskets)
    want = {(*p, k): k * n / (single[p[0]] * single[p[1]]) for p, k in both.items() if 100 * k >= 10 * n}
    table = spark.createDataFrame(rows, "c long, p long")
    found = {tuple(r)[:3]: r.lift for r in frequent_pairs(table, "c", "p", 10).collect()}
    assert want and found == pytest.approx(want)
