"""Identifying columns and undeclared links against brute force; all rows are made up."""

import random
from itertools import combinations

import pytest

from tidyzone.operators import keys
from tidyzone.operators.keys import candidate_keys, find_links


def smallest_keys(columns, rows):
    rows, found = set(rows), []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if any(set(k) <= set(chosen) for k in found):
                continue
            if rows and len({tuple(r[c] for c in chosen) for r in rows}) == len(rows):
                found.append(chosen)
    return {
        (",".join(columns[c] for c in k), sum(any(r[c] is None for c in k) for r in rows)) for k in found
    }


def test_candidate_keys_equal_brute_force(spark):
    rnd = random.Random(1)
    columns = ["a", "b", "c", "d", "e"]
    made = {
        "random": [tuple(rnd.choice([None, 0, 1, 2]) for _ in columns) for _ in range(60)],
        "numbered": [(i, i // 2, i % 2, 1, None) for i in range(30)] * 2,
        "nearly": [(i // 2 if i < 4 else i, i % 2, 5, None, i % 3) for i in range(40)],
        "one row": [(1, None, 1, 1, 1)] * 3,
        "empty": [],
    }
    schema = ", ".join(f"{c} int" for c in columns)
    tables = {name: spark.createDataFrame(rows, schema) for name, rows in made.items()}
    found = candidate_keys(tables).collect()
    for name, rows in made.items():
        assert {tuple(r)[1:] for r in found if r["table_name"] == name} == smallest_keys(columns, rows)
    assert candidate_keys({"empty": tables["empty"]}).count() == 0


def test_keys_of_a_large_table_share_their_shuffles(spark, monkeypatch):
    rnd = random.Random(2)
    columns = ["a", "b", "c", "d", "e", "f"]
    rows = [tuple(rnd.choice([None, *range(n)]) for n in (150, 120, 100, 90, 80, 5)) for _ in range(900)]
    deals, choose = [], keys._common_columns
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    monkeypatch.setattr(keys, "LARGEST_SHARE", 0.1)
    monkeypatch.setattr(keys, "_common_columns", lambda *x: deals.append(choose(*x)) or deals[-1])
    found = candidate_keys({"large": spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))}).collect()
    expected = smallest_keys(columns, rows)
    assert {tuple(r)[1:] for r in found} == expected
    assert 0 < len(deals) < len(expected)


@pytest.fixture
def shop(spark):
    sales = [(i, i % 20 if i % 50 else 99, f"b{i % 4}", None, 1) for i in range(400)] * 2
    return {
        "sales": spark.createDataFrame(sales, "id long, product long, branch string, nothing long, line long"),
        "products": spark.createDataFrame([(i, str(i)) for i in range(20)], "number long, label string"),
        "branches": spark.createDataFrame([(f"b{i}", i) for i in range(5)], "name string, rank long"),
        "empty": spark.createDataFrame([], "number long, product long"),
    }


def test_links_are_found_from_values(shop):
    found = {tuple(r) for r in find_links(shop).collect()}
    # Branch ranks and line numbers are also numbers of branches or products.
    assert found == {
        ("sales", "product", "products", "number", 784, 16),
        ("sales", "branch", "branches", "name", 800, 0),
        ("sales", "line", "branches", "rank", 800, 0),
        ("branches", "rank", "products", "number", 5, 0),
    }
