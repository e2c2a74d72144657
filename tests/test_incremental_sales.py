"""Sales added in batches against cleaning everything at once; all sales are made up."""

import random

import pytest

from tidyzone.plans import incremental, retail

SCHEMA = (
    "IdVenta long, Fecha string, Fecha_Entrega string, IdCanal long, IdCliente long, IdSucursal long, "
    "IdEmpleado long, IdProducto long, Precio string, Cantidad string"
)


def sale(rnd, number, products):
    price, units = rnd.choice(["10", "11,5", "12", "900", None, "0"]), rnd.choice(["1", "2", "3", "70", None, "0"])
    return (number, rnd.choice(["2023-01-05", None]), None, 1, number % 7, 1, None, rnd.choice(products), price, units)


def test_batches_equal_one_clean_run(spark, tmp_path):
    rnd, root = random.Random(6), str(tmp_path)
    with pytest.raises(ValueError, match="no complete batch"):
        incremental.curated_sales(spark, root)
    batches = [[sale(rnd, 100 * b + i, p) for i in range(60)] for b, p in enumerate([[1, 2, 3, None], [2, None], [3, 4]])]
    batches[2] += batches[0][:20] + batches[2][:5]
    received, before = [], {}
    for number, rows in enumerate([*batches, batches[2]], 1):
        incremental.add_sales(spark, root, spark.createDataFrame(rows, SCHEMA), number)
        received += rows
        whole = retail.clean_table(spark.createDataFrame(received, SCHEMA), retail.VENTA)
        found = incremental.curated_sales(spark, root).collect()
        assert sorted((tuple(r)[:-1] for r in found), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
        now = {r["IdVenta"]: (tuple(r)[:-1], r["batch"]) for r in found}
        for key, (values, batch) in now.items():
            same = key in before and before[key][0] == values
            assert batch == (before[key][1] if same else number)
        before = now


def test_stored_sales_are_cleaned_where_they_are(spark, tmp_path, monkeypatch):
    rnd, cleaned, clean = random.Random(7), [], incremental.clean_table
    monkeypatch.setattr(incremental, "clean_table", lambda *x: cleaned.append(clean(*x)) or cleaned[-1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for number in (1, 2):
            rows = [sale(rnd, 100 * number + i, [1, 2]) for i in range(20)]
            incremental.add_sales(spark, str(tmp_path), spark.createDataFrame(rows, SCHEMA), number)
            plan = cleaned[-1]._jdf.queryExecution().executedPlan().toString()
            outer = [line for line in plan.splitlines() if "LeftOuter" in line]
            assert outer and all("BroadcastHashJoin" in line for line in outer)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
