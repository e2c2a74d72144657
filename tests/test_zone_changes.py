"""Changes between two curated zones, on rows made up for the test."""

from tidyzone.plans import maintenance, retail
from tidyzone.sources.parquet_zone import write_table


def test_added_removed_and_changed_rows(spark, tmp_path):
    rows = {
        "before": {"canaldeventa": [(1, "a"), (2, "b"), (3, None)], "venta": [1, 1, 2]},
        "after": {"canaldeventa": [(1, "a"), (2, "c"), (4, "d"), (5, "e")], "venta": [1, 2, 2, 2]},
    }
    for zone, tables in rows.items():
        for name, spec in retail.RETAIL_SPECS.items():
            values = tables.get(name, [])
            # Only ids of sales are given, the other columns are NULL.
            full = [v if isinstance(v, tuple) else (v, *[None] * (len(spec.column_names) - 1)) for v in values]
            schema = ", ".join(f"{c} {spec.spark_type(c)}" for c in spec.column_names)
            write_table(spark.createDataFrame(full, schema), f"{tmp_path}/{zone}/{name}")
    found = maintenance.zone_changes(spark, f"{tmp_path}/before", f"{tmp_path}/after").collect()
    got = {r["table_name"]: tuple(r)[1:] for r in found}
    assert got.pop("canaldeventa") == (3, 4, 2, 1, 1)
    assert got.pop("venta") == (3, 4, 2, 1, 0)
    assert set(got.values()) == {(0, 0, 0, 0, 0)} and len(got) == len(retail.RETAIL_SPECS) - 2
    back = maintenance.zone_changes(spark, f"{tmp_path}/after", f"{tmp_path}/before").collect()
    assert {tuple(r)[1:] for r in back} == {(4, 3, 1, 2, 1), (4, 3, 1, 2, 0), (0, 0, 0, 0, 0)}
