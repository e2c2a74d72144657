"""Edge cases of the operators on small rows built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyzone.functions.parse import parse_decimal, parse_int, parse_iso_date
from tidyzone.operators import clean, profile, quality, stats


def _one_segment(spark, values, dtype="int"):
    rows = [(i, 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"id int, seg int, v {dtype}")


def _values(df, col="v"):
    return [r[col] for r in df.orderBy("id").collect()]


def test_plain_outlier_goes_to_mode(spark):
    df = _one_segment(spark, [10, 10, 11, 12, 13, 500])
    b = stats.iqr_bounds(df, "seg", "v", floor=None, bound_type="decimal(20,3)").first()
    assert (b["q1"], b["q3"]) == (10, 13)
    assert (b["lower"], b["upper"]) == (Decimal("5.5"), Decimal("17.5"))
    assert _values(stats.replace_outliers(df, "seg", "v")) == [10, 10, 11, 12, 13, 10]


def test_tied_mode_takes_smallest_and_keeps_rows(spark):
    df = _one_segment(spark, [1, 1, 2, 2, 3, 90])
    out = stats.replace_outliers(df, "seg", "v")
    assert out.count() == 6
    assert _values(out) == [1, 1, 2, 2, 3, 1]


def test_null_segment_is_its_own_segment(spark):
    rows = [(i, None, v) for i, v in enumerate([5, 5, 5, 5, 99])] + [(9, 2, 99)]
    df = spark.createDataFrame(rows, "id int, seg int, v int")
    out = stats.replace_outliers(df, "seg", "v")
    assert out.count() == 6
    assert _values(out) == [5, 5, 5, 5, 5, 99]


def test_nulls_stay_and_never_are_the_mode(spark):
    df = _one_segment(spark, [None, None, None, 7, 7, 8, 9, 400])
    assert _values(stats.replace_outliers(df, "seg", "v")) == [None, None, None, 7, 7, 8, 9, 7]
    mode = stats.segment_mode(df, "seg", "v").first()["mode_value"]
    assert mode == 7


def test_floor_changes_detection_only(spark):
    df = _one_segment(spark, [-1, 1, 2, 8, 9])
    floored = stats.outlier_rows(df, "seg", "v", keep=["id"], floor=0.0)
    assert [r["value"] for r in floored.collect()] == [-1]
    assert _values(stats.replace_outliers(df, "seg", "v", floor=None)) == [-1, 1, 2, 8, 9]


def test_integer_mean_imputation(spark):
    df = _one_segment(spark, [2, 3, None, 0])
    assert _values(stats.impute_mean(df, "seg", "v")) == [2, 3, 3, 3]


def test_decimal_mean_imputation_rounds_half_up(spark):
    df = _one_segment(spark, ["1,00", "1,01", None], "string").withColumn("v", parse_decimal("v"))
    assert _values(stats.impute_mean(df, "seg", "v")) == [Decimal("1.00"), Decimal("1.01"), Decimal("1.01")]


def test_nothing_to_average_stays_null(spark):
    df = _one_segment(spark, [None, 0])
    assert _values(stats.impute_mean(df, "seg", "v")) == [None, None]


def test_half_up_mean_is_exact_for_large_counts(spark):
    # 2,000,001 values whose exact mean is 1.0049999997...: dividing first would round up.
    df = spark.createDataFrame([(Decimal("2009999.99"), 2_000_000)], "total decimal(28,2), n bigint")
    got = df.select(stats.half_up_mean(F.col("total"), F.col("n"), 2).alias("m")).first()["m"]
    assert got == Decimal("1.00")


def test_flag_outliers_false_for_null(spark):
    df = _one_segment(spark, [10, 10, 11, 12, 13, 500, None])
    flags = [r["is_outlier"] for r in stats.flag_outliers(df, "seg", "v").orderBy("id").collect()]
    assert flags == [False, False, False, False, False, True, False]


def test_spellings_of_a_number_share_a_mode(spark):
    df = _one_segment(spark, ["152", "152.0", "7"], "string").withColumn("v", parse_int("v"))
    assert stats.segment_mode(df, "seg", "v").first()["mode_value"] == 152


def test_null_profile_counts_nan_text(spark):
    df = spark.createDataFrame([("NaN",), (None,), ("abc",), ("1",)], "x string")
    row = profile.null_profile({"t": df}).first()
    assert (row["missing_count"], row["missing_pct"]) == (2, Decimal("50.00"))


def test_triplicate_counts_one_group_two_surplus(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(2, None), (2, None), (3, "b")], "k int, v string")
    row = profile.duplicate_count({"t": df}).first()
    assert (row["duplicate_groups"], row["surplus_rows"]) == (2, 3)


def test_blank_to_null_only_single_space(spark):
    df = spark.createDataFrame([(" ",), ("  ",), ("x",), ("",)], "v string")
    assert [r["v"] for r in clean.blank_to_null(df).collect()] == [None, "  ", "x", ""]


def test_first_stray_run_only(spark):
    df = spark.createDataFrame([("$1,5",), ("2,5",), ("-3.0",), (None,)], "v string")
    got = {(r["stray"], r["value_count"]) for r in profile.special_chars({"t": df}, {"t": ["v"]}).collect()}
    assert got == {("$", 1), (",", 1)}


def test_cast_to_int_truncates(spark):
    df = spark.createDataFrame([("2.7",), ("-2.7",), ("x",), (" 12 ",)], "v string")
    assert [r[0] for r in df.select(parse_int("v")).collect()] == [2, -2, None, 12]


def test_iso_dates_only(spark):
    df = spark.createDataFrame([("2021-02-28",), ("2021-02-30",), ("15/03/2018",), ("2021-2-3",)], "v string")
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert [str(x) if x else None for x in got] == ["2021-02-28", None, None, None]


def test_empty_table_keeps_columns_and_reports_nothing(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert clean.drop_empty_columns(df).columns == ["a", "b"]
    assert profile.null_profile({"t": df}).count() == 0
    assert profile.table_shape({"t": df}).first()["row_count"] == 0


def test_drop_empty_columns_keeps_blank_values(spark):
    df = spark.createDataFrame([(1, None, " "), (2, None, None)], "a int, b string, c string")
    assert clean.drop_empty_columns(df).columns == ["a", "c"]


def test_trim_headers_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "` Precio ` int, `a b` int")
    assert clean.trim_headers(df).columns == ["Precio", "a b"]
    clash = spark.createDataFrame([(1, 2)], "`x` int, ` x ` int")
    with pytest.raises(ValueError, match="x"):
        clean.trim_headers(clash)


def test_rename_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "ID int, X int")
    out = clean.rename_columns(df, [("ID", "IdCliente"), ("Fax", "Telefax"), ("X", "Longitud")])
    assert out.columns == ["IdCliente", "Longitud"]


def test_canonicalize_exact_matches_only(spark):
    aliases = {"Capital Norte": ("Cap. Norte", "Capital")}
    df = spark.createDataFrame([("Cap. Norte",), ("capital",), (None,), ("Capital",)], "p string")
    out = [r["p"] for r in clean.canonicalize_values(df, "p", aliases).collect()]
    assert out == ["Capital Norte", "capital", None, "Capital Norte"]


def test_reference_check_counts(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,), (8,)], "k int")
    dim = spark.createDataFrame([(1,), (2,)], "k int")
    row = quality.reference_check(fact, "f", "k", dim, "k").first()
    assert (row["null_rows"], row["orphan_rows"], row["orphan_values"]) == (1, 3, 2)


def test_sale_rules_in_order(spark):
    # Made-up sale lines, one per rule.
    rows = [
        (1, "2021-13-01", "1", "1", 5),
        (2, "2021-01-01", "abc", "1", 5),
        (3, "2021-01-01", "1,5", "0", 5),
        (4, "2021-01-01", "1.5", "2", 7),
        (5, "2021-01-01", " 1.5 ", "2.0", 5),
    ]
    sales = spark.createDataFrame(rows, "IdVenta int, Fecha string, Precio string, Cantidad string, IdProducto int")
    products = spark.createDataFrame([(5,)], "ID_PRODUCTO int")
    got = {r["IdVenta"]: r["reason"] for r in quality.sale_rule_violation(sales, products).collect()}
    assert got == {1: "fecha", 2: "precio", 3: "cantidad", 4: "producto", 5: None}


def test_repair_keeps_row_count_and_order_of_columns(spark):
    df = spark.createDataFrame(
        [(i, i % 3 if i % 7 else None, float(i % 5) if i % 11 else None) for i in range(200)],
        "id int, seg int, v double",
    ).withColumn("v", F.col("v").cast("decimal(18,2)"))
    out = stats.repair_and_impute(df, "seg", repair=["v"], impute=["v"])
    assert out.columns == df.columns
    assert out.count() == 200


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quartiles_of_many_values_match_brute_force(spark, reuse):
    import random

    rnd = random.Random(5)
    rows = [(i, 1, rnd.randint(0, 40000)) for i in range(30000)]
    rows += [(30000 + i, None if i % 2 else 2, rnd.randint(0, 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, seg int, v int")
    # Stages that run again with other partitions must still agree with each other.
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r["seg"]: r for r in stats.column_statistics(df, "seg", ["v"], floor=None).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    groups = {}
    for _, seg, v in rows:
        groups.setdefault(seg, []).append(v)
    for seg, values in groups.items():
        values.sort()
        n = len(values)
        q1 = next(v for i, v in enumerate(values) if 4 * (i + 1) >= n and (i + 1 == n or values[i + 1] != v))
        q3 = next(v for i, v in enumerate(values) if 4 * (i + 1) >= 3 * n and (i + 1 == n or values[i + 1] != v))
        counts = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        mode = min(v for v, c in counts.items() if c == max(counts.values()))
        assert (int(got[seg]["q1"]), int(got[seg]["q3"]), int(got[seg]["mode"]), got[seg]["n"]) == (q1, q3, mode, n)
