"""Queries without expected-result SQL, checked against brute-force computations, held-out
accuracy or the laws they promise, on the sf0.01 tables."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from tidyzone.operators import approx, geo, graph, merge
from tidyzone.plans import advanced, quality_reports, raw_reports, retail, sales_reports, warehouse


def test_column_names_and_schema(spark, sf01):
    rows = raw_reports.schema_report(spark, sf01).collect()
    con = duckdb.connect()
    for table in retail.RAW_TABLES:
        cols = con.execute(f"DESCRIBE SELECT * FROM '{sf01}/{table}.parquet'").fetchall()
        mine = sorted((r["position"], r["column_name"], r["data_type"]) for r in rows if r["table_name"] == table)
        expected = [(i + 1, c[0], {"VARCHAR": "string", "BIGINT": "bigint"}[c[1]]) for i, c in enumerate(cols)]
        assert mine == expected


def test_profile_job_agrees_with_single_reports(spark, sf01):
    report = {(r["table_name"], r["column_name"], r["metric"]): r["value"]
              for r in advanced.profile_job(spark, sf01).collect()}
    for r in raw_reports.table_shape(spark, sf01).collect():
        assert report[(r["table_name"], None, "row_count")] == r["row_count"]
        assert report[(r["table_name"], None, "column_count")] == r["column_count"]
    for r in raw_reports.duplicate_count(spark, sf01).collect():
        assert report[(r["table_name"], None, "surplus_rows")] == r["surplus_rows"]
    for r in raw_reports.distinct_counts(spark, sf01).collect():
        assert report[(r["table_name"], r["column_name"], "distinct_count")] == r["distinct_count"]
    assert sum(1 for k in report if k[2] == "null_count") == 70


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_entity_resolution_equals_union_find(spark, sf01):
    got = {r["ID"]: r["group_id"] for r in advanced.customer_entity_resolution(spark, sf01).collect()}
    rows = spark.read.parquet(f"{sf01}/cliente.parquet").collect()
    by_key = defaultdict(list)
    for r in rows:
        phone = (r["Telefono"] or "").strip(" ")
        if phone:
            by_key[("p", phone)].append(r["ID"])
        street = (r["Domicilio"] or "").strip(" ").lower()
        place = r["Localidad"]
        if street and place is not None:
            by_key[("a", street, place.strip(" ").lower())].append(r["ID"])
    pairs = [(ids[0], other) for ids in by_key.values() for other in ids[1:]]
    expected = _components(pairs, [r["ID"] for r in rows])
    assert got == expected
    assert sum(1 for k, v in got.items() if k != v) > 0


def test_connected_components_chain(spark):
    # Made-up chain 5-4-3-2-1 plus an isolated node.
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "id int")
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (4, 5), (3, 4), (2, 3), (1, 2)], "src int, dst int")
    got = {r["id"]: r["group_id"] for r in graph.connected_components(nodes, "id", edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6}


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def test_nearest_branch_equals_brute_force(spark, sf01):
    got = {r["IdCliente"]: (r["IdSucursal"], r["distance_km"]) for r in advanced.nearest_branch_per_customer(spark, sf01).collect()}
    customers = retail.curated(spark, sf01, "cliente").collect()
    branches = [b for b in retail.curated(spark, sf01, "sucursal").collect() if b["Latitud"] is not None and b["Longitud"] is not None]
    n = 0
    for c in customers:
        if c["Latitud"] is None or c["Longitud"] is None or (c["Latitud"] == 0 and c["Longitud"] == 0):
            assert c["IdCliente"] not in got
            continue
        best = min((_haversine(c["Latitud"], c["Longitud"], b["Latitud"], b["Longitud"]), b["IdSucursal"]) for b in branches)
        assert got[c["IdCliente"]][0] == best[1]
        assert math.isclose(got[c["IdCliente"]][1], best[0], rel_tol=1e-9)
        n += 1
    assert n == len(got)


def test_nearest_site_anywhere_on_the_globe(spark):
    # Made-up sites and points, including points near the antimeridian and a pole.
    import random

    rnd = random.Random(3)
    sites = [(i, rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(60)]
    sites += [(100, 10.0, 179.9), (101, 85.0, 0.0), (102, 85.0, 0.0)]
    points = [(i, rnd.uniform(-70, 70), rnd.uniform(-180, 180)) for i in range(300)]
    points += [(1000, 10.0, -179.95), (1001, 89.0, 120.0), (1002, 85.0, 0.0), (1003, None, 1.0)]
    s = spark.createDataFrame(sites, "sid int, Latitud double, Longitud double")
    p = spark.createDataFrame([*points, points[0]], "pid int, Latitud double, Longitud double")
    rows = geo.nearest_site(p, s, "pid", "sid").collect()
    assert len(rows) == len(points) + 1
    got = {r["pid"]: r["sid"] for r in rows}
    for pid, lat, lon in points[:-1]:
        assert got[pid] == min((_haversine(lat, lon, y, x), sid) for sid, y, x in sites)[1]
    assert got[1000] == 100 and got[1002] == 101 and got[1003] is None
    none = geo.nearest_site(p, s.where("false"), "pid", "sid")
    assert none.where("sid IS NULL").count() == len(points) + 1


def test_heavy_hitters_exact(spark, sf01):
    got = {r["IdProducto"]: r["lines_estimate"] for r in advanced.heavy_hitter_products(spark, sf01).collect()}
    ids = [r["IdProducto"] for r in spark.read.parquet(f"{sf01}/venta.parquet").select("IdProducto").collect()]
    counts = Counter(i for i in ids if i is not None)
    n = sum(counts.values())
    assert set(got) == {k for k, c in counts.items() if c >= 0.01 * n}
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * n


def test_approx_quartiles_rank_error(spark, sf01):
    got = {r["IdProducto"]: r for r in advanced.approx_quartiles_by_product(spark, sf01).collect()}
    exact = {r["IdProducto"]: r for r in raw_reports.iqr_bounds(spark, sf01).collect()}
    prices = defaultdict(list)
    for r in raw_reports._sales_prices(spark, sf01).collect():
        if r["Precio"] is not None:
            prices[r["IdProducto"]].append(r["Precio"])
    assert set(got) == set(exact)
    for k, r in got.items():
        values = sorted(prices[k])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.25, "q1"), (0.75, "q3")):
            exact_rank = values.index(exact[k][name])
            ranks = [i for i, v in enumerate(values) if v == r[name]]
            assert ranks, (k, name)
            assert min(abs(i - exact_rank) for i in ranks) <= max(1.0, 0.001 * n) + 1e-9 or r[name] == exact[k][name]


def test_sample_is_reproducible_and_proportional(spark, sf01):
    a = advanced.stratified_sample_venta(spark, sf01, seed=7)
    b = advanced.stratified_sample_venta(spark, sf01.rstrip("/") + "/", seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    distinct = spark.read.parquet(f"{sf01}/venta.parquet").dropDuplicates()
    big = distinct.groupBy("IdProducto").count().orderBy("count", ascending=False).first()
    kept = a.where(a["IdProducto"] == big["IdProducto"]).count()
    assert abs(kept - 0.01 * big["count"]) <= 0.5 * 0.01 * big["count"]
    assert a.count() == a.dropDuplicates().count()


def test_bernoulli_sample_rate_on_many_rows(spark):
    df = spark.range(200_000).withColumnRenamed("id", "k")
    kept = approx.bernoulli_sample(df, 0.01, 11).count()
    assert abs(kept - 2000) < 200


def test_approx_distinct_within_ten_percent(spark, sf01):
    est = {(r["IdSucursal"], r["month"]): r["customers_estimate"]
           for r in sales_reports.approx_distinct_customers_month(spark, sf01).collect()}
    from tidyzone.operators.sales import counted_sales, month_of

    sales = counted_sales(retail.curated(spark, sf01, "venta")).where("IdCliente IS NOT NULL")
    from pyspark.sql import functions as F

    exact = {(r["IdSucursal"], r["month"]): r["c"] for r in
             sales.groupBy("IdSucursal", month_of("Fecha").alias("month"))
             .agg(F.count_distinct("IdCliente").alias("c")).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.1 * v


def test_product_type_holdout_accuracy(spark, sf01):
    from tidyzone.operators import learn

    acc = learn.type_holdout_accuracy(retail.curated(spark, sf01, "producto"), seed=42)
    assert acc >= 0.85
    predicted = advanced.predict_product_type(spark, sf01)
    untyped = retail.curated(spark, sf01, "producto").where("Tipo IS NULL").count()
    assert predicted.count() == untyped
    labels = {r[0] for r in retail.curated(spark, sf01, "producto").where("Tipo IS NOT NULL").selectExpr("upper(Tipo)").collect()}
    assert {r["predicted_tipo"] for r in predicted.collect()} <= labels


def test_quantity_model_beats_product_mean(spark, sf01):
    from pyspark.sql import functions as F

    from tidyzone.operators import learn, stats

    spec = retail.RETAIL_SPECS["venta"]
    repaired = retail.clean_table(
        retail.read_raw(spark, sf01, "venta"), type(spec)(**{**spec.__dict__, "impute": ()})
    )
    labelled = repaired.where(F.col("Cantidad").isNotNull() & (F.col("Cantidad") != 0))
    train, test = labelled.randomSplit([0.8, 0.2], 42)
    model = learn.QuantityModel().fit(train)
    pred = model.predict(test).select("IdVenta", "IdProducto", "Cantidad", "predicted_cantidad")
    means = train.groupBy("IdProducto").agg(
        stats.half_up_mean(F.sum("Cantidad"), F.count("Cantidad"), 0).cast("int").alias("base")
    )
    joined = pred.join(means, "IdProducto", "left")
    row = joined.agg(
        F.avg(F.abs(F.col("predicted_cantidad") - F.col("Cantidad"))).alias("model"),
        F.avg(F.abs(F.coalesce("base", "predicted_cantidad") - F.col("Cantidad"))).alias("baseline"),
    ).first()
    assert row["model"] <= row["baseline"]


@pytest.mark.parametrize("feature", ["IdProducto", "IdCanal", "IdSucursal", "Precio"])
def test_quantity_model_learns_from_every_feature(spark, feature):
    from tidyzone.operators import learn

    names = ["IdProducto", "IdCanal", "IdSucursal", "Precio"]
    # Made-up sales: one feature alone decides between 2 and 5 units.
    rows = [tuple((100 if i % 2 else 1) if n == feature else 7 for n in names) + (5 if i % 2 else 2,) for i in range(400)]
    sales = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names) + ", Cantidad int")
    found = learn.QuantityModel().fit(sales).predict(sales)
    assert found.where("predicted_cantidad != Cantidad").count() == 0
    nothing = learn.QuantityModel().fit(sales.limit(0)).predict(sales.limit(1))
    assert nothing.first()["predicted_cantidad"] == 1


def test_merge_law_and_conflicts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c")], "k int, v string")
    # Made-up batch: key 2 updated, key 4 inserted, key 5 in conflict.
    batch = spark.createDataFrame([(2, "B"), (2, "B"), (4, "d"), (5, "x"), (5, "y")], "k int, v string")
    merged, rejects = merge.merge_by_key(target, batch, "k")
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    assert sorted(map(tuple, rejects.collect())) == [(5, "x"), (5, "y")]
    again, _ = merge.merge_by_key(merged, batch, "k")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_repair_until_stable_reaches_a_fixed_point(spark, sf01):
    from pyspark.sql import functions as F

    from tidyzone.operators import stats

    out = raw_reports.repair_outliers_until_stable(spark, sf01)
    assert out.count() == raw_reports.dedup_rows(spark, sf01).count()
    assert out.select("passes").distinct().count() == 1
    prices = out.select("IdVenta", "IdProducto", "Precio")
    st = stats.column_statistics(prices, "IdProducto", ["Precio"], floor=None).select(
        "IdProducto", "lower", "upper", "mode"
    )
    joined = stats.join_segment_stats(prices, st, "IdProducto")
    outside = joined.where((F.col("Precio") < F.col("lower")) | (F.col("Precio") > F.col("upper")))
    # Another pass would change nothing: every price still outside equals its segment's
    # mode, which is itself outside the bounds.
    assert outside.where(F.col("Precio") != F.col("mode")).count() == 0


def repaired_by_passes(prices):
    """Final prices of one product and the passes that changed any, one pass after another."""
    passes = 0
    while True:
        known = sorted(p for p in prices if p is not None)
        q1, q3 = known[-(-len(known) // 4) - 1], known[-(-len(known) * 3 // 4) - 1]
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        mode = min(set(known), key=lambda p: (-known.count(p), p))
        after = [mode if p is not None and not low <= p <= high else p for p in prices]
        if after == prices:
            return prices, passes
        prices, passes = after, passes + 1


def test_repair_until_stable_equals_single_passes_also_when_there_are_many(spark, tmp_path):
    # Made-up sales: every pass over product 1 brings the next prices outside its bounds.
    made = {
        1: [100] * 10 + [100 + round(1.1**i) for i in range(40)],
        2: [5, 5, 5, 6, 7, 90, None],
        None: [0, 0, 0, 50, 51, 52, 53, 900],
        4: [None, 8],
    }
    rows = [(1000 * n + i, k, None if p is None else str(p), "1") for n, (k, ps) in enumerate(made.items()) for i, p in enumerate(ps)]
    sales = spark.createDataFrame(rows, "IdVenta long, IdProducto long, Precio string, Cantidad string")
    sales.write.parquet(f"{tmp_path}/venta.parquet")
    single = {k: repaired_by_passes(ps) for k, ps in made.items()}
    passes = max(n for _, n in single.values())
    assert passes >= 8
    expected = {1000 * n + i: (k, p, passes) for n, k in enumerate(made) for i, p in enumerate(single[k][0])}
    found = raw_reports.repair_outliers_until_stable(spark, str(tmp_path)).collect()
    assert {r["IdVenta"]: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)


def test_written_zone_is_published_without_cleaning(spark, sf001, tmp_path):
    zone = str(tmp_path / "zone")
    own = {"provinces": {"North": ("Valle Alto",)}}
    retail.clean_job(spark, sf001, zone, spellings=own).collect()
    # The raw folder does not exist, so nothing can be cleaned again.
    published = warehouse.publish_job(spark, str(tmp_path / "none"), zone)
    assert published.count() == len(retail.RETAIL_SPECS)
    provinces = {r[0] for r in spark.table("retail_dw.cliente").select("Provincia").distinct().collect()}
    assert "North" in provinces and "Valle Alto" not in provinces


def test_warehouse_reads_back(spark, sf01):
    published = {r["table_name"]: r["row_count"] for r in warehouse.publish_job(spark, sf01).collect()}
    assert published["venta"] == retail.curated(spark, sf01, "venta").count()
    assert published["gasto"] == retail.curated(spark, sf01, "gasto").count()
    assert published["producto"] == 900
    per_type = warehouse.partitioned_producto(spark, sf01)
    assert per_type.agg({"products": "sum"}).first()[0] == 900
    assert per_type.where("Tipo IS NULL").count() == 1
    plan = spark.table("retail_dw.producto").where("Tipo = 'AUDIO'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Tipo" in plan
    branches = warehouse.external_sucursal(spark, sf01)
    assert branches.count() == 40 and branches.columns == retail.SUCURSAL.column_names


def test_ranked_reports_keep_ties(spark):
    from tidyzone.operators import sales as ops

    # Made-up sales: two sellers and two products share the second place, three the fourth.
    units = [9, 7, 7, 5, 4, 4, 4, 1]
    rows = [(1, i, i, "2023-01-01", 10, n) for i, n in enumerate(units)]
    sales = spark.createDataFrame(rows, "IdSucursal int, IdEmpleado int, IdProducto int, day string, p int, Cantidad int")
    sales = sales.selectExpr("*", "date(day) AS Fecha", "CAST(p AS decimal(18,2)) AS Precio")
    products = spark.createDataFrame([(i, "A", f"p{i}") for i in range(8)], "IdProducto int, Tipo string, Concepto string")
    sellers = {r["IdEmpleado"]: r["rank"] for r in ops.employee_sales_rank(sales).collect()}
    assert sellers == {0: 1, 1: 2, 2: 2, 3: 3}
    best = {r["IdProducto"]: r["rank"] for r in ops.top_products_per_type(sales, products).collect()}
    assert best == {0: 1, 1: 2, 2: 2, 3: 4, 4: 5, 5: 5, 6: 5}


def test_curated_profile_counts_curated_rows(spark, sf001, tmp_path):
    report = {(r["table_name"], r["column_name"], r["metric"]): r["value"]
              for r in advanced.curated_profile(spark, sf001, str(tmp_path / "zone")).collect()}
    for name in retail.RAW_TABLES:
        assert report[(name, None, "row_count")] == retail.curated(spark, sf001, name).count()
    assert ("cliente", "col10", "null_count") not in report
    for (table, column, metric), value in report.items():
        if metric == "distinct_count":
            assert value <= report[(table, None, "row_count")]


def test_reports_read_a_written_curated_zone(spark, sf001, tmp_path):
    zone = str(tmp_path / "curated")
    retail.clean_job(spark, sf001, zone).collect()
    for name in ("revenue_by_branch_month", "sales_by_weekday", "supplier_spend_year"):
        report = getattr(sales_reports, name)
        from_zone, from_raw = report(spark, sf001, zone), report(spark, sf001)
        assert from_zone.count() == from_raw.count()
        assert from_zone.exceptAll(from_raw).count() == 0


def test_forecast_matches_least_squares(spark, sf001):
    import numpy as np

    from tidyzone.operators.sales import revenue_by_branch_month

    monthly = revenue_by_branch_month(retail.curated(spark, sf001, "venta")).where("IdSucursal IS NOT NULL")
    series = defaultdict(list)
    for r in monthly.collect():
        series[r["IdSucursal"]].append(((r["month"].year - 2000) * 12 + r["month"].month, float(r["revenue"])))
    latest = max(t for points in series.values() for t, _ in points)
    got = advanced.forecast_branch_revenue(spark, sf001).collect()
    assert len(got) == 3 * len(series)
    for r in got:
        points = series[r["IdSucursal"]]
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points])
        slope, intercept = np.polyfit(t, y, 1) if len(points) > 1 else (0.0, y.mean())
        tf = (r["month"].year - 2000) * 12 + r["month"].month
        assert math.isclose(r["forecast_revenue"], max(0, intercept + slope * tf), rel_tol=1e-6, abs_tol=1e-3)
        assert latest < tf <= latest + 3


def test_clusters_assign_points_to_nearest_centre(spark, sf001):
    rows = advanced.cluster_customer_locations(spark, sf001).collect()
    centres = {r["cluster"]: (r["centre_lat"], r["centre_lon"]) for r in rows}
    assert len(centres) == 8
    for r in rows:
        d = {c: (r["Latitud"] - a) ** 2 + (r["Longitud"] - b) ** 2 for c, (a, b) in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9


def test_anomaly_scores_match_robust_z(spark, sf001):
    rows = advanced.expense_anomaly_score(spark, sf001).collect()
    assert len(rows) == retail.curated(spark, sf001, "gasto").count()
    unknown = [r for r in rows if r["Monto"] is None]
    assert unknown and all(r["score"] is None and r["is_anomaly"] is False for r in unknown)
    groups = defaultdict(list)
    for r in rows:
        if r["Monto"] is None:
            continue
        groups[(r["IdSucursal"], r["IdTipoGasto"], (r["Fecha"].month - 1) // 3 + 1 if r["Fecha"] else None)].append(r)

    def lower_median(values):
        values = sorted(values)
        return values[max(0, math.ceil(0.5 * len(values)) - 1)]

    for members in groups.values():
        xs = [float(m["Monto"]) for m in members]
        med = lower_median(xs)
        mad = lower_median([abs(x - med) for x in xs])
        for m in members:
            assert math.isclose(m["expected_monto"], med, rel_tol=1e-9)
            scale = mad * 1.4826 if mad > 0 else max(abs(med) * 0.01, 1e-9)
            assert math.isclose(m["score"], abs(float(m["Monto"]) - med) / scale, rel_tol=1e-6)
            assert m["is_anomaly"] == (m["score"] > 3.5)


def test_raw_zone_folders_written_by_ingest_are_readable(spark, sf001, tmp_path):
    from tidyzone.sources import parquet_zone

    zone = str(tmp_path / "raw")
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in retail.RAW_TABLES}
    parquet_zone.csv_to_parquet(tables, zone)
    assert retail.read_raw(spark, zone, "venta").count() == tables["venta"].count()
    from_zone = raw_reports.iqr_bounds(spark, zone)
    assert from_zone.exceptAll(raw_reports.iqr_bounds(spark, sf001)).count() == 0
