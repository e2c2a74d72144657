"""Models over the curated tables: type prediction, quantity imputation, revenue forecast,
location clustering and expense anomaly scores.

Everything trains and scores on executors: MLlib estimators where a standard model fits,
otherwise grouped aggregations whose partial results combine map-side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ---- product type from its description -----------------------------------------------


def type_model(labelled: DataFrame, text: str = "_text", label: str = "_label"):
    """Multinomial naive Bayes over the words of ``text``, predicting ``label``.

    Words are hashed, so a vocabulary of any size is learnt in bounded memory.
    """
    stages = [
        RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"\s+", toLowercase=False),
        HashingTF(inputCol="_words", outputCol="_features"),
        StringIndexer(inputCol=label, outputCol="_y", handleInvalid="skip"),
        NaiveBayes(featuresCol="_features", labelCol="_y", predictionCol="_pred", smoothing=1.0),
    ]
    fitted = Pipeline(stages=stages).fit(labelled)
    labels = fitted.stages[2].labels
    # Scoring needs no label column, so it skips the label indexer.
    scorer = PipelineModel(stages=[fitted.stages[0], fitted.stages[1], fitted.stages[3]])
    return scorer, IndexToString(inputCol="_pred", outputCol="_predicted", labels=labels)


def _product_text(products: DataFrame) -> DataFrame:
    return products.select(
        "IdProducto",
        F.upper(F.trim(F.coalesce(F.col("Concepto"), F.lit("")))).alias("_text"),
        F.upper(F.col("Tipo")).alias("_label"),
    )


def predict_product_type(products: DataFrame) -> DataFrame:
    """``IdProducto, predicted_tipo`` for products without a type, learned from the others.

    Types are compared in upper case; words are the upper-cased, trimmed description
    split on spaces.
    """
    rows = _product_text(products)
    labelled = rows.where(F.col("_label").isNotNull())
    model, to_text = type_model(labelled)
    unlabelled = rows.where(F.col("_label").isNull())
    scored = to_text.transform(model.transform(unlabelled))
    return scored.select("IdProducto", F.col("_predicted").alias("predicted_tipo"))


def type_holdout_accuracy(products: DataFrame, seed: int = 42, train_share: float = 0.8) -> float:
    """Accuracy on a seeded hold-out share of the labelled products."""
    labelled = _product_text(products).where(F.col("_label").isNotNull())
    train, test = labelled.randomSplit([train_share, 1 - train_share], seed)
    model, to_text = type_model(train)
    scored = to_text.transform(model.transform(test))
    row = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_predicted") == F.col("_label")).alias("hit")
    ).first()
    return row["hit"] / row["n"] if row["n"] else float("nan")


# ---- quantity imputation ---------------------------------------------------------------


PRICE_STEPS = 4  # price bands for each doubling


class QuantityModel:
    """The middle of the quantities to expect for a product, channel, branch and price.

    How often each quantity was sold of the product is the starting point, and every other
    feature makes quantities likelier that are more frequent with it than overall.  Rare products
    and feature values are drawn towards all sales, as if they had ``weight`` sales like these.
    The median of the result has the smallest expected absolute error.

    Every table has one row per feature value, with its distinct quantities and their counts.
    """

    FEATURES = ("IdCanal", "IdSucursal", "_band")

    def __init__(self, weight: float = 50.0):
        self.weight = weight

    @staticmethod
    def _banded(rows: DataFrame) -> DataFrame:
        price = F.when(F.col("Precio") > 0, F.col("Precio").cast("double"))
        return rows.withColumn("_band", F.floor(F.log2(price) * PRICE_STEPS))

    def fit(self, labelled: DataFrame) -> "QuantityModel":
        sold = self._banded(labelled).where(F.col("Cantidad") > 0)

        def counts(feature: str) -> DataFrame:
            each = sold.groupBy(feature, "Cantidad").agg(F.count("*").cast("double").alias("n"))
            entries = F.map_from_entries(F.collect_list(F.struct("Cantidad", "n")))
            return each.groupBy(F.col(feature).alias(f"_key{feature}")).agg(entries.alias(f"_n{feature}"))

        self.counts = {feature: counts(feature) for feature in ("IdProducto", *self.FEATURES)}
        overall = sold.groupBy("Cantidad").agg(F.count("*").alias("n")).orderBy("Cantidad").collect()
        total = sum(r["n"] for r in overall)
        self.shares = {r["Cantidad"]: r["n"] / total for r in overall}
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``predicted_cantidad``, which is 1 if there was nothing to learn from."""
        if not self.shares:
            return rows.withColumn("predicted_cantidad", F.lit(1))
        found = self._banded(rows)
        for feature, counts in self.counts.items():
            found = found.join(counts, found[feature].eqNullSafe(counts[f"_key{feature}"]), "left")
        known = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(share).alias("share")) for q, share in self.shares.items()])

        def seen(feature: str, quantity: Column) -> Column:
            return F.coalesce(F.try_element_at(f"_n{feature}", quantity), F.lit(0.0))

        def likelihood(x: Column) -> Column:
            found = seen("IdProducto", x["q"]) + x["share"] * self.weight
            for feature in self.FEATURES:
                # Leaves out what is the same for all quantities.
                found = found * (seen(feature, x["q"]) / x["share"] + self.weight)
            return F.struct(x["q"].alias("q"), found.alias("p"))

        def step(state: Column, x: Column) -> Column:
            so_far = state["so_far"] + x["p"]
            here = F.when(so_far * 2 >= F.col("_all"), x["q"])
            return F.struct(so_far.alias("so_far"), F.coalesce(state["q"], here).alias("q"))

        found = found.withColumn("_likely", F.transform(known, likelihood))
        found = found.withColumn("_all", F.aggregate("_likely", F.lit(0.0), lambda total, x: total + x["p"]))
        start = F.struct(F.lit(0.0).alias("so_far"), F.lit(None).cast("int").alias("q"))
        middle = F.aggregate("_likely", start, step, lambda state: state["q"])
        return found.select(*rows.columns, middle.alias("predicted_cantidad"))


def impute_quantity_model(repaired_sales: DataFrame) -> DataFrame:
    """``IdVenta, predicted_cantidad`` for sale lines with NULL or zero quantity."""
    missing = repaired_sales.where(F.col("Cantidad").isNull() | (F.col("Cantidad") == 0))
    return QuantityModel().fit(repaired_sales).predict(missing).select("IdVenta", "predicted_cantidad")


# ---- monthly revenue forecast ----------------------------------------------------------


def forecast_monthly(series: DataFrame, key: str, horizon: int = 3) -> DataFrame:
    """Per ``key``: a least-squares line through (month index, revenue), extended over the
    ``horizon`` months after the last one of all keys.  Fitting needs only five sums per key.

    ``series`` has ``key, month, revenue``.  Output: ``key, month, forecast_revenue,
    months_used``; keys with one month repeat their level, and no forecast is below 0.
    """
    t = ((F.year("month") - 2000) * 12 + F.month("month")).cast("double")
    y = F.col("revenue").cast("double")
    sums = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(t).alias("st"),
        F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"),
        F.sum(t * y).alias("sty"),
        F.max("month").alias("last"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    ahead = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    latest = F.max("last").over(Window.partitionBy("h"))
    month = F.add_months(latest, F.col("h"))
    t_future = ((F.year(month) - 2000) * 12 + F.month(month)).cast("double")
    return ahead.select(
        key,
        month.alias("month"),
        F.greatest(F.col("intercept") + F.col("slope") * t_future, F.lit(0.0)).alias("forecast_revenue"),
        F.col("n").alias("months_used"),
    )


# ---- customer location clusters --------------------------------------------------------


def cluster_locations(points: DataFrame, id_col: str, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means (k-means|| start) on latitude and longitude; ``id, cluster`` and the centre."""
    located = points.where(
        F.col("Latitud").isNotNull()
        & F.col("Longitud").isNotNull()
        & ~((F.col("Latitud") == 0) & (F.col("Longitud") == 0))
    )
    features = VectorAssembler(inputCols=["Latitud", "Longitud"], outputCol="_xy").transform(located)
    model = KMeans(k=k, seed=seed, featuresCol="_xy", predictionCol="cluster", maxIter=50).fit(features)
    centres = model.clusterCenters()
    centre_rows = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, centre_lat double, centre_lon double",
    )
    assigned = model.transform(features).select(id_col, "Latitud", "Longitud", F.col("cluster").cast("int"))
    return assigned.join(F.broadcast(centre_rows), "cluster").select(
        id_col, "cluster", "Latitud", "Longitud", "centre_lat", "centre_lon"
    )


# ---- expense anomaly scores ------------------------------------------------------------


def expense_anomaly_scores(expenses: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Robust z-score of each expense within its (branch, type, calendar quarter) group.

    score = |Monto - median| / (1.4826 * MAD), with the median and the median absolute
    deviation from mergeable quantile sketches (bounded memory per group).  Groups with
    MAD 0 score by distance in units of 1% of the median instead.  ``is_anomaly`` marks
    scores above ``threshold``.  An expense without an amount has no score and is no anomaly.
    """
    keys = ["IdSucursal", "IdTipoGasto", "_season"]
    rows = expenses.withColumn("_season", F.quarter("Fecha"))
    x = F.col("Monto").cast("double")
    med = rows.groupBy(*keys).agg(F.percentile_approx(x, 0.5, accuracy).alias("_median"))
    with_med = rows.join(med.withColumnsRenamed({k: f"_m_{k}" for k in keys}),
                         [rows[k].eqNullSafe(F.col(f"_m_{k}")) for k in keys], "left")
    dev = F.abs(x - F.col("_median"))
    mad = with_med.groupBy(*keys).agg(F.percentile_approx(dev, 0.5, accuracy).alias("_mad"))
    scored = with_med.drop(*[f"_m_{k}" for k in keys]).join(
        mad.withColumnsRenamed({k: f"_d_{k}" for k in keys}),
        [with_med[k].eqNullSafe(F.col(f"_d_{k}")) for k in keys],
        "left",
    )
    scale = F.when(F.col("_mad") > 0, F.col("_mad") * 1.4826).otherwise(
        F.greatest(F.abs(F.col("_median")) * 0.01, F.lit(1e-9))
    )
    score = F.abs(x - F.col("_median")) / scale
    return scored.select(
        "IdGasto",
        "IdSucursal",
        "IdTipoGasto",
        "Fecha",
        "Monto",
        F.col("_median").alias("expected_monto"),
        F.when(x.isNotNull(), score).alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )
