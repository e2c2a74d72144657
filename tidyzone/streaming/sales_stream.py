"""Structured Streaming loads of raw sale files.

Sources are folders where raw sale files (Parquet, raw ``venta`` columns) arrive.  The
schema is fixed up front, never inferred per file.  Every query keeps a checkpoint, so a
restart resumes after the last committed micro-batch: file sinks record committed files
in their metadata log, and ``foreachBatch`` sinks write each batch to a folder named by
its batch id, which a replayed batch simply overwrites.  ``run`` drains what is
available (``availableNow``) and stops; the same queries run continuously with any other
trigger.

State: exact whole-row deduplication must remember every distinct row it has seen, so it
keeps a 256-bit hash of the raw row instead of the row itself.  For very large state set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider before the first
run (it cannot change for an existing checkpoint).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyzone.functions.parse import parse_decimal, parse_int, parse_iso_date
from tidyzone.operators import stats

RAW_SALES_SCHEMA = (
    "IdVenta bigint, Fecha string, Fecha_Entrega string, IdCanal bigint, IdCliente bigint, "
    "IdSucursal bigint, IdEmpleado bigint, IdProducto bigint, Precio string, Cantidad string"
)
RAW_COLUMNS = [c.split()[0] for c in RAW_SALES_SCHEMA.split(", ")]


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Raw sale files arriving under ``source`` (any depth), with the fixed raw schema."""
    return (
        spark.readStream.schema(RAW_SALES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def row_key(columns: list[str]) -> F.Column:
    """A 256-bit hash of the whole raw row; equal rows (NULLs equal) share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def typed_sales(raw: DataFrame) -> DataFrame:
    """Raw sale lines typed: ISO dates, prices and quantities trimmed with commas as dots."""
    return raw.select(
        "IdVenta",
        parse_iso_date("Fecha").alias("Fecha"),
        parse_iso_date("Fecha_Entrega").alias("Fecha_Entrega"),
        "IdCanal",
        "IdCliente",
        "IdSucursal",
        "IdEmpleado",
        "IdProducto",
        parse_decimal("Precio").alias("Precio"),
        parse_int("Cantidad").alias("Cantidad"),
    )


def distinct_raw_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once across all micro-batches (state: one hash per row)."""
    return raw.withColumn("_row_key", row_key(RAW_COLUMNS)).dropDuplicates(["_row_key"]).drop("_row_key")


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_sales(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Typed, exactly-deduplicated sale lines streamed into a Parquet sink; returns the sink."""
    typed = typed_sales(distinct_raw_rows(read_sales_stream(spark, source)))
    q = _file_sink(typed, sink, checkpoint, available_now)
    if available_now:
        run(q)
    return spark.read.parquet(sink)


def dedup_by_id(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """The first arriving row of each IdVenta, raw columns unchanged; later ones dropped."""
    first = read_sales_stream(spark, source).dropDuplicates(["IdVenta"])
    q = _file_sink(first, sink, checkpoint, available_now)
    if available_now:
        run(q)
    return spark.read.parquet(sink)


def _versioned_batches(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def latest_versions(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an update log written batch by batch."""
    log = spark.read.parquet(sink)
    newest = F.max("batch").over(Window.partitionBy(*keys))
    latest = log.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest"))
    return latest.drop("batch", "_newest")


def daily_branch_revenue(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Revenue and sale lines per branch and day, updated every micro-batch.

    Exact repeats count once; late lines still count (no watermark: a day's total stays
    open).  Each batch writes the groups it changed under ``<sink>/batch=<id>``; the
    current table is the newest version of every group.
    """
    typed = typed_sales(distinct_raw_rows(read_sales_stream(spark, source)))
    counted = typed.where(
        F.col("Fecha").isNotNull() & F.col("Precio").isNotNull() & F.col("Cantidad").isNotNull()
    )
    totals = counted.groupBy("IdSucursal", "Fecha").agg(
        F.sum(F.col("Precio") * F.col("Cantidad")).cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("sale_lines"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_versioned_batches(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        run(q)
    return latest_versions(spark, sink, ["IdSucursal", "Fecha"]).select(
        "IdSucursal", "Fecha", "revenue", "sale_lines"
    )


def late_window_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    watermark: str = "7 days",
    available_now: bool = True,
) -> DataFrame:
    """Sale lines per day of ``Fecha`` in event time, with a watermark.

    A day's count is emitted once the watermark passes the day's end and never changes
    after; lines older than the watermark when they arrive are dropped, which bounds the
    state to the days still open.
    """
    typed = typed_sales(read_sales_stream(spark, source)).where(F.col("Fecha").isNotNull())
    events = typed.withColumn("event_time", F.col("Fecha").cast("timestamp"))
    counts = (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("sale_lines"))
        .select(F.to_date(F.col("window.start")).alias("day"), "sale_lines")
    )
    q = _file_sink(counts, sink, checkpoint, available_now)
    if available_now:
        run(q)
    return spark.read.parquet(sink)


def price_alerts(
    spark: SparkSession,
    history: DataFrame,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame:
    """Alerts for streamed sale lines priced strictly outside their product's bounds.

    Bounds per product (exact quartiles, k = 1.5, lower floored at 0, NULL product a
    segment) are computed once from ``history`` (raw sale lines) before the stream
    starts; a product without history raises no alert.  The bounds are a small table
    joined to every micro-batch.
    """
    prices = history.select("IdProducto", parse_decimal("Precio").alias("Precio"))
    bounds = stats.iqr_bounds(prices, "IdProducto", "Precio", floor=0.0).select(
        F.col("IdProducto").alias("_p"), "lower", "upper"
    )
    bounds = bounds.persist()
    bounds.count()
    stream = read_sales_stream(spark, source).select(
        "IdVenta", "IdProducto", parse_decimal("Precio").alias("value")
    ).where(F.col("value").isNotNull())
    joined = stream.join(bounds, stream["IdProducto"].eqNullSafe(bounds["_p"]), "inner")
    alerts = joined.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "IdVenta", "IdProducto", "value", "lower", "upper"
    )
    q = _file_sink(alerts, sink, checkpoint, available_now)
    if available_now:
        run(q)
        bounds.unpersist()
    return spark.read.parquet(sink)


def quarantine_stream(
    spark: SparkSession,
    products: DataFrame,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Apply the sale load rules to arriving files: accepted lines to ``<sink>/accepted``,
    broken ones with their first broken rule to ``<sink>/quarantine``.

    The product list is a static table joined to every micro-batch.  Each batch writes
    both outputs under its batch id, so a replayed batch overwrites its own files and
    never duplicates rows.  Returns both outputs read back.
    """
    from tidyzone.operators.quality import sale_rule_violation

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = sale_rule_violation(batch, products).persist()
        checked.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(
            f"{sink}/accepted/batch={batch_id}"
        )
        checked.where("reason IS NOT NULL").select(
            "IdVenta", "reason", "Fecha", "Precio", "Cantidad", "IdProducto"
        ).write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")
        checked.unpersist()

    writer = (
        read_sales_stream(spark, source)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        run(q)
    accepted = spark.read.schema(RAW_SALES_SCHEMA + ", batch bigint").parquet(f"{sink}/accepted")
    quarantined = spark.read.parquet(f"{sink}/quarantine")
    return accepted.drop("batch"), quarantined.drop("batch")
