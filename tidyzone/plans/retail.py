"""The retail lake: eleven table specs, and the jobs that clean them into the curated zone.

Raw tables hold mixed-case source headers, ``bigint`` identifiers and raw text elsewhere.
The specs below give each table its warehouse names and types; the cleaning of every table
is the same spec-driven chain (:func:`clean_table`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.operators import clean, stats
from tidyzone.plans.spec import SpellingList, TableSpec
from tidyzone.session import fresh_folder
from tidyzone.sources import parquet_zone

# Canonical provinces and the exact spellings that mean them.  Matching is exact: case,
# accents, Unicode form and spaces all count.  Accented letters in the Río Manso entry
# are escapes, so the composed i-acute (\u00ed) and the decomposed i + combining acute
# (i\u0301) stay visibly distinct.
PROVINCE_ALIASES: dict[str, tuple[str, ...]] = {
    "Valle Alto": ("Valle Alto ", " Valle Alto", "VALLE ALTO", "Pcia. Valle Alto", "V. Alto"),
    "Costa Serena": ("Costa  Serena", "COSTA SERENA", "Cta. Serena"),
    "Sierra Grande": ("Sierra Grnade", "sierra grande", "Sierra Grande "),
    "Llanos del Sur": ("Llanos Del Sur", "Llanos d/Sur"),
    "R\u00edo Manso": ("Rio Manso", "RIO MANSO", "R\u00edo  Manso", "Ri\u0301o Manso"),
    "Puerto Claro": ("Pto. Claro", "Pto Claro", "Puerto Claro "),
    "Capital Norte": ("Cap. Norte", "CapNorte", "Cdad. Capital Norte", "Capital"),
}

VENTA = TableSpec(
    name="venta",
    warehouse_name="venta",
    columns=(
        ("IdVenta", "bigint"),
        ("Fecha", "date"),
        ("FechaEntrega", "date"),
        ("IdCanal", "bigint"),
        ("IdCliente", "bigint"),
        ("IdSucursal", "bigint"),
        ("IdEmpleado", "bigint"),
        ("IdProducto", "bigint"),
        ("Precio", "decimal"),
        ("Cantidad", "int"),
    ),
    renames=(("Fecha_Entrega", "FechaEntrega"),),
    dedup=True,
    segment="IdProducto",
    repair=("Precio", "Cantidad"),
    impute=("Cantidad", "Precio"),
)

COMPRA = TableSpec(
    name="compra",
    warehouse_name="compra",
    columns=(
        ("IdCompra", "bigint"),
        ("Fecha", "date"),
        ("IdProducto", "bigint"),
        ("Cantidad", "int"),
        ("Precio", "decimal"),
        ("IdProveedor", "bigint"),
    ),
    dedup=True,
    key=("IdCompra",),
)

GASTO = TableSpec(
    name="gasto",
    warehouse_name="gasto",
    columns=(
        ("IdGasto", "bigint"),
        ("IdSucursal", "bigint"),
        ("IdTipoGasto", "bigint"),
        ("Fecha", "date"),
        ("Monto", "decimal"),
    ),
    dedup=True,
    partition_by="IdTipoGasto",
    key=("IdGasto",),
)

CLIENTE = TableSpec(
    name="cliente",
    warehouse_name="cliente",
    columns=(
        ("IdCliente", "bigint"),
        ("Provincia", "string"),
        ("NombreCompleto", "string"),
        ("Domicilio", "string"),
        ("Telefono", "string"),
        ("Edad", "int"),
        ("Localidad", "string"),
        ("Longitud", "double"),
        ("Latitud", "double"),
    ),
    renames=(
        ("ID", "IdCliente"),
        ("Nombre_y_Apellido", "NombreCompleto"),
        ("X", "Longitud"),
        ("Y", "Latitud"),
    ),
    drop_empty=True,
    blanks=True,
    aliases=(("Provincia", "provinces"),),
    key=("IdCliente",),
)

PRODUCTO = TableSpec(
    name="producto",
    warehouse_name="producto",
    columns=(
        ("IdProducto", "bigint"),
        ("Concepto", "string"),
        ("Tipo", "string"),
        ("Precio", "decimal"),
    ),
    renames=(("ID_PRODUCTO", "IdProducto"),),
    blanks=True,
    partition_by="Tipo",
    key=("IdProducto",),
)

EMPLEADO = TableSpec(
    name="empleado",
    warehouse_name="empleado",
    columns=(
        ("IdEmpleado", "bigint"),
        ("Apellido", "string"),
        ("Nombre", "string"),
        ("Sucursal", "string"),
        ("Sector", "string"),
        ("Cargo", "string"),
        ("Salario", "decimal"),
    ),
    renames=(("ID_empleado", "IdEmpleado"),),
    dedup=True,
)

SUCURSAL = TableSpec(
    name="sucursal",
    warehouse_name="sucursal",
    columns=(
        ("IdSucursal", "bigint"),
        ("Sucursal", "string"),
        ("Direccion", "string"),
        ("Localidad", "string"),
        ("Provincia", "string"),
        ("Latitud", "double"),
        ("Longitud", "double"),
    ),
    renames=(("ID", "IdSucursal"),),
    aliases=(("Provincia", "provinces"),),
    trim_upper=("Localidad",),
    key=("IdSucursal",),
)

PROVEEDOR = TableSpec(
    name="proveedor",
    warehouse_name="proveedor",
    columns=(
        ("IdProveedor", "bigint"),
        ("Nombre", "string"),
        ("Direccion", "string"),
        ("Ciudad", "string"),
        ("Provincia", "string"),
        ("Pais", "string"),
        ("Localidad", "string"),
    ),
    renames=(
        ("IDProveedor", "IdProveedor"),
        ("Address", "Direccion"),
        ("City", "Ciudad"),
        ("State", "Provincia"),
        ("Country", "Pais"),
        ("departamen", "Localidad"),
    ),
    blanks=True,
    key=("IdProveedor",),
)

CALENDARIO = TableSpec(
    name="calendario",
    warehouse_name="calendario",
    columns=(
        ("IdFecha", "bigint"),
        ("Fecha", "date"),
        ("Anio", "int"),
        ("Mes", "int"),
        ("Dia", "int"),
        ("Trimestre", "int"),
        ("Semana", "int"),
        ("DiaNombre", "string"),
        ("MesNombre", "string"),
    ),
    renames=(
        ("fecha", "Fecha"),
        ("anio", "Anio"),
        ("mes", "Mes"),
        ("dia", "Dia"),
        ("trimestre", "Trimestre"),
        ("semana", "Semana"),
        ("dia_nombre", "DiaNombre"),
        ("mes_nombre", "MesNombre"),
    ),
    key=("IdFecha",),
)

CANALDEVENTA = TableSpec(
    name="canaldeventa",
    warehouse_name="canal_venta",
    columns=(("IdCanalVenta", "bigint"), ("Descripcion", "string")),
    renames=(("CODIGO", "IdCanalVenta"), ("DESCRIPCION", "Descripcion")),
    key=("IdCanalVenta",),
)

TIPOSDEGASTO = TableSpec(
    name="tiposdegasto",
    warehouse_name="tipo_gasto",
    columns=(("IdTipoGasto", "bigint"), ("Descripcion", "string"), ("MontoAproximado", "int")),
    renames=(("Monto_Aproximado", "MontoAproximado"),),
    key=("IdTipoGasto",),
)

RETAIL_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        VENTA,
        COMPRA,
        GASTO,
        CLIENTE,
        PRODUCTO,
        EMPLEADO,
        SUCURSAL,
        PROVEEDOR,
        TIPOSDEGASTO,
        CANALDEVENTA,
        CALENDARIO,
    )
}
RAW_TABLES: tuple[str, ...] = tuple(RETAIL_SPECS)

ALIAS_SETS: Mapping[str, Mapping[str, tuple[str, ...]]] = {"provinces": PROVINCE_ALIASES}
Spellings = Mapping[str, Mapping[str, tuple[str, ...]]] | Sequence[SpellingList]


def clean_table(
    raw: DataFrame,
    spec: TableSpec,
    repair_and_impute: bool = True,
    spellings: Spellings = ALIAS_SETS,
) -> DataFrame:
    """Turn one raw table into its curated form, as ``spec`` describes (no I/O).

    Exact repeats are removed on the raw text, before anything is parsed; repair runs
    before imputation so outliers do not pull the means.

    ``spellings`` holds, under the name that the spec gives it, each list of canonical values
    and what else they are written as.  Or it is a sequence of :class:`SpellingList` for any text
    columns, applied in order, each to what earlier ones made, in place of the spec's own lists.
    """
    df = clean.trim_headers(raw)
    if spec.drop_empty:
        protect = [old for old, new in spec.renames if new in spec.column_names]
        protect += [c for c in spec.column_names if c in df.columns]
        df = clean.drop_empty_columns(df, protect=protect)
    if spec.dedup:
        df = clean.dedup_rows(df)
    df = clean.rename_columns(df, spec.renames)
    if spec.blanks:
        df = clean.blank_to_null(df)
    if isinstance(spellings, Mapping):
        for column, alias_set in spec.aliases:
            df = clean.canonicalize_values(df, column, spellings[alias_set])
    else:
        for own in spellings:
            if own.table == spec.name:
                df = clean.canonicalize_values(df, own.column, {own.canonical: own.spellings})
    if spec.trim_upper:
        df = clean.trim_upper(df, spec.trim_upper)
    df = clean.cast_schema(df, spec.types)
    if repair_and_impute and (spec.repair or spec.impute):
        # Segments are entries of a dimension, far fewer than the rows that refer to them.
        df = stats.repair_and_impute(
            df, spec.segment, repair=spec.repair, impute=spec.impute, floor=None, few_segments=True
        )
    extra = [c for c in df.columns if c not in spec.column_names]
    return df.select(*spec.column_names, *extra)


def read_raw(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """One raw table: ``<raw_root>/<name>.parquet`` (a file or folder), or else the table
    folder ``<raw_root>/<name>`` as the ingest job writes it."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(f"{raw_root}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{raw_root}/{name}")


def clean_and_write(
    spark: SparkSession,
    raw_root: str,
    name: str,
    curated_root: str | None = None,
    spellings: Spellings = ALIAS_SETS,
) -> DataFrame:
    """Clean one raw table, overwrite its curated folder, and return the curated rows."""
    spec = RETAIL_SPECS[name]
    curated_root = curated_root or fresh_folder(spark, "curated")
    cleaned = clean_table(read_raw(spark, raw_root, name), spec, spellings=spellings)
    return parquet_zone.write_curated(spark, cleaned, curated_root, spec)


def curated(
    spark: SparkSession, raw_root: str, name: str, curated_root: str | None = None
) -> DataFrame:
    """A curated table: read from ``curated_root`` when given, else cleaned from raw."""
    spec = RETAIL_SPECS[name]
    if curated_root:
        return parquet_zone.read_table(spark, f"{curated_root}/{name}", spec)
    return clean_table(read_raw(spark, raw_root, name), spec)


def clean_job(
    spark: SparkSession,
    raw_root: str,
    curated_root: str | None = None,
    parallel: int = 4,
    spellings: Spellings = ALIAS_SETS,
) -> DataFrame:
    """Clean all eleven raw tables into ``curated_root`` (one folder per table).

    Returns one row per table: its name, the curated folder and its row count as read back.
    Each table is written with an overwrite, so a rerun after a stop replaces partial
    output instead of appending to it.  Up to ``parallel`` tables are written as
    concurrent Spark jobs, so the small dimensions share the cluster with the large facts
    instead of waiting for them.
    """
    from concurrent.futures import ThreadPoolExecutor

    curated_root = curated_root or fresh_folder(spark, "curated")
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = list(
            pool.map(lambda n: (n, clean_and_write(spark, raw_root, n, curated_root, spellings)), RETAIL_SPECS)
        )
    results = []
    for name, back in written:
        results.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(f"{curated_root}/{name}").alias("path"),
                "row_count",
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def listed_values(spark: SparkSession, curated_root: str, lists: Sequence[SpellingList]) -> DataFrame:
    """``table_name, column_name, value, row_count``: what the columns named by spelling lists hold
    in a written curated zone, NULL included."""
    frames = []
    for table, column in dict.fromkeys((own.table, own.column) for own in lists):
        rows = parquet_zone.read_table(spark, f"{curated_root}/{table}", RETAIL_SPECS[table])
        counts = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))
        frames.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count"))
    return reduce(DataFrame.unionByName, frames)


def _clean_one(name: str):
    def run(spark: SparkSession, raw_root: str, curated_root: str | None = None) -> DataFrame:
        return clean_and_write(spark, raw_root, name, curated_root)

    run.__name__ = f"clean_{name}"
    run.__doc__ = (
        f"Clean the raw ``{name}`` table by its spec, overwrite ``<curated_root>/{name}`` "
        "with Snappy Parquet, and return the curated rows read back."
    )
    return run


clean_venta = _clean_one("venta")
clean_compra = _clean_one("compra")
clean_gasto = _clean_one("gasto")
clean_cliente = _clean_one("cliente")
clean_producto = _clean_one("producto")
clean_empleado = _clean_one("empleado")
clean_sucursal = _clean_one("sucursal")
clean_proveedor = _clean_one("proveedor")
clean_calendario = _clean_one("calendario")
clean_canaldeventa = _clean_one("canaldeventa")
clean_tiposdegasto = _clean_one("tiposdegasto")
