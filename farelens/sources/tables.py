"""Reading the input tables from a folder of Parquet tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
The same functions accept any path Spark can read (local, HDFS, object store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..schemas import conform

TRANSACTIONS_TABLE = "c_transacciones"
CATALOGUE_TABLE = "catalogo_rutas"
COMPANIES_TABLE = "eots"
ASSOCIATIONS_TABLE = "gremios"
CATALOGUE_SHEET_TABLE = "hoja_catalogo"
REGULARITY_TABLE = "promedio_diario_operacion"
REGULARITY_BACKUP_TABLE = "promedio_diario_operacion_backup"
SERVICES_TABLE = "servicios_diarios"
STOPS_TABLE = "paradas"
ROUTE_STOPS_TABLE = "paradas_ruta"
ARRIVALS_TABLE = "llegadas_paradas"
HOLIDAYS_TABLE = "feriados"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark is configured for."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def distinct_partition_values(spark: SparkSession, path: str, column: str) -> set:
    """Values of partition ``column`` present in the Parquet dataset at ``path``.

    A missing or still empty dataset has none. Only the partition column is
    read, so this costs a file listing, not a data scan.
    """
    from pyspark.errors import AnalysisException
    if not path_exists(spark, path):
        return set()
    try:
        rows = spark.read.parquet(path).select(column).distinct().collect()
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return set()
        raise
    return {r[column] for r in rows}


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare transactions under the declared schema; extra columns pass through.

    Raises :class:`farelens.schemas.SchemaError` when a required column is
    missing or has an incompatible type. Values are returned as stored.
    """
    return conform(read_table(spark, tables_dir, TRANSACTIONS_TABLE), schemas.TRANSACTIONS)


def write_partitioned_transactions(taps: DataFrame, path: str) -> None:
    """Store a transaction feed partitioned by event date (``dia_evento``).

    Jobs that filter on event time then read only the folders of the dates
    they need. Rows are rebalanced by date before writing, so adaptive
    execution splits a date holding a large share of the rows into several
    files instead of one oversized task, and each file is sorted by route and
    device, which tightens Parquet statistics for route and device filters.
    """
    from pyspark.sql import functions as F
    (taps.withColumn(schemas.EVENT_DAY, F.to_date("fechahoraevento"))
     .hint("rebalance", schemas.EVENT_DAY)
     .sortWithinPartitions(schemas.EVENT_DAY, "idrutaestacion", "idsam")
     .write.mode("overwrite").partitionBy(schemas.EVENT_DAY).parquet(path))


def read_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, CATALOGUE_TABLE), schemas.CATALOGUE)


def read_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, COMPANIES_TABLE), schemas.COMPANIES)


def read_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, ASSOCIATIONS_TABLE), schemas.ASSOCIATIONS)


def read_stored_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, REGULARITY_TABLE), schemas.REGULARITY)
