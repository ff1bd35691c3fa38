"""Declared schemas of the input tables and checks applied on entry.

Column names follow the source system, so existing tables fit unchanged.
Every column is nullable; the checks verify presence and type, not content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TRANSACTION_FIELDS = [
    ("idsam", T.StringType()),            # validator security module: one bus
    ("consecutivoevento", T.LongType()),  # event counter of that device
    ("serialmediopago", T.StringType()),  # card serial
    ("fechahoraevento", T.TimestampNTZType()),  # device wall-clock time
    ("idproducto", T.StringType()),       # fare product code
    ("identidad", T.StringType()),        # entity code
    ("iddispositivo", T.StringType()),    # terminal id
    ("montoevento", T.DecimalType(18, 2)),
    ("tipoevento", T.IntegerType()),      # 4 validation, 8 operating mark, ...
    ("idrutaestacion", T.StringType()),   # route code as hex text
]
TRANSACTIONS = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])

# The ten source columns of an event; ``fechahoracarga`` (server receipt
# time) is added by the loader and is not part of an event's identity.
EVENT_COLUMNS = [n for n, _ in TRANSACTION_FIELDS]
UPLOAD_TIME = "fechahoracarga"
# Optional partition column of a stored feed: the event date. Jobs that filter
# on event time also filter on it when present, so whole folders are pruned.
EVENT_DAY = "dia_evento"
TRANSACTIONS_WITH_UPLOAD = T.StructType(
    TRANSACTIONS.fields + [T.StructField(UPLOAD_TIME, T.TimestampNTZType(), True)])

CATALOGUE_FIELDS = [
    ("eot", T.StringType()),
    ("ruta_dec", T.IntegerType()),
    ("ruta_hex", T.StringType()),
    ("sentido", T.StringType()),
    ("linea", T.StringType()),
    ("ramal", T.StringType()),
    ("origen", T.StringType()),
    ("destino", T.StringType()),
    ("identificacion", T.StringType()),
    ("identificador_troncal", T.StringType()),
    ("id_eot_catalogo", T.IntegerType()),
]
CATALOGUE = T.StructType([T.StructField(n, t, True) for n, t in CATALOGUE_FIELDS])
CATALOGUE_COLUMNS = [n for n, _ in CATALOGUE_FIELDS]
# The ten catalogue columns the daily services table carries.
SERVICE_CATALOGUE_COLUMNS = CATALOGUE_COLUMNS[:10]

COMPANIES = T.StructType([
    T.StructField("cod_catalogo", T.IntegerType(), True),
    T.StructField("eot_nombre", T.StringType(), True),
    T.StructField("gre_id", T.IntegerType(), True),
])
ASSOCIATIONS = T.StructType([
    T.StructField("gre_id", T.IntegerType(), True),
    T.StructField("gre_nombre", T.StringType(), True),
])

REGULARITY = T.StructType([
    T.StructField("gre_nombre", T.StringType(), True),
    T.StructField("eot", T.StringType(), True),
    T.StructField("troncal", T.StringType(), True),
    T.StructField("ruta_hex", T.StringType(), True),
    T.StructField("idrutaestacion", T.StringType(), True),
    T.StructField("periodo", T.StringType(), True),
    T.StructField("tipo_dia", T.StringType(), True),
    T.StructField("dispositivos", T.LongType(), True),
    T.StructField("dias", T.LongType(), True),
    T.StructField("promedio", T.LongType(), True),
    T.StructField("fecha_calculo", T.DateType(), True),
])
REGULARITY_COLUMNS = REGULARITY.fieldNames()


class SchemaError(ValueError):
    """A required column is missing or has a type that cannot be read as declared."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens_to(actual: T.DataType, declared: T.DataType) -> bool:
    """True when values of ``actual`` convert to ``declared`` without loss."""
    if actual == declared:
        return True
    a_rank = _INTEGRAL_RANK.get(type(actual))
    d_rank = _INTEGRAL_RANK.get(type(declared))
    if a_rank and d_rank:
        return a_rank <= d_rank
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        int_digits_ok = actual.precision - actual.scale <= declared.precision - declared.scale
        return int_digits_ok and actual.scale <= declared.scale
    if isinstance(declared, T.DecimalType) and a_rank:
        return declared.precision - declared.scale >= {1: 3, 2: 5, 3: 10, 4: 19}[a_rank]
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check ``df`` against ``schema`` and cast widened columns to the declared types.

    Missing columns and incompatible types raise :class:`SchemaError`. Columns
    not in ``schema`` pass through unchanged, after the declared ones.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _widens_to(actual[field.name], field.dataType):
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))
    declared = {f.name for f in schema.fields}
    cols = [df[f.name].cast(f.dataType).alias(f.name) if actual[f.name] != f.dataType
            else df[f.name] for f in schema.fields]
    cols += [df[name] for name in df.columns if name not in declared]
    return df.select(*cols)
