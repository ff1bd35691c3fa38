"""Streaming jobs over the transaction feed.

All jobs but deduplication are one stateful aggregation in update mode
followed by a ``foreachBatch`` writer:

* **First arrivals.** Rows are stamped with their micro-batch's timestamp and
  grouped by the job's key (an event, a device-hour, a route-date-device).
  The state keeps, per key, the first and last micro-batch that carried it;
  a key whose first and last batch are the current one is new. Being an
  aggregation, it combines rows map-side before the shuffle, so a group of
  copies that holds a large share of the rows reaches the state store as one
  row per task.
* **Exactly-once sinks.** Each micro-batch writes its rows to partition
  ``lote=<batch id>`` of the sink with dynamic partition overwrite, so a
  replayed batch (after a stop or a failure) replaces its own partition and
  nothing is written twice. Readers drop or aggregate the ``lote`` column.

Running counts are stored as a change log: the new value of each changed
group (:func:`current_counts` keeps the latest), or the increment each batch
adds (:func:`current_totals` sums them).

No watermark is set: a row arriving months after its event still updates its
own date. Deduplication, whose keys are the events themselves, keeps no state
and looks events up in its own output instead; see :func:`dedup_to`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.calendar import event_date, event_hour
from ..functions.predicates import OPERATING_EVENTS, fare_validation, operating_event
from ..operators.presence import enrich_services, is_small
from ..operators.spread import tasks_for_rows
from ..schemas import EVENT_COLUMNS, TRANSACTIONS_WITH_UPLOAD, UPLOAD_TIME
from ..session import RECOMMENDED_CONF

TS = "fechahoraevento"
BATCH_COLUMN = "lote"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PRESENCE_KEYS = ["idsam", "idrutaestacion", "fecha", "hora"]
EVENT_MONTH = "mes_evento"
CLEAN_TABLE = T.StructType([*TRANSACTIONS_WITH_UPLOAD.fields, T.StructField(EVENT_MONTH, T.DateType()),
                            T.StructField(BATCH_COLUMN, T.LongType())])


def transaction_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction feed as a stream of Parquet files, oldest files first."""
    reader = spark.readStream.schema(TRANSACTIONS_WITH_UPLOAD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def first_arrivals(rows: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Per key: ``aggregates`` plus the first and last micro-batch that carried the key.

    Every row is stamped with its micro-batch's timestamp (the same for all
    rows of a batch and kept across replays) before grouping.
    """
    return (rows.withColumn(BATCH_COLUMN, F.current_timestamp())
            .groupBy(*keys)
            .agg(*aggregates, F.min(BATCH_COLUMN).alias("primer_lote"),
                 F.max(BATCH_COLUMN).alias("ultimo_lote")))


def new_in_batch(batch: DataFrame) -> DataFrame:
    """The keys of an update-mode batch of :func:`first_arrivals` seen for the first time."""
    return (batch.where(F.col("primer_lote") == F.col("ultimo_lote"))
            .drop("primer_lote", "ultimo_lote"))


def write_batch(df: DataFrame, sink: str, batch_id: int, *outer: str) -> None:
    """Write one micro-batch's rows as partition ``lote=batch_id``, replacing it on replay.

    Partition columns ``outer`` come before it.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*outer, BATCH_COLUMN).parquet(sink))


def _start(df: DataFrame, checkpoint: str, emit, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    """Start a job whose state is kept on the executors' disks.

    Spark's default state store holds every key on the heap, which the device-hours of a
    long history outgrow. A session set to any other store keeps it, and a checkpoint goes
    on with the store it began with.
    """
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(emit))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    conf = df.sparkSession.conf
    store = conf.get(STATE_STORE)
    if store.endswith(".HDFSBackedStateStoreProvider"):
        conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return writer.start()  # the query copies the session's settings here
    finally:
        conf.set(STATE_STORE, store)


# --------------------------------------------------------------------------
# Device-hour presence and daily services.
# --------------------------------------------------------------------------

def presence_rows(stream: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    return (stream.where(operating_event("tipoevento", codes))
            .select("idsam", "idrutaestacion", event_date(TS).alias("fecha"),
                    event_hour(TS).alias("hora")))


def hourly_presence_to(stream: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append each new (idsam, idrutaestacion, fecha, hora) of operating events, once."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_in_batch(batch), sink, batch_id)

    return _start(first_arrivals(presence_rows(stream), PRESENCE_KEYS), checkpoint, emit,
                  available_now, processing_time)


def daily_services_to(stream: DataFrame, catalogue: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append each new device-hour with its catalogue details (upper-cased code join).

    The static catalogue's size is checked once, when the query starts.
    """
    small = is_small(catalogue)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(enrich_services(new_in_batch(batch), catalogue, catalogue_is_small=small),
                    sink, batch_id)

    return _start(first_arrivals(presence_rows(stream), PRESENCE_KEYS), checkpoint, emit,
                  available_now, processing_time)


def read_appended(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """Rows appended by a streaming job, without the batch column."""
    return spark.read.parquet(sink).select(*columns)


# --------------------------------------------------------------------------
# Deduplication: pass each distinct event once, with its earliest upload time.
# --------------------------------------------------------------------------

def dedup_to(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
             processing_time: str | None = None) -> StreamingQuery:
    """Append each event the first time it arrives to the clean table at ``sink``.

    The clean table itself is the memory of what has been passed on, so no
    streaming state grows with the history and a re-upload is recognised however
    late it comes. Each micro-batch is reduced to one row per event, with its
    earliest upload time, and compared with earlier batches' rows of the same
    event months. Its own partitions are left out, so a replay gives the same rows.
    A batch writes few files per event month, however many tasks and dates it has, and is
    compared in as many tasks as it and those earlier rows need.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(event_date(TS), "month")
        events = (batch.groupBy(*EVENT_COLUMNS).agg(F.min(UPLOAD_TIME).alias(UPLOAD_TIME))
                  .withColumn(EVENT_MONTH, month))
        spark = batch.sparkSession
        # Calendar months in one batch: few, whatever the number of events.
        counts = dict(map(tuple, batch.groupBy(month).count().collect()))
        months, rows = list(counts), sum(counts.values())
        if batch_id > 0:
            passed = (spark.read.schema(CLEAN_TABLE).parquet(sink)
                      .where((F.col(BATCH_COLUMN) < batch_id)
                             & (F.col(EVENT_MONTH).isin(months) | F.col(EVENT_MONTH).isNull()))
                      .select(*[F.col(c).alias(f"{c}_previo") for c in EVENT_COLUMNS]))
            rows += passed.count()
            same = [F.col(c).eqNullSafe(F.col(f"{c}_previo")) for c in EVENT_COLUMNS]
            events = events.join(passed, reduce(Column.__and__, same), "left_anti")
        # The batch's own session: the setting does not reach other queries.
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tasks_for_rows(spark, rows))
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        write_batch(events.hint("rebalance", EVENT_MONTH), sink, batch_id, EVENT_MONTH)

    return _start(stream.select(*EVENT_COLUMNS, UPLOAD_TIME), checkpoint, emit, available_now,
                  processing_time)


def read_clean(spark: SparkSession, sink: str) -> DataFrame:
    return read_appended(spark, sink, [*EVENT_COLUMNS, UPLOAD_TIME])


# --------------------------------------------------------------------------
# Running counts.
# --------------------------------------------------------------------------

def validation_counts_to(stream: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Running validations per (idrutaestacion, fecha); each batch logs the new totals.

    Repeated rows count each time; late rows update their own event date.
    """
    counts = (stream.where(fare_validation())
              .groupBy("idrutaestacion", event_date(TS).alias("fecha"))
              .agg(F.count(F.lit(1)).alias("validaciones")))
    return _start(counts, checkpoint, lambda batch, batch_id: write_batch(batch, sink, batch_id),
                  available_now, processing_time)


def route_daily_devices_to(stream: DataFrame, sink: str, checkpoint: str,
                           codes=OPERATING_EVENTS, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Exact running distinct devices per (idrutaestacion, fecha); each batch logs increments.

    The state keeps each (route, date, device) once; a batch counts the
    devices new to each route and date and appends those increments.
    """
    rows = (stream.where(operating_event("tipoevento", codes) & F.col("idsam").isNotNull())
            .select("idrutaestacion", event_date(TS).alias("fecha"), "idsam"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        increments = (new_in_batch(batch).groupBy("idrutaestacion", "fecha")
                      .agg(F.count(F.lit(1)).alias("dispositivos")))
        write_batch(increments, sink, batch_id)

    return _start(first_arrivals(rows, ["idrutaestacion", "fecha", "idsam"]), checkpoint, emit,
                  available_now, processing_time)


def current_counts(spark: SparkSession, sink: str, keys: list[str], value: str) -> DataFrame:
    """Latest value of each group in a log of new totals (the row of its highest ``lote``)."""
    log = spark.read.parquet(sink)
    return log.groupBy(*keys).agg(F.max_by(F.col(value), F.col(BATCH_COLUMN)).alias(value))


def current_totals(spark: SparkSession, sink: str, keys: list[str], value: str) -> DataFrame:
    """Sum of the increments logged for each group."""
    log = spark.read.parquet(sink)
    return log.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
