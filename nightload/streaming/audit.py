"""Insert audit trail and running row count kept current over a stream of inserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from nightload.operators import audit
from nightload.run import RunInfo
from nightload.streaming.common import file_stream, read_batches, run_until_caught_up, write_batch

COUNT_LOG_SCHEMA = StructType([
    StructField("id_registro", LongType()), StructField("cantidadRegistros", LongType()),
    StructField("usuario", StringType()), StructField("fecha_hora", TimestampNTZType())])
# One row per batch: the last id it logged, so that the next batch doesn't read the log.
LOG_END_SCHEMA = StructType([StructField("last_id", LongType())])
MESSAGES_SCHEMA = StructType([
    StructField("idAuditoria", LongType()), StructField("descripcion", StringType()),
    StructField("fecha_y_hora", TimestampNTZType()), StructField("usuario", StringType())])


def _last_id(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """The last id that batches before ``batch_id`` logged."""
    ends = read_batches(spark, f"{out_dir}/registros_fin", LOG_END_SCHEMA, before=batch_id)
    return ends.agg(F.max("last_id")).first()[0] or 0


def _write_last_id(spark: SparkSession, out_dir: str, batch_id: int, last: int) -> None:
    write_batch(spark.createDataFrame([(last,)], LOG_END_SCHEMA), f"{out_dir}/registros_fin", batch_id)


def _run_now(user: str) -> RunInfo:
    return RunInfo(user=user, ts=dt.datetime.now().replace(microsecond=0), run_date=dt.date.today())


def stream_audit(spark: SparkSession, source: str, schema: StructType, cols: list[str], user: str,
                 out_dir: str, checkpoint: str, start_rows: int = 0,
                 max_files: int | None = None) -> DataFrame:
    """Audit every streamed insert and extend the per-row count log batch by batch.

    Audit rows carry the time their batch was processed. Count-log ids continue after
    the ids of earlier batches, and counts after the table size they reached (the
    table starts with ``start_rows``). Returns all audit rows.
    """
    inserts = file_stream(spark, source, schema, max_files=max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = _run_now(user)
        write_batch(audit.audit_inserts(batch, cols, run), f"{out_dir}/auditoria", batch_id)
        last = _last_id(spark, out_dir, batch_id)
        log = audit.running_row_count(start_rows + last, batch, run, first_id=last + 1)
        write_batch(log, f"{out_dir}/registros", batch_id)
        _write_last_id(spark, out_dir, batch_id, last + batch.count())

    run_until_caught_up(inserts, handle, checkpoint)
    audit_schema = StructType([*[f for f in schema.fields if f.name in cols],
                               StructField("usuario", StringType()),
                               StructField("fechaModificacion", TimestampNTZType())])
    return read_batches(spark, f"{out_dir}/auditoria", audit_schema).select(
        *cols, "usuario", "fechaModificacion")


def stream_messages(spark: SparkSession, source: str, schema: StructType, prefix: str, key: str, parts: list[str],
                    user: str, out_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Log a numbered text message for every streamed insert; return the stored log.

    Ids continue after those of earlier batches. A batch that runs again after a stop replaces its own
    messages, so no insert is logged twice.
    """
    inserts = file_stream(spark, source, schema, max_files=max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = _last_id(spark, out_dir, batch_id)
        write_batch(audit.audit_messages(batch, prefix, key, parts, _run_now(user), last + 1), f"{out_dir}/mensajes", batch_id)
        _write_last_id(spark, out_dir, batch_id, last + batch.count())

    run_until_caught_up(inserts, handle, checkpoint)
    return read_batches(spark, f"{out_dir}/mensajes", MESSAGES_SCHEMA)


def count_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count log kept by ``stream_audit``."""
    return read_batches(spark, f"{out_dir}/registros", COUNT_LOG_SCHEMA)
