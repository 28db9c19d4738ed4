"""Streaming classification and counts over arriving catalogue partitions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scriptorium.operators.catalog import classify_works
from scriptorium.schemas import CATALOG_WORKS_DDL, CLASSIFICATION_DDL, struct_of

LATE_DELAY = "7 days"
STATE_PARTITIONS = 4


@contextmanager
def _small_state(spark: SparkSession) -> Iterator[None]:
    """Streams first started inside keep their state in few partitions.

    Counts per day are small however many works arrive, but every micro-batch commits every
    partition of the state. A stream keeps its number of partitions when it starts again.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def read_catalog_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Catalogue works arriving under ``source`` as partition directories."""
    reader = spark.readStream.schema(struct_of(CATALOG_WORKS_DDL)).option("basePath", source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_classify_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, scorer) -> StreamingQuery:
    """Classify every arriving row and append it to Parquet files at ``sink``.

    The file sink commits each micro-batch in its own log, so after a restart
    from ``checkpoint`` every input row is in the sink exactly once.
    """
    rows = classify_works(read_catalog_stream(spark, source), scorer, keep=("updated_date",))
    return (rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").start())


def read_classify_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a classification stream's sink."""
    return spark.read.schema(struct_of(CLASSIFICATION_DDL + ", updated_date date")).parquet(sink)


def _append_changes(path: str):
    """foreachBatch handler: append the batch's updated aggregates, tagged with the batch id.

    In update mode a batch carries the full current value of every key it
    touches, so the current result is, per key, the row of the latest batch.
    Appending never rewrites earlier output; a batch replayed after a restart
    appends rows equal to the ones it wrote before, which the reader ignores.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(epoch_id).cast("long")).write.mode("append").parquet(path)

    return handle


BATCH_COLUMN = "_batch"


def latest_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value per key from an appended change log: the row of the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values])


def start_share_by_day_stream(spark: SparkSession, source: str, changes: str, checkpoint: str,
                              scorer) -> StreamingQuery:
    """Per-partition classified and research counts, logged to ``changes`` as they change."""
    rows = classify_works(read_catalog_stream(spark, source), scorer, keep=("updated_date",))
    counts = rows.groupBy("updated_date").agg(
        F.count(F.lit(1)).alias("classified"),
        F.count(F.when(F.col("is_research"), 1)).alias("research"),
    )
    with _small_state(spark):
        return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(_append_changes(changes)).start())


def share_by_day(spark: SparkSession, changes: str) -> DataFrame:
    """``(updated_date, classified, research)`` as of the last processed batch."""
    return latest_values(spark, changes, ["updated_date"])


def _utc_day(ts_col):
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts_col) / 86400).cast("int"))


def start_late_update_streams(spark: SparkSession, source: str, changes: str, checkpoint: str,
                              delay: str = LATE_DELAY) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over one source: rows per UTC day of ``updated``, with and without the watermark.

    The first uses Spark's event-time watermark (``delay`` behind the greatest
    ``updated`` of earlier micro-batches) with one-day windows, so rows whose
    window has closed are dropped by the state store; the second counts every
    row. Their difference per day is the number of dropped rows. Each logs
    its changes under ``changes``.
    """
    works = read_catalog_stream(spark, source)
    counted = (
        works.withWatermark("updated", delay)
        .groupBy(F.window("updated", "1 day"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(_utc_day(F.col("window.start")).alias("day"), "rows")
    )
    totals = works.groupBy(_utc_day(F.col("updated")).alias("day")).agg(F.count(F.lit(1)).alias("total"))
    with _small_state(spark):
        q1 = (counted.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/counted")
              .foreachBatch(_append_changes(f"{changes}/counted")).start())
        q2 = (totals.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
              .foreachBatch(_append_changes(f"{changes}/totals")).start())
    return q1, q2


def late_update_counts(spark: SparkSession, changes: str) -> DataFrame:
    """``(day, rows, dropped)`` from the two change logs."""
    totals = latest_values(spark, f"{changes}/totals", ["day"])
    jvm = spark.sparkContext._jvm
    counted_path = jvm.org.apache.hadoop.fs.Path(f"{changes}/counted")
    has_counted = counted_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(counted_path)
    if not has_counted:
        return totals.select("day", F.lit(0).cast("long").alias("rows"), F.col("total").alias("dropped"))
    joined = totals.join(latest_values(spark, f"{changes}/counted", ["day"]), "day", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.select("day", rows.alias("rows"), (F.col("total") - rows).alias("dropped"))
