"""Classification of a partitioned snapshot of catalogue JSON Lines files.

Input: gzipped JSON Lines under ``<input>/updated_date=YYYY-MM-DD/``; files at
the root are not part of the snapshot. For every partition directory the job

1. sets aside lines that are not exactly one JSON value (quarantine),
2. types object lines by the catalogue record schema, classifies eligible
   works and writes them as gzipped JSON Lines under the same partition
   directory of the output,

then replaces the classification table once, from all partition outputs, and
sets its description.

Restarts: pending partitions are processed in batches. A batch is written by
one Spark job to a fresh attempt folder; only after that job has committed is
each partition renamed into ``updated_date=...`` and recorded under
``_progress``. A restarted run skips recorded partitions, so outputs are never
lost or doubled, and inputs are never touched. Folders starting with ``_`` are
ignored by Spark's file readers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.catalog import classify_works
from scriptorium.schemas import CATALOG_RECORD_DDL, CLASSIFICATION_DDL, CLASSIFICATION_DESCRIPTION, struct_of
from scriptorium.sinks.files import JSON_LINES_OPTIONS
from scriptorium.sinks.tables import WRITE_TRUNCATE, set_table_description, write_table
from scriptorium.functions.jsontext import is_single_json_value
from scriptorium.sources.lines import PARTITION_COLUMN, conform_records, partition_date
from scriptorium.sources.positions import relative_path, with_record_numbers

_ATTEMPTS = "_attempts"
_PROGRESS = "_progress"


@dataclass(frozen=True)
class SnapshotPaths:
    input_root: str
    output_root: str
    quarantine_root: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def partition_dates(spark: SparkSession, root: str) -> list[str]:
    """Dates of the ``updated_date=YYYY-MM-DD`` directories directly under ``root``, ascending.

    Only directory names are listed on the driver; no file is opened.
    """
    import re

    path, fs = _fs(spark, root)
    pattern = re.compile(rf"^{PARTITION_COLUMN}=(\d{{4}}-\d{{2}}-\d{{2}})$")
    dates = []
    for status in fs.listStatus(path):
        m = pattern.match(status.getPath().getName())
        if status.isDirectory() and m:
            dates.append(m.group(1))
    return sorted(dates)


def _marker(root: str, date: str) -> str:
    return f"{root.rstrip('/')}/{_PROGRESS}/{PARTITION_COLUMN}={date}"


def _published(spark: SparkSession, root: str, date: str) -> bool:
    path, fs = _fs(spark, _marker(root, date))
    return fs.exists(path)


def _publish(spark: SparkSession, attempt: str, root: str, dates: list[str]) -> None:
    """Move each partition of a committed attempt into place, then record it as done.

    The rename is the commit point of a partition; the marker only records it,
    so a stop between the two is repaired on restart without rewriting.
    """
    jvm = spark.sparkContext._jvm
    for date in dates:
        name = f"{PARTITION_COLUMN}={date}"
        src, fs = _fs(spark, f"{attempt}/{name}")
        dst = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
        if fs.exists(src) and not fs.exists(dst):
            if not fs.rename(src, dst):
                raise RuntimeError(f"could not move {attempt}/{name} into {root}")
        marker, _ = _fs(spark, _marker(root, date))
        fs.mkdirs(marker.getParent())
        fs.create(marker, True).close()


def _write_batch(spark: SparkSession, df: DataFrame, root: str, dates: list[str]) -> None:
    """Write ``df`` (with ``updated_date``) as gzipped JSON Lines per partition, then publish."""
    pending = [d for d in dates if not _published(spark, root, d)]
    if not pending:
        return
    attempt = f"{root.rstrip('/')}/{_ATTEMPTS}/{uuid.uuid4().hex}"
    rows = df.where(F.col(PARTITION_COLUMN).isin([F.lit(d).cast("date") for d in pending]))
    rows.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).options(**JSON_LINES_OPTIONS).json(attempt)
    _publish(spark, attempt, root, pending)


def snapshot_lines(spark: SparkSession, input_root: str, dates: list[str], numbered_where=None) -> DataFrame:
    """Line table of some partition directories, with ``updated_date`` from the path.

    With ``numbered_where`` (a condition on ``value``), only matching lines are
    kept and they get their ``line_no``; otherwise ``line_no`` is null.
    """
    root = input_root.rstrip("/")
    scan = spark.read.text([f"{root}/{PARTITION_COLUMN}={d}" for d in dates])
    if numbered_where is not None:
        scan = with_record_numbers(scan, "line_no", keep=numbered_where(F.col("value")))
    else:
        scan = scan.select("*", F.col("_metadata.file_path").alias("path"), F.lit(None).cast("long").alias("line_no"))
    lines = scan.select(
        relative_path(spark, F.col("path"), input_root).alias("file_name"),
        F.col("line_no").cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    return lines.withColumn(PARTITION_COLUMN, partition_date(F.col("file_name")))


def classify_lines(lines: DataFrame, scorer) -> DataFrame:
    """Classification rows, with ``updated_date``, of the object lines of a line table."""
    records = conform_records(lines.drop(PARTITION_COLUMN), struct_of(CATALOG_RECORD_DDL), keep=())
    return classify_works(records, scorer, keep=(PARTITION_COLUMN,))


def classify_snapshot(
    spark: SparkSession,
    paths: SnapshotPaths,
    table: str,
    scorer,
    description: str = CLASSIFICATION_DESCRIPTION,
    partitions_per_job: int = 8,
    stop_after: int | None = None,
    table_root: str | None = None,
) -> DataFrame | None:
    """Run (or resume) the snapshot classification and return the table.

    Pending partitions are processed ``partitions_per_job`` at a time, one
    Spark job for the quarantine and one for the outputs of each batch.
    ``stop_after`` processes at most that many batches and returns ``None``
    without touching the table, as a run stopped between batches would.
    """
    def done(date: str) -> bool:
        return _published(spark, paths.quarantine_root, date) and _published(spark, paths.output_root, date)

    pending = [d for d in partition_dates(spark, paths.input_root) if not done(d)]
    batches = [pending[i:i + partitions_per_job] for i in range(0, len(pending), partitions_per_job)]
    for n, batch in enumerate(batches):
        if stop_after is not None and n >= stop_after:
            return None
        bad = snapshot_lines(spark, paths.input_root, batch, numbered_where=lambda v: ~is_single_json_value(v))
        _write_batch(spark, bad, paths.quarantine_root, batch)
        _write_batch(spark, classify_lines(snapshot_lines(spark, paths.input_root, batch), scorer),
                     paths.output_root, batch)
    result = read_classified(spark, paths.output_root)
    write_table(result, table, WRITE_TRUNCATE, table_root)
    set_table_description(spark, table, description)
    return spark.table(table)


def read_classified(spark: SparkSession, output_root: str) -> DataFrame:
    """The partition outputs, with ``updated_date`` discovered from the directory names."""
    schema = struct_of(CLASSIFICATION_DDL + f", {PARTITION_COLUMN} date")
    return spark.read.schema(schema).json(output_root)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    schema = struct_of(f"file_name string, line_no bigint, line string, {PARTITION_COLUMN} date")
    return spark.read.schema(schema).json(quarantine_root)
