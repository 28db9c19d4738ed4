"""The registry works table: envelope files normalised and loaded in one plan.

Scan of the envelope documents, items typed by the source schema, nested
normalisation, conformance to the works table schema, then one replacing
write and the table description, which records the snapshot month. There is
no shuffle: every item maps to at most one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.operators.conform import conform_to_schema
from scriptorium.operators.normalize import normalize_records
from scriptorium.schemas import WORKS_TABLE_DDL, struct_of, works_item_schema
from scriptorium.sinks.files import write_jsonl_gzip
from scriptorium.sinks.tables import WRITE_TRUNCATE, set_table_description, write_table
from scriptorium.sources import envelopes


def normalized_works(envelope_table: DataFrame, fail_on_unknown: bool = False) -> DataFrame:
    """Rows of the works table from an envelope table ``(file_name, content)``.

    An unreadable envelope is an error, and so is a field that the works table does
    not know when ``fail_on_unknown`` is set; both are found before anything is written.
    """
    schema = works_item_schema()
    unreadable = envelopes.validate_envelopes(envelope_table).where(~F.coalesce("readable", F.lit(False))).select("file_name").first()
    if unreadable:
        raise envelopes.UnreadableEnvelopeError(f"{unreadable.file_name} is not one JSON object with a list of items")
    items = envelopes.envelope_items(envelope_table)
    if fail_on_unknown:
        bad = envelopes.unknown_fields(items, schema).limit(1).collect()
        if bad:
            raise envelopes.UnknownFieldsError(f"undeclared field {bad[0]['key_path']} in {bad[0]['file_name']}")
    # Fields the source sends as a list or as a scalar are read as JSON text
    # and resolved here, so a scalar passes through instead of becoming null.
    loose = T.StructType([T.StructField(f.name, T.StringType()) if f.name in LIST_OR_SCALAR else f
                          for f in schema.fields])
    typed = envelopes.typed_items(items, loose).drop("file_name", "item_index")
    typed = typed.select(*[LIST_OR_SCALAR[c](F.col(f"`{c}`")).alias(c) if c in LIST_OR_SCALAR else F.col(f"`{c}`")
                           for c in typed.columns])
    return conform_to_schema(normalize_records(typed), struct_of(WORKS_TABLE_DDL))


def _as_list(text: Column) -> Column:
    return F.from_json(text, T.ArrayType(T.StringType()))


def _is_list(text: Column) -> Column:
    return text.startswith("[")


def first_or_scalar(text: Column) -> Column:
    """First element of a JSON list, or the scalar itself."""
    return F.when(_is_list(text), F.get(_as_list(text), 0)).otherwise(text)


def joined_or_scalar(text: Column) -> Column:
    """Distinct list values sorted and joined with commas, or the scalar itself."""
    joined = F.array_join(F.array_sort(F.array_distinct(_as_list(text))), ",")
    return F.when(_is_list(text), joined).otherwise(text)


LIST_OR_SCALAR = {
    "title": first_or_scalar,
    "container-title": first_or_scalar,
    "ISSN": joined_or_scalar,
    "archive": joined_or_scalar,
}


def normalize_snapshot(spark: SparkSession, input_root: str, table: str, year: int, month: int,
                       output_path: str | None = None, table_root: str | None = None,
                       quarantine_path: str | None = None, ignore_unknown_values: bool = True) -> DataFrame:
    """Normalise every envelope file under ``input_root`` and replace ``table``.

    With ``output_path`` the rows are also written as gzipped JSON Lines; the
    table is then loaded from those files rather than normalising twice.
    Unreadable envelopes go to ``quarantine_path`` as ``(file_name, content)``;
    without one they fail the load. ``ignore_unknown_values=False`` rejects fields
    that the works table does not declare.
    """
    files = envelopes.read_envelope_files(spark, input_root)
    if quarantine_path:
        readable = envelopes.is_readable(F.col("content"))
        files.where(~readable).write.parquet(quarantine_path)
        files = files.where(readable)
    rows = normalized_works(files, fail_on_unknown=not ignore_unknown_values)
    if output_path:
        write_jsonl_gzip(rows, output_path)
        rows = spark.read.schema(struct_of(WORKS_TABLE_DDL)).json(output_path)
    write_table(rows, table, WRITE_TRUNCATE, table_root)
    set_table_description(spark, table, f"Crossref metadata snapshot {year:04d}-{month:02d}")
    return spark.table(table)
