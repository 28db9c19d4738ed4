"""Splits a table into shards under a byte limit by extendible hashing.

Every row has 64 hash bits. The directory starts with one bucket for all rows; a
bucket over the limit splits on its next bit, and only such buckets split, until
every shard fits. Sizes come from one narrow table of hashes and byte counts, so
texts are read twice and never shuffled while the directory is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.common import stored

BITS = 64


def _row_hash(key: str, text: str) -> Column:
    """32 bits of the key, then 32 of the text: rows that share a key part at the later bits."""
    return F.shiftleft(F.xxhash64(F.lit(1), key), 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.lit(2), text), 32))


def _prefix(hashed: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits. A shift by 64 places would shift by none, hence the first case."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftrightunsigned", hashed, (F.lit(BITS) - depth).cast("int")))


def build_directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """``(depth, prefix, shard_rows, shard_bytes)`` of every shard, from rows of ``(hash, bytes)``.

    A shard is the shortest prefix whose rows fit ``max_bytes``. It exceeds the limit
    only if it is a single row, or rows with the same 64 bits.
    """
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    low, high = 0, min(BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 4)
    shards, left = [], rows
    while True:
        sums = left.groupBy(_prefix(F.col("hash"), high).alias("fine")).agg(
            F.count(F.lit(1)).alias("shard_rows"), F.sum("bytes").alias("shard_bytes"))
        levels = sums.select(F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"), "*").withColumn(
            "prefix", F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(
                F.call_function("shiftrightunsigned", F.col("fine"), (F.lit(high) - F.col("depth")).cast("int"))))
        levels = stored(levels.groupBy("depth", "prefix").agg(
            F.sum("shard_rows").alias("shard_rows"), F.sum("shard_bytes").alias("shard_bytes")), "shard-levels")
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("depth") == BITS)
        split = levels.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        whole = levels.where(fits).withColumn("parent", F.shiftrightunsigned("prefix", 1))
        top = whole.where(F.col("depth") == low).drop("parent") if low == 0 else None
        below = whole.where(F.col("depth") > low).join(split, ["depth", "parent"], "left_semi").drop("parent")
        shards.append(below if top is None else top.unionByName(below))
        over = levels.where((F.col("depth") == high) & ~fits).select("prefix")
        if high == BITS or over.isEmpty():
            break
        left = left.withColumn("prefix", _prefix(F.col("hash"), high)).join(over, "prefix", "left_semi").drop("prefix")
        low, high = high, min(BITS, high + 8)
    directory = shards[0]
    for more in shards[1:]:
        directory = directory.unionByName(more)
    return stored(directory, "shard-directory")


def shard(docs: DataFrame, max_bytes: int, out: str = "shard", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``out``: shard name, its rows and its bytes of text.

    A shard's name is its hash prefix in binary. No shard holds more than
    ``max_bytes`` of UTF-8 text unless it is one longer document. Null texts have no
    bytes; null keys hash like any value. Repeated rows share all 64 bits, so when
    their shard is over the limit they are numbered and dealt to shards named
    ``prefix-0``, ``prefix-1`` and so on. A column named ``out`` is replaced.
    """
    hashed = docs.withColumn("_hash", _row_hash(key, text)).withColumn(
        "_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"))
    directory = build_directory(
        stored(hashed.select(F.col("_hash").alias("hash"), F.col("_bytes").alias("bytes")), "shard-sizes"), max_bytes)
    found = F.lit(None).cast("struct<depth:int,prefix:bigint,shard_rows:bigint,shard_bytes:bigint>")
    for depth, in sorted(directory.select("depth").distinct().collect()):  # 65 values at most
        part = directory.where(F.col("depth") == depth).select(
            F.col("prefix").alias(f"_at{depth}"), F.struct("depth", "prefix", "shard_rows", "shard_bytes").alias(f"_in{depth}"))
        hashed = hashed.join(part, _prefix(F.col("_hash"), depth) == F.col(f"_at{depth}"), "left").drop(f"_at{depth}")
        found = F.coalesce(F.col(f"_in{depth}"), found)
    name = F.right(F.lpad(F.bin("_found.prefix"), BITS, "0"), F.col("_found.depth"))
    placed = hashed.withColumn("_found", found).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != out], "_hash", "_bytes",
        F.struct(name.alias("name"), F.col("_found.shard_rows").alias("rows"), F.col("_found.shard_bytes").alias("bytes")).alias(out))
    same = (F.length(f"{out}.name") == BITS) & (F.col(f"{out}.bytes") > max_bytes) & (F.col(f"{out}.rows") > 1)
    if directory.where((F.col("depth") == BITS) & (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)).isEmpty():
        return placed.drop("_hash", "_bytes")
    return placed.where(~same).drop("_hash", "_bytes").unionByName(
        _dealt(stored(placed.where(same), "shard-repeats"), max_bytes, out).drop("_hash", "_bytes"))


def _dealt(rows: DataFrame, max_bytes: int, out: str) -> DataFrame:
    """Rows with equal hashes and sizes, numbered file by file and dealt to sub-shards that fit."""
    placed = rows.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    counts = placed.groupBy("_hash", "_file").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("_hash").orderBy("_file")) - F.col("_n"))
    number = F.col("_before") + F.row_number().over(Window.partitionBy("_hash", "_file").orderBy("_row")) - 1
    each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("_bytes")))
    numbered = placed.join(before.drop("_n"), ["_hash", "_file"]).withColumn("_part", F.floor(number / each))
    n = F.least(each, F.col(f"{out}.rows") - F.col("_part") * each)
    return numbered.withColumn(out, F.struct(
        F.concat_ws("-", f"{out}.name", F.col("_part").cast("string")).alias("name"), n.cast("bigint").alias("rows"),
        (n * F.col("_bytes")).cast("bigint").alias("bytes"))).drop("_file", "_row", "_before", "_part")


def write_shards(docs: DataFrame, path: str, max_bytes: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes one folder per shard, ``shard=<name>``, each with one file."""
    placed = shard(docs, max_bytes, "_shard", key, text).withColumn("shard", F.col("_shard.name")).drop("_shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
