"""Packs documents into fixed-length training sequences by constrained best fit.

Rows are dealt evenly over tasks, so no source or group of copies gathers in one.
Each task packs a few thousand documents at a time, longest first. Open sequences
are kept by the room they have left, with one bitmap of the sources and one of
the duplicate clusters they hold; a document goes to the fullest sequence that has
room for it and shares neither.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS = pa.schema([("sequence", pa.int64()), ("position", pa.int32()), ("key", pa.int64()), ("offset", pa.int64()),
                   ("length", pa.int64())])


def best_fit(items: Iterable[tuple[int, int, int]], capacity: int) -> list[int]:
    """The bin of each ``(length, source bit, cluster bit)``, in the given order; a bit of 0 conflicts with nothing."""
    room: list[int] = []                               # distinct residuals of open bins, ascending
    bins: dict[int, list[tuple[int, int, int]]] = {}  # residual -> (bin, sources, clusters)
    out, count = [], 0
    for length, source, cluster in items:
        chosen = None
        for at in range(bisect_left(room, length), len(room)):
            for i, (_, sources, clusters) in enumerate(bins[room[at]]):
                if not (sources & source or clusters & cluster):
                    chosen = at, i
                    break
            if chosen:
                break
        if chosen:
            left = room[chosen[0]]
            number, sources, clusters = bins[left].pop(chosen[1])
            if not bins[left]:
                del bins[left]
                room.pop(chosen[0])
        else:
            left, number, sources, clusters, count = capacity, count, 0, 0, count + 1
        left -= length
        if left not in bins:
            bins[left] = []
            insort(room, left)
        bins[left].append((number, sources | source, clusters | cluster))
        out.append(number)
    return out


def pack(docs: DataFrame, capacity: int, key: str = "doc_id", length: str = "length", source: str = "source",
         cluster: str = "cluster", group: int = 4096, rows: int | None = None) -> DataFrame:
    """``(sequence, position, key, offset, length)``: where each piece of each document goes.

    A document longer than ``capacity`` is cut: full pieces fill sequences of their
    own and the rest is packed like a document. Null and negative lengths count as 0;
    such documents are placed too. Null sources and clusters conflict with nothing.
    Documents are packed in groups of ``group`` rows, which costs at most a few partly
    filled sequences per group and bounds memory; every row is placed exactly once.
    Documents of equal length are taken in the order in which they arrive. ``rows`` is the
    number of rows, which is counted if it isn't given.
    """
    narrow = docs.select(
        F.col(key).cast("bigint").alias("key"), F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("bigint").alias("length"),
        F.col(source).cast("string").alias("source"), F.col(cluster).cast("string").alias("cluster"))
    # Best fit needs a full group to choose from, so a small table is dealt over fewer tasks.
    count = docs.count() if rows is None else rows
    parts = max(1, min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // group))

    def packed(rows: list[dict], first: int) -> tuple[pa.RecordBatch, int]:
        bits: dict[tuple[str, str], int] = {}
        counts: dict[str, int] = {"s": 0, "c": 0}

        def bit(kind: str, value: str | None) -> int:
            if value is None:
                return 0
            if (kind, value) not in bits:
                bits[kind, value] = 1 << counts[kind]
                counts[kind] += 1
            return bits[kind, value]

        out, rest = [], []
        for r in rows:
            full = max(0, r["length"] - 1) // capacity
            for i in range(full):
                out.append((first, r["key"], i * capacity, capacity))
                first += 1
            rest.append((r["length"] - full * capacity, bit("s", r["source"]), bit("c", r["cluster"]), r["key"], full * capacity))
        rest.sort(key=lambda x: -x[0])
        places = best_fit([x[:3] for x in rest], capacity)
        out += [(first + b, x[3], x[4], x[0]) for b, x in zip(places, rest)]
        out.sort(key=lambda x: x[0])
        position, last, rows_out = 0, None, []
        for sequence, k, offset, n in out:
            position = position + 1 if sequence == last else 0
            last = sequence
            rows_out.append((sequence, position, k, offset, n))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows_out), _ROWS)], schema=_ROWS), last + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= group:
                result, first = packed(waiting[:group], first)
                waiting = waiting[group:]
                yield result
        if waiting:
            yield packed(waiting, first)[0]

    return narrow.repartition(parts).mapInArrow(run, "sequence bigint, position int, key bigint, offset bigint, length bigint")
