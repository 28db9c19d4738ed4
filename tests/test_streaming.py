"""Streaming jobs fed partition by partition, with a stop and restart half-way."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from scriptorium.schemas import CATALOG_WORKS_DDL
from scriptorium.streaming import catalog_streams as cs


def _works(spark):
    # Change times made up for the test: the third partition holds rows far older than the watermark.
    base = dt.datetime(2025, 1, 10, 12, 0)
    parts = {
        dt.date(2025, 1, 10): [base, base + dt.timedelta(hours=3)],
        dt.date(2025, 1, 20): [base + dt.timedelta(days=10), base + dt.timedelta(days=1)],
        dt.date(2025, 1, 30): [base + dt.timedelta(days=20), base + dt.timedelta(days=2), base + dt.timedelta(days=14)],
        dt.date(2025, 2, 5): [base + dt.timedelta(days=13), base + dt.timedelta(days=26)],
    }
    rows = []
    for d, times in parts.items():
        for i, t in enumerate(times):
            rows.append({"id": f"W{d:%m%d}{i}", "type": "article", "updated": t, "updated_date": d})
    return spark.createDataFrame(rows, CATALOG_WORKS_DDL), parts


def _expected_late(parts):
    seen_max, rows, dropped = None, Counter(), Counter()
    for d in sorted(parts):
        wm = None if seen_max is None else seen_max - dt.timedelta(days=7)
        for t in parts[d]:
            day = t.date()
            window_end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            if wm is not None and window_end <= wm:
                dropped[day] += 1
            else:
                rows[day] += 1
        batch_max = max(parts[d])
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    days = set(rows) | set(dropped)
    return {day: (rows[day], dropped[day]) for day in days}


def _deliver(spark, tmp_dir, works, start):
    source = f"{tmp_dir}/source"
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source))
    dates = sorted(r[0] for r in works.select("updated_date").distinct().collect())
    queries = start(source)
    for i, d in enumerate(dates):
        works.where(F.col("updated_date") == d).drop("updated_date").write.parquet(f"{source}/updated_date={d}")
        for q in queries:
            q.processAllAvailable()
        if i == 1:
            for q in queries:
                q.stop()
            queries = start(source)
    for q in queries:
        q.stop()


def test_late_update_counts_follow_the_watermark(spark, tmp_dir):
    works, parts = _works(spark)
    _deliver(spark, tmp_dir, works, lambda s: list(cs.start_late_update_streams(
        spark, s, f"{tmp_dir}/changes", f"{tmp_dir}/ckpt")))
    got = {r.day: (r.rows, r.dropped) for r in cs.late_update_counts(spark, f"{tmp_dir}/changes").collect()}
    expected = _expected_late(parts)
    assert got == expected
    assert sum(d for _, d in expected.values()) > 0


def test_counts_by_day_keep_their_state_in_few_partitions(spark, tmp_dir):
    works, _ = _works(spark)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        _deliver(spark, tmp_dir, works.where("updated_date < '2025-01-15'"), lambda s: list(cs.start_late_update_streams(
            spark, s, f"{tmp_dir}/changes", f"{tmp_dir}/ckpt")))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    for name in ("counted", "totals"):
        parts = [p for p in os.listdir(f"{tmp_dir}/ckpt/{name}/state/0") if p.isdigit()]
        assert len(parts) == cs.STATE_PARTITIONS


def test_classify_stream_restarts_without_loss_or_repeat(spark, tmp_dir):
    from tests.test_classify import STAND_IN, _work

    rows = []
    for k, d in enumerate([dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]):
        for i in range(4):
            w = _work(10 * k + i)
            w["updated"], w["updated_date"] = dt.datetime(2025, 1, 1), d
            rows.append(w)
    rows.append(dict(rows[0]))
    works = spark.createDataFrame(rows, CATALOG_WORKS_DDL)
    _deliver(spark, tmp_dir, works, lambda s: [cs.start_classify_stream(spark, s, f"{tmp_dir}/sink", f"{tmp_dir}/ck", STAND_IN)])
    got = Counter((r.openalex_id, r.updated_date) for r in cs.read_classify_sink(spark, f"{tmp_dir}/sink").collect())
    assert got == Counter((w["id"], w["updated_date"]) for w in rows)
