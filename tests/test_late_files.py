"""Late files: what they add to days already published, over restarts and on sample data."""

import datetime as dt
import os

import share_fixture as made
from pyspark.sql import functions as F

from netfold.functions import names
from netfold.sources.logs import ShareLogs
from netfold.sources.share import INBOUND_ROOT, Share, load_share
from netfold.streaming import late

DAY = dt.datetime(2026, 10, 3)
# name, hours after DAY of modification and of arrival, lines; all made up.
FILES = [
    ("EU Dev 1.csv", 1, 2, ["Source IP", "1.1.1.1"]),
    ("EU Dev 2.csv", 23, 47, ["Source IP", "2.2.2.2"]),
    ("EU Dev 3.csv", 5, 48, ["Source IP", "1.1.1.1", "3.3.3.3", "3.3.3.3"]),
    ("EU Dev 4.csv", 5, 48, ["Source IP", "3.3.3.3"]),
    ("EU Dev 5.csv", 30, 60, ["Source IP", "1.1.1.1"]),
    ("NA Dev 6.csv", 5, 90, ["no address column"]),
    ("NA Dev 7.csv", 5, 99, ["Source IP", "1.1.1.1", "bad"]),
]


def test_late_pairs_survive_a_restart(spark, scratch_dir):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    entries = [(i, f"{INBOUND_ROOT}c1/{name}", name, "file", 1, at(m), at(a), None, True) for i, (name, m, a, _) in enumerate(FILES, 1)]
    lines = [(i, n, text) for i, (*_, body) in enumerate(FILES, 1) for n, text in enumerate(body, 1)]
    share = Share(spark.createDataFrame(entries, made.ENTRY_SCHEMA), spark.createDataFrame(lines, made.LINE_SCHEMA), None)
    feed, folder = (os.path.join(scratch_dir, d) for d in ("feed", "state"))
    for part in ("entry_id <= 3", "entry_id > 3"):  # the second call goes on from the checkpoint
        share.entries.where(part).coalesce(1).write.mode("append").parquet(feed)
        found = late.stream_late_files(spark, share, feed, folder)
    assert sorted((r.file_id, r.source_ip) for r in found.collect()) == [(3, "3.3.3.3"), (4, None), (6, None), (7, "1.1.1.1")]
    assert sorted(map(tuple, late.day_result(spark, folder, DAY.date()).collect())) == [
        ("1.1.1.1", "EU Dev"), ("1.1.1.1", "NA Dev"), ("2.2.2.2", "EU Dev"), ("3.3.3.3", "EU Dev")]


def test_sample_share_equals_one_pass(spark, data_dir, scratch_dir):
    share = load_share(spark, os.path.join(data_dir, "sf0.001"))
    feed, folder = (os.path.join(scratch_dir, d) for d in ("feed", "state"))
    share.entries.coalesce(1).write.parquet(feed)
    got = {(r.file_id, r.source_ip) for r in late.stream_late_files(spark, share, feed, folder).collect()}

    logs = share.entries.where((F.col("kind") == "file") & F.col("path").startswith(INBOUND_ROOT) & names.name_accepted("name"))
    files = logs.select(F.col("entry_id").alias("file_id"), names.environment("name").alias("environment"), "modified_at", "arrived_at")
    holds = {}
    for r in ShareLogs(share, files=files).valid_rows.select("file_id", "source_ip").distinct().collect():
        holds.setdefault(r.file_id, set()).add(r.source_ip)
    seen, expected = set(), set()
    for f in sorted(files.collect(), key=lambda f: (f.arrived_at, f.file_id)):
        day = f.modified_at.date()
        new = {ip for ip in holds.get(f.file_id, ()) if (day, ip, f.environment) not in seen}
        seen |= {(day, ip, f.environment) for ip in new}
        if f.arrived_at >= dt.datetime.combine(day, dt.time()) + dt.timedelta(days=2):
            expected |= {(f.file_id, ip) for ip in new or {None}}
    assert expected and got == expected
