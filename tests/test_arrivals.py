"""Arrival streams: their results equal one pass, over restarts and replayed batches, and no state is read twice."""

import datetime as dt
import glob
import os

import brute
import share_fixture as made

from netfold.sources.share import INBOUND_ROOT, Share, lines_by_arrival, load_share
from netfold.streaming import arrivals, maintained

T0 = dt.datetime(2026, 10, 3)
# Hours after T0 of arrival, name and lines; all made up.
FILES = [
    (1, "EU Dev 1.csv", ["Source IP", "1.1.1.1", "2.2.2.2", "1.1.1.1"]),
    (2, "NA Dev 2.csv", ["Source IP", "1.1.1.1"]),
    (30, "EU Dev 3.csv", ["Source IP", "1.1.1.1", "bad"]),
    (31, "EU Dev 4.csv", ["Source IP", "3.3.3.3", "2.2.2.2"]),
    (32, "EU Dev.txt", ["Source IP", "4.4.4.4"]),
    (33, "NA Dev 6.csv", ["Source IP", "1.1.1.1", "3.3.3.3"]),
]


def _share(spark):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    entries = [(i, f"{INBOUND_ROOT}c1/{name}", name, "file", 1, T0, at(h), None, True) for i, (h, name, _) in enumerate(FILES, 1)]
    lines = [(i, n, text) for i, (*_, body) in enumerate(FILES, 1) for n, text in enumerate(body, 1)]
    return Share(spark.createDataFrame(entries, made.ENTRY_SCHEMA), spark.createDataFrame(lines, made.LINE_SCHEMA), None)


def _hours(rows, *key):
    return sorted((*[r[k] for k in key], int((r[-1] - T0).total_seconds() // 3600)) for r in rows.collect())


def test_pairs_and_counts_go_on_after_a_restart(spark, scratch_dir):
    feed, folder, lines = (os.path.join(scratch_dir, d) for d in ("feed", "state", "lines"))
    share = lines_by_arrival(_share(spark), lines)

    def take_in(part):
        share.entries.where(part).coalesce(1).write.mode("append").parquet(feed)
        return arrivals.follow_pairs(spark, share, feed, folder)

    take_in("entry_id <= 2")
    assert _hours(arrivals.running_counts(spark, folder), "environment", "addresses") == [("EU Dev", 2, 1), ("NA Dev", 1, 2)]
    read, pairs, counts = take_in("entry_id between 3 and 5")
    # Only what is new went through: three files' listing, their three pairs, and the one pair not seen before.
    assert [q.lastProgress["numInputRows"] for q in (pairs, counts)] == [3, 1]
    expected = [("1.1.1.1", "EU Dev", 1), ("1.1.1.1", "NA Dev", 2), ("2.2.2.2", "EU Dev", 1), ("3.3.3.3", "EU Dev", 31)]
    assert _hours(arrivals.distinct_pairs(spark, folder), "source_ip", "environment") == expected
    assert _hours(arrivals.running_counts(spark, folder), "environment", "addresses") == [("EU Dev", 3, 31), ("NA Dev", 1, 2)]

    # As after a failure between writing a batch and noting it as done: the last batch of each query runs again.
    for step in ("read", "pairs", "counts"):
        done = glob.glob(f"{folder}/progress/{step}/commits/[0-9]*")
        last = max(int(os.path.basename(path)) for path in done)
        for name in (f"{last}", f".{last}.crc"):
            os.remove(f"{folder}/progress/{step}/commits/{name}")
    arrivals.follow_pairs(spark, share, feed, folder)
    assert _hours(arrivals.distinct_pairs(spark, folder), "source_ip", "environment") == expected
    take_in("entry_id = 6")  # the replayed state takes further files
    assert _hours(arrivals.distinct_pairs(spark, folder), "source_ip", "environment") == sorted([*expected, ("3.3.3.3", "NA Dev", 33)])


def test_queries_run_side_by_side(spark, scratch_dir):
    feed, folder = (os.path.join(scratch_dir, d) for d in ("feed", "state"))
    share = _share(spark)
    share.entries.coalesce(1).write.parquet(feed)
    running = arrivals.follow_pairs(spark, share, feed, folder, every="1 second")
    try:
        for query in running:
            query.processAllAvailable()
        assert _hours(arrivals.running_counts(spark, folder), "environment", "addresses") == [("EU Dev", 3, 31), ("NA Dev", 2, 33)]
    finally:
        for query in running:
            query.stop()


def test_sample_share_equals_plain_python(spark, data_dir, scratch_dir):
    feed, folder = (os.path.join(scratch_dir, d) for d in ("feed", "state"))
    share = load_share(spark, os.path.join(data_dir, "sf0.001"))
    share.entries.coalesce(1).write.parquet(feed)
    arrivals.follow_pairs(spark, share, feed, folder)
    files = {r.entry_id: r for r in share.entries.where("kind = 'file'").collect()
             if r.path.startswith(INBOUND_ROOT) and brute.name_accepted(r.name)}
    _, rows = brute.scan_files({i: brute.environment(r.name) for i, r in files.items()}, map(tuple, share.lines.collect()))
    first = {}
    for file_id, _, ip, environment in rows:
        if brute.is_valid(ip):
            first[ip, environment] = min(first.get((ip, environment), dt.datetime.max), files[file_id].arrived_at)
    got = {(r.source_ip, r.environment): r.first_arrived_at for r in arrivals.distinct_pairs(spark, folder).collect()}
    assert got == first
    counts = {r.environment: (r.addresses, r.last_arrived_at) for r in arrivals.running_counts(spark, folder).collect()}
    assert counts == {e: (sum(k[1] == e for k in first), max(t for k, t in first.items() if k[1] == e)) for e in {k[1] for k in first}}


def test_maintained_result_reads_only_the_days_of_its_files(spark, scratch_dir):
    feed, lines = (os.path.join(scratch_dir, d) for d in ("feed", "lines"))
    share = lines_by_arrival(_share(spark), lines)
    for path in glob.glob(f"{lines}/arrived_on=2026-10-04/part-*"):
        with open(path, "wb") as f:
            f.write(b"damaged on purpose, so reading this day fails")
    maintained.file_events(share.entries).where("file_id <= 2").coalesce(1).write.parquet(feed)
    found = maintained.maintain(spark, share, feed, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint").orderBy("position")
    assert [tuple(r)[:2] for r in found.collect()] == [("1.1.1.1", "EU Dev"), ("1.1.1.1", "NA Dev"), ("2.2.2.2", "EU Dev")]
