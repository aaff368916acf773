"""Feeds, misspelt headers, header-only results, signed octets and positions over many partitions."""

import datetime as dt

import share_fixture as made
from pyspark.sql import functions as F

from netfold.operators import feeds
from netfold.operators import rows as rw
from netfold.operators.ordering import with_positions
from netfold.plans import combine as cb
from netfold.sources.logs import ShareLogs
from netfold.sources.share import Share

DAY = dt.datetime(2026, 11, 1, 8)
# path, days after DAY on which it was modified, lines; all made up.
FILES = [
    ("/share/inbound/c1/EU Dev 1.csv", 0, ["Source IP", "1.1.1.1", "2.2.2.2"]),
    ("/share/inbound/c1/EU Dev 2.csv", 4, ["Source IP", "1.1.1.1"]),
    ("/share/inbound/c1/EU Dev 3.csv", 2, ["Source IP", "bad"]),
    ("/share/inbound/c1/EU Dev 4.csv", 3, ["Count,source ip\t", "5,1.1.1.1", "5,3.3.3.3", "6,3.3.3.3", "-5.7.x,9"]),
    ("/share/inbound/c2/NA Prod 1.csv", 1, ["Source IP", "4.4.4.4"]),
    ("/share/inbound/c2/NA Prod 2.csv", 6, ["Source IP", "4.4.4.4"]),
    ("/share/outbound/c1/Combined.csv", 0, ["Source IP,Environment"]),
]


def build(spark):
    entries, lines = [], []
    for i, (path, after, body) in enumerate(FILES, 1):
        at = DAY + dt.timedelta(days=after)
        entries.append((i, path, path.rsplit("/", 1)[1], "file", 1, at, at, None, True))
        lines += [(i, n, t) for n, t in enumerate(body, 1)]
    return Share(entries=spark.createDataFrame(entries, made.ENTRY_SCHEMA), lines=spark.createDataFrame(lines, made.LINE_SCHEMA),
                 requests=spark.createDataFrame([], made.REQUEST_SCHEMA))


def test_small_share(spark):
    share = build(spark)
    logs = ShareLogs(share)
    day = lambda n: (DAY + dt.timedelta(days=n)).date()
    assert {tuple(r) for r in feeds.feed_gaps(share).collect()} == {
        ("c1", "EU Dev", day(1), day(3), 3, False), ("c1", "EU Dev", day(5), day(6), 2, True),
        ("c2", "NA Prod", day(2), day(5), 4, False)}
    assert [tuple(r) for r in feeds.pairs_missed_by_header(logs).collect()] == [("3.3.3.3", "EU Dev", 1, 2)]
    assert {tuple(r) for r in cb.compare_with_published(logs).collect()} == {
        ("c1", "1.1.1.1", "EU Dev", "only_new"), ("c1", "2.2.2.2", "EU Dev", "only_new")}
    octets = {r.source_ip: (r.o1, r.o2, r.o3) for r in rw.example_octet_sort(share).collect()}
    assert octets["-5.7.x"] == (-5, 7, None) and octets["1.1.1.1"] == (1, 1, 1)


def test_positions_are_ranks_whatever_the_plan(spark):
    rows = spark.range(0, 40_000, 1, 8).select("id", F.pmod(F.xxhash64("id"), F.lit(5_000)).alias("k"), F.repeat(F.lit("x"), 200).alias("wide"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = with_positions(rows, [F.col("k"), F.col("id")]).select("k", "id", "position").collect()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert [r.position for r in sorted(got, key=lambda r: (r.k, r.id))] == list(range(1, 40_001))
