"""The log reader against the plain-Python reading rules, on made-up and sample shares."""

import random

import brute
import pytest
import share_fixture

from netfold.sources import records
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs
from netfold.sources.records import LogScan


def _compare(share, chunk_bits):
    files = sh.input_files(share.entries).select("file_id", "environment")
    scan = LogScan(share.lines, files, chunk_bits=chunk_bits)
    got = {tuple(r) for r in scan.source_rows.select("file_id", "line_no", "source_ip", "environment").collect()}
    fmap = {r.file_id: r.environment for r in files.collect()}
    lines = [tuple(r) for r in share.lines.collect()]
    heads, rows = brute.scan_files(fmap, lines)
    assert got == set(rows)
    assert len(got) == len(rows)
    got_heads = {r.file_id: list(r.header) for r in scan.headers.collect()}
    assert got_heads == heads
    return scan


@pytest.mark.parametrize("chunk_bits", [17, 1])
def test_made_up_share(spark, chunk_bits):
    share = share_fixture.build(spark)
    scan = _compare(share, chunk_bits)
    rows = {(r.file_id, r.line_no): r.source_ip for r in scan.source_rows.collect()}
    # Reordered header, CRLF endings, a blank line and a short record.
    assert rows[(2, 2)] == "10.1.1.1" and rows[(2, 4)] == "010.1.1.1" and (2, 5) not in rows
    # Quoted header name, a record spanning two lines, a quoted address, a long record.
    assert rows[(3, 4)] == "2.2.2.2" and rows[(3, 6)] == "4.4.4.4" and rows[(3, 8)] == "7.7.7.7 "
    # Reading stops at the undecodable line.
    assert (7, 3) in rows and (7, 5) not in rows
    # The line delivered twice is read once.
    assert list(rows).count((1, 2)) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_shares(spark, data_dir, folder):
    _compare(sh.load_share(spark, f"{data_dir}/{folder}"), 17)


def test_small_chunks_on_sample(spark, data_dir):
    _compare(sh.load_share(spark, f"{data_dir}/sf0.001"), 2)


class _LinesApart(LogScan):
    @property
    def _glued(self):
        raise AssertionError("puts whole records together")


def test_fields_that_never_close(spark):
    # Made-up files of random text with many quotes; most have a quoted field that never closes.
    draw = random.Random(4)
    lines = []
    for file_id in range(120):
        lines.append((file_id, 1, ("a,Source IP,b", "Source IP,a", '"x')[file_id % 3]))
        if file_id % 3 == 2:
            lines.append((file_id, 2, 'y",b,Source IP'))
        lines += [(file_id, n, "".join(draw.choices('",1', (3, 3, 4), k=draw.randrange(9)))) for n in range(3, 15)]
    lines += lines[::7]
    files = {i: "env" for i in range(120)}
    scan = _LinesApart(spark.createDataFrame(lines, "file_id long, line_no long, text string"),
                       spark.createDataFrame(list(files.items()), "file_id long, environment string"), chunk_bits=2)
    got = [tuple(r) for r in scan.source_rows.select("file_id", "line_no", "source_ip", "environment").collect()]
    assert sorted(got) == sorted(brute.scan_files(files, lines)[1])


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(records, "TASK_LINES", 2)
    scan = ShareLogs(share_fixture.build(spark)).scan
    rows = spark.range(4000).selectExpr("id % 2000 div 10 as file_id", "id % 10 as line_no", "string(id % 10) as text")
    lines = sum(row.lines for row in scan._facts.collect())
    once = scan.once(rows)
    assert once.count() == 2000 and once.rdd.getNumPartitions() == max(spark.sparkContext.defaultParallelism, lines // 2 + 1) > 8


def test_quote_state_of_more_lines_is_found_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(records, "STATE_LINES", 2)
    scan = ShareLogs(share_fixture.build(spark)).scan
    lines = sum(row.lines for row in scan._facts.where("spans").collect())
    assert scan._dealt(spark.range(100), "id").rdd.getNumPartitions() == lines // 2 + 1 > 1


def test_addresses_are_found_taking_each_record_apart_once(spark):
    logs = ShareLogs(share_fixture.build(spark))
    plan = logs.scan.source_fields._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" in plan
    assert not [step for step in plan.splitlines() if "Filter" in step and "split(" in step]
    got = [tuple(r) for r in logs.addresses_by("file_id").select("file_id", "source_ip").collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(r.file_id, r.source_ip) for r in logs.valid_rows.collect()}
