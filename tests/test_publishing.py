"""Publishing variants, partials, the typed table, runner coverage and the maintained result."""

import os
from collections import defaultdict

import brute
import share_fixture
from pyspark.sql import functions as F

from netfold import jobs
from netfold.plans import combine as cb
from netfold.plans import partials as pt
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs
from netfold.streaming import maintained


def _folder(*parts):
    path = os.path.join(*parts)
    os.makedirs(path)
    return path


def _lines(*path):
    with open(os.path.join(*path), newline="") as f:
        return f.read().split("\n")


def test_partials_and_variants_are_published(spark, scratch_dir):
    share = share_fixture.build(spark)
    logs = ShareLogs(share)
    out = _folder(scratch_dir, "partials")
    with open(os.path.join(out, ".Combined_0.csv"), "w") as f:
        f.write("outdated\n")
    # Of two runners, files 2 and 4 belong to runner 0 and files 1, 3 and 7 to runner 1.
    assert pt.publish_partials(logs, out, runners=2) == [0, 1]
    assert _lines(out, ".Combined_0.csv") == ["Source IP,Environment", "010.1.1.1,NA Prod", "10.1.1.1,NA Prod", ""]
    assert len(_lines(out, ".Combined_1.csv")) == 8
    assert cb.run_combine(logs, out, lines=cb.strict_lines)
    assert "010.1.1.1,NA Prod" not in _lines(out, "Combined.csv") and "10.1.1.1,NA Prod" in _lines(out, "Combined.csv")
    assert cb.run_combine(logs, out, lines=cb.counted_lines)
    assert _lines(out, "Combined.csv")[0] == "Source IP,Environment,Count" and "9.1.1.1,Asia Prod,2" in _lines(out, "Combined.csv")
    folders = {c: _folder(scratch_dir, c) for c in ("c1", "c3", "c9")}
    assert cb.publish_per_collector(logs, folders) == ["c1", "c3"]
    assert _lines(folders["c3"], "Combined.csv") == ["Source IP,Environment", "1.2.3.4,eu Prod", ""] and not os.listdir(folders["c9"])
    assert pt.publish_collected(share, {"/share/outbound/c1": out}) == ["/share/outbound/c1"]
    assert _lines(out, "Combined.csv") == ["Source IP,Environment", "1.1.1.1,A B", ""]


def test_typed_table_keeps_every_field(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    share = sh.load_share(spark, folder)
    files = {r.file_id: r.environment for r in sh.input_files(share.entries).collect()}
    per_file = defaultdict(list)
    for r in share.lines.collect():
        if r.file_id in files:
            per_file[r.file_id].append((r.line_no, r.text))
    want = {}
    for key, lines in per_file.items():
        records, _ = brute.parse_records(lines)
        header = records[0][1] if records else []
        if "Source IP" not in header:
            continue
        rate = "Events per Second" if "Events per Second" in header else "Events / Second"
        at = [header.index(n) if n in header else None for n in ("Source IP", "Destination IP", "Count", rate, "Note")]
        for line_no, fields in records[1:]:
            text = [fields[i] if i is not None and i < len(fields) else None for i in at]
            if text[0] is not None:
                for i in (2, 3):
                    digits = (text[i] or "").removeprefix("-")
                    text[i] = int(text[i]) if digits.isascii() and digits.isdigit() else None
                want[key, line_no] = (*text, [x for i, x in enumerate(fields) if i not in at])
    rows = jobs.ingest_traffic_table(spark, folder).collect()
    assert {(r.file_id, r.line_no): (r.source_ip, r.destination_ip, r.event_count, r.event_rate, r.note, r.other_fields) for r in rows} == want
    assert len(rows) == len(want)


def test_maintained_result_follows_arrivals_and_removals(spark, scratch_dir):
    share = share_fixture.build(spark)
    feed, out = _folder(scratch_dir, "feed"), _folder(scratch_dir, "out")
    events = maintained.file_events(share.entries)
    go = lambda: [tuple(r) for r in maintained.maintain(spark, share, feed, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint", out)
                  .orderBy("position").collect()]
    events.where("change = 1 and file_id in (1, 9)").coalesce(1).write.mode("append").parquet(feed)
    assert [r[0] for r in go()] == ["1.0.0.0", "9.1.1.1", "10.1.1.1"]
    # The stream stopped; it goes on with what has come since, a removal among it.
    events.where("not (change = 1 and file_id in (1, 9))").coalesce(1).write.mode("append").parquet(feed)
    want = [tuple(r) for r in cb.combined(ShareLogs(share)).orderBy("position").collect()]
    assert go() == want == go()
    assert _lines(out, "Combined.csv") == ["Source IP,Environment", *[f"{r[0]},{r[1]}" for r in want], ""]
    gone = events.where("change = 1").withColumn("change", F.lit(-1)).where("file_id <> 9")
    gone.coalesce(1).write.mode("append").parquet(feed)
    assert go() == [] and os.path.getsize(os.path.join(out, "Combined.csv")) == 0
