"""Results compared value by value with plain Python over the sample logs."""

import os
from collections import defaultdict

import brute
import share_fixture

from netfold import jobs
from netfold.operators import rows as rw
from netfold.sources.logs import ShareLogs
from netfold.sources.share import load_share


def test_quantiles_keep_their_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    values = defaultdict(list)
    for r in rw.traffic_rows(ShareLogs(load_share(spark, folder))).where("count is not null").select("environment", "count").collect():
        values[r["environment"]].append(r["count"])
    found = jobs.approx_count_quantiles(spark, folder).collect()
    assert {r.environment: r.n for r in found} == {e: len(v) for e, v in values.items()}
    for r in found:
        own = sorted(values[r.environment])
        for share, value in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = range(own.index(value) + 1, len(own) - own[::-1].index(value) + 1)
            # In a small group no value may be near enough; then the nearest one counts.
            assert min(abs(x - share * len(own)) for x in ranks) <= max(0.01 * len(own), 0.5), (r, share)


def test_rejected_records_are_kept_apart(spark, scratch_dir):
    logs = ShareLogs(share_fixture.build(spark))
    found = rw.quarantine_records(logs, f"{scratch_dir}/rejected")
    assert {(r.file_id, r.source_ip) for r in found.collect()} == {(7, "300.1.1.1")}
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() + logs.valid_rows.count() == logs.rows.count()


def test_flows_between_environments(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    members = defaultdict(set)
    for r in jobs.combine_logs(spark, folder).collect():
        members[r.ip_key].add(r.environment)
    flows = defaultdict(lambda: [0, set(), set(), []])
    for r in jobs.ingest_traffic_table(spark, folder).collect():
        if brute.is_valid(r.source_ip) and brute.is_valid(r.destination_ip):
            source, destination = brute.ip_key(r.source_ip), brute.ip_key(r.destination_ip)
            for to in members.get(destination, {None}):
                flow = flows[r.environment, to]
                flow[0] += 1
                flow[1].add(source)
                flow[2].add(destination)
                flow[3] += [r.event_count] * (r.event_count is not None)
    want = {(*k, n, len(s), len(d), sum(e) if e else None) for k, (n, s, d, e) in flows.items()}
    assert {tuple(r) for r in jobs.environment_flows(spark, folder).collect()} == want and want
