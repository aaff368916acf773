"""Jobs end to end on the sample and made-up shares, checked against plain Python or SQL."""

import ipaddress
import os
from collections import Counter, defaultdict

import brute
import duckdb
import pytest
import share_fixture
from pyspark.sql import functions as F

from netfold import jobs
from netfold.operators import analytics as an
from netfold.operators import files as fo
from netfold.plans import combine as cb
from netfold.sinks import publish
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    share = sh.load_share(spark, folder)
    files = {r.file_id: r.environment for r in sh.input_files(share.entries).collect()}
    _, rows = brute.scan_files(files, [tuple(r) for r in share.lines.collect()])
    valid = [r for r in rows if brute.is_valid(r[2])]
    return folder, ShareLogs(share), rows, valid


def _order(pair):
    ip, env = pair
    return (brute.ip_key(ip), env, ip)


def test_combine_logs_matches_python(spark, sample):
    folder, logs, _, valid = sample
    pairs = sorted({(ip, env) for _, _, ip, env in valid}, key=_order)
    got = jobs.combine_logs(spark, folder).orderBy("position").collect()
    assert [(r.source_ip, r.environment) for r in got] == pairs
    assert [r.position for r in got] == list(range(1, len(pairs) + 1))
    assert [r.ip_key for r in got] == [brute.ip_key(ip) for ip, _ in pairs]


def test_strict_result_is_canonical_subset(spark, sample):
    folder, _, _, valid = sample
    want = {(ip, env) for _, _, ip, env in valid if brute.CANONICAL.fullmatch(ip)}
    got = {(r.source_ip, r.environment) for r in jobs.combine_logs_strict(spark, folder).collect()}
    assert got == want


def test_counts_and_pairs(spark, sample):
    folder, logs, rows, valid = sample
    assert jobs.scan_csv_by_header(spark, folder).count() == len(rows)
    assert jobs.union_batches(spark, folder).count() == len(valid)
    assert jobs.rejected_records(spark, folder).count() == len(rows) - len(valid)
    agg = {(r.source_ip, r.environment): (r.records, r.files) for r in jobs.aggregate_pairs(spark, folder).collect()}
    want = defaultdict(lambda: [0, set()])
    for fid, _, ip, env in valid:
        want[(ip, env)][0] += 1
        want[(ip, env)][1].add(fid)
    assert agg == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_merge_partials_equals_one_pass(spark, sample):
    folder, _, _, valid = sample
    got = {(r.source_ip, r.environment): r.batches for r in jobs.merge_partials(spark, folder).collect()}
    want = defaultdict(set)
    for fid, _, ip, env in valid:
        want[(ip, env)].add(fid % 18)
    assert got == {k: len(v) for k, v in want.items()}


def test_reduce_partials_union_is_distinct_pairs(spark, sample):
    folder, _, _, valid = sample
    got = jobs.reduce_partials(spark, folder).collect()
    assert {(r.source_ip, r.environment) for r in got} == {(ip, env) for _, _, ip, env in valid}
    assert len(got) == len({(r.runner_id, r.source_ip, r.environment) for r in got})


def test_ranges_and_cidr_cover(spark, sample):
    folder, _, _, valid = sample
    keys = defaultdict(set)
    for _, _, ip, env in valid:
        keys[env].add(brute.ip_key(ip))
    ranges = jobs.address_ranges(spark, folder).collect()
    for env, ks in keys.items():
        runs = sorted((r.range_start, r.range_end) for r in ranges if r.environment == env)
        assert sum(e - s + 1 for s, e in runs) == len(ks)
        assert all(b[0] > a[1] + 1 for a, b in zip(runs, runs[1:]))
    blocks = jobs.cidr_cover(spark, folder).collect()
    for env, ks in keys.items():
        nets = [ipaddress.IPv4Network((k, 32)) for k in ks if k <= 0xFFFFFFFF]
        want = sorted(str(n) for n in ipaddress.collapse_addresses(nets))
        assert sorted(r.network for r in blocks if r.environment == env) == want


def test_top_addresses(spark, sample):
    folder, _, _, valid = sample
    counts = Counter((env, ip) for _, _, ip, env in valid)
    got = jobs.top_addresses_by_records(spark, folder).collect()
    for env in {e for e, _ in counts}:
        ranked = sorted(((-n, brute.ip_key(ip), ip) for (e, ip), n in counts.items() if e == env))[:10]
        mine = sorted((r.rank, r.source_ip) for r in got if r.environment == env)
        assert [ip for _, ip in mine] == [ip for _, _, ip in ranked]


def test_approximate_jobs_within_bounds(spark, sample):
    folder, _, _, valid = sample
    exact = defaultdict(set)
    for _, _, ip, env in valid:
        exact[env].add(ip)
        exact[None].add(ip)
    for r in jobs.approx_distinct_addresses(spark, folder).collect():
        assert abs(r.estimate - len(exact[r.environment])) <= 0.05 * len(exact[r.environment])
    total = len(valid)
    per_ip = Counter(ip for _, _, ip, _ in valid)
    hh = {r.source_ip: r.share for r in jobs.approx_heavy_hitters(spark, folder).collect()}
    assert {ip for ip, n in per_ip.items() if n >= 0.01 * total} <= set(hh)
    assert all(per_ip[ip] >= 0.009 * total for ip in hh)


def test_listing_jobs_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ("share_entries", "file_lines", "run_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for job, sql in ((jobs.scan_recursive, fo.SCAN_RECURSIVE_SQL), (jobs.filter_file_name, fo.FILTER_FILE_NAME_SQL),
                     (jobs.project_environment, fo.PROJECT_ENVIRONMENT_SQL), (jobs.name_tokens, fo.NAME_TOKENS_SQL)):
        want = sorted(map(tuple, con.execute(sql).fetchall()), key=repr)
        assert sorted(map(tuple, job(spark, folder).collect()), key=repr) == want, job


def test_publish_writes_bytes_and_replaces(spark, scratch_dir):
    share = share_fixture.build(spark)
    logs = ShareLogs(share)
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(publish.OutputFolderMissing):
        cb.run_combine(logs, out)
    os.makedirs(out)
    keep = os.path.join(out, "Asia Prod 1.csv")
    with open(keep, "w") as f:
        f.write("Source IP\n1.1.1.1\n")
    with open(os.path.join(out, "Combined.csv"), "w") as f:
        f.write("old\n")
    assert cb.run_combine(logs, out)
    data = open(os.path.join(out, "Combined.csv"), "rb").read()
    lines = [r.text for r in cb.result_lines(logs).orderBy("line_no").collect()]
    assert data == ("\n".join(lines) + "\n").encode("utf-8")
    assert sorted(n for n in os.listdir(out) if not n.endswith(".crc")) == ["Asia Prod 1.csv", "Combined.csv"]
    empty = ShareLogs(share, files=sh.input_files(share.entries).where(F.col("file_id") == 4))
    assert not cb.run_combine(empty, out)
    assert os.path.getsize(os.path.join(out, "Combined.csv")) == 0  # no outdated result stays


def test_region_stage_rollup_levels(spark, sample):
    folder, _, _, valid = sample
    got = {(r.level, r.region, r.stage): (r.addresses, r.records) for r in jobs.region_stage_rollup(spark, folder).collect()}
    ips = {ip for _, _, ip, _ in valid}
    assert got[("all", None, None)] == (len(ips), len(valid))
