"""Results kept in a form that later jobs read in part: daily sketches and the address table."""

import datetime as dt
import glob
import ipaddress
from collections import defaultdict

import brute
from pyspark.sql import functions as F

from netfold import jobs
from netfold.plans import sketches
from netfold.sinks import address_table
from netfold.sources.logs import ShareLogs
from netfold.sources.share import input_files, load_share


def test_sketches_of_batches_count_weeks(spark, data_dir, scratch_dir):
    share = load_share(spark, f"{data_dir}/sf0.01")
    for rest in (0, 1, 1):  # the second batch is sent twice
        files = input_files(share.entries).where(F.col("file_id") % 2 == rest)
        new = sketches.add_sketches(ShareLogs(share, files=files, carry=("modified_at",)), f"{scratch_dir}/sketches", str(rest))
    assert not new
    rows = ShareLogs(share, carry=("modified_at",)).valid_rows.select(F.to_date("modified_at"), "environment", "source_ip").distinct().collect()
    exact, days = defaultdict(set), {day for day, *_ in rows}
    for day, environment, ip in rows:
        for later in range(7):
            if day + dt.timedelta(later) in days:
                exact[environment, day + dt.timedelta(later)].add(ip)
    found = {(r.environment, r.last_day): r.addresses for r in sketches.trailing_addresses(spark, f"{scratch_dir}/sketches").collect()}
    assert found.keys() == exact.keys() and found
    assert all(abs(found[key] - len(ips)) <= max(0.04 * len(ips), 1) for key, ips in exact.items())
    one_pass = {(r.environment, r.last_day): r.addresses for r in jobs.trailing_week_addresses(spark, f"{data_dir}/sf0.01").collect()}
    assert one_pass.keys() == found.keys()
    assert all(abs(one_pass[key] - len(ips)) <= max(0.04 * len(ips), 1) for key, ips in exact.items())


def test_reserved_blocks_of_the_sample(spark, data_dir):
    pairs = {(r.source_ip, r.environment) for r in jobs.combine_logs(spark, f"{data_dir}/sf0.001").collect()}
    want = set()
    for ip, environment in pairs:
        key = brute.ip_key(ip)
        for first, prefix, use in address_table.RESERVED_BLOCKS:
            if key < 2**32 and ipaddress.ip_address(key) in ipaddress.ip_network(f"{first}/{prefix}"):
                want.add((ip, environment, key, use))
    found = list(map(tuple, jobs.reserved_addresses(spark, f"{data_dir}/sf0.001").collect()))
    assert set(found) == want and len(found) == len(want) > 0


def test_lookup_opens_no_other_file(spark, scratch_dir):
    ips = [f"{a}.{b}.0.{c}" for a in (9, 10, 11, 172) for b in (0, 16, 200) for c in (1, 2)]
    rows = spark.createDataFrame([(ip, "EU Dev", brute.ip_key(ip)) for ip in ips], "source_ip string, environment string, ip_key bigint")
    folder = f"{scratch_dir}/addresses"
    assert address_table.write_address_table(rows, folder) and not address_table.write_address_table(rows, folder)
    for path in glob.glob(f"{folder}/block=9/*") + glob.glob(f"{folder}/block=11/*"):
        with open(path, "wb") as f:
            f.write(b"made unreadable for the test")
    found = {(r.source_ip, r.use) for r in address_table.find_blocks(spark, folder).collect()}
    assert found == {(ip, "private") for ip in ips if ip.startswith(("10.", "172.16."))}
