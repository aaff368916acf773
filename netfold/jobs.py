"""Every job as a function of (spark, folder), where folder holds the share's tables.

Each function loads ``share_entries``, ``file_lines`` and ``run_requests``
from ``folder`` and returns the job's result.  Building it may already run
jobs, such as the scan that later stages share.  Jobs that
also publish files have a separate function taking an output folder (see
:mod:`netfold.plans.combine` and :mod:`netfold.sinks.publish`).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from netfold.functions import ipv4
from netfold.operators import analytics as an
from netfold.operators import feeds as fd
from netfold.operators import files as fo
from netfold.operators import flows as fl
from netfold.operators import rows as rw
from netfold.plans import combine as cb
from netfold.plans import partials as pt
from netfold.plans import runs as rn
from netfold.plans import sketches as sk
from netfold.session import stored, work_dir
from netfold.sinks import address_table as at
from netfold.sources.logs import ShareLogs
from netfold.sources.share import load_share

REFRESH_T0 = dt.datetime(2026, 11, 15)
REFRESH_T1 = dt.datetime(2026, 12, 1)


def _logs(spark: SparkSession, folder: str) -> ShareLogs:
    return ShareLogs(load_share(spark, folder))


# Listing and names
def scan_recursive(spark, folder) -> DataFrame:
    return fo.scan_recursive(load_share(spark, folder))


def filter_file_name(spark, folder) -> DataFrame:
    return fo.filter_file_name(load_share(spark, folder))


def project_environment(spark, folder) -> DataFrame:
    return fo.project_environment(load_share(spark, folder))


def name_tokens(spark, folder) -> DataFrame:
    return fo.name_tokens(load_share(spark, folder))


def environment_variants(spark, folder) -> DataFrame:
    return fo.environment_variants(load_share(spark, folder))


# Files and headers
def usable_files(spark, folder) -> DataFrame:
    return fo.usable_files(_logs(spark, folder))


def file_audit(spark, folder) -> DataFrame:
    return fo.file_audit(_logs(spark, folder))


def header_catalog(spark, folder) -> DataFrame:
    return fo.header_catalog(_logs(spark, folder))


def duplicate_files(spark, folder) -> DataFrame:
    return fo.duplicate_files(load_share(spark, folder))


def decode_failures(spark, folder) -> DataFrame:
    return fo.decode_failures(load_share(spark, folder))


def stale_partials(spark, folder) -> DataFrame:
    return fo.stale_partials(load_share(spark, folder))


# Records
def scan_csv_by_header(spark, folder) -> DataFrame:
    return rw.scan_csv_by_header(_logs(spark, folder))


def scan_csv_ragged_rows(spark, folder) -> DataFrame:
    return rw.scan_csv_ragged_rows(_logs(spark, folder))


def scan_csv_glob(spark, folder) -> DataFrame:
    return rw.scan_csv_glob(load_share(spark, folder))


def record_counts_per_file(spark, folder) -> DataFrame:
    return rw.record_counts_per_file(_logs(spark, folder))


def filter_valid_ip(spark, folder) -> DataFrame:
    return rw.filter_valid_ip(_logs(spark, folder))


def rejected_records(spark, folder) -> DataFrame:
    return rw.quarantine_records(_logs(spark, folder), f"{work_dir(spark)}/rejected-{uuid.uuid4().hex}")


def ip_to_long(spark, folder) -> DataFrame:
    return rw.ip_to_long(_logs(spark, folder))


def ip_octets(spark, folder) -> DataFrame:
    return rw.ip_octets(_logs(spark, folder))


def address_forms(spark, folder) -> DataFrame:
    return rw.address_forms(_logs(spark, folder))


def address_key_collisions(spark, folder) -> DataFrame:
    return rw.address_key_collisions(_logs(spark, folder))


def example_octet_sort(spark, folder) -> DataFrame:
    return rw.example_octet_sort(load_share(spark, folder))


def ingest_traffic_table(spark, folder) -> DataFrame:
    return stored(rw.traffic_table(ShareLogs(load_share(spark, folder), carry=("modified_at",))))


# Pairs
def distinct_pairs(spark, folder) -> DataFrame:
    return rw.distinct_pairs(_logs(spark, folder))


def union_batches(spark, folder) -> DataFrame:
    return rw.union_batches(_logs(spark, folder))


def aggregate_pairs(spark, folder) -> DataFrame:
    return rw.aggregate_pairs(_logs(spark, folder))


def sort_by_ip(spark, folder) -> DataFrame:
    return rw.sort_by_ip(_logs(spark, folder))


def pair_traffic_totals(spark, folder) -> DataFrame:
    return rw.pair_traffic_totals(_logs(spark, folder))


def merge_partials(spark, folder) -> DataFrame:
    return pt.merge_partials(_logs(spark, folder), work_dir(spark))


def reduce_partials(spark, folder) -> DataFrame:
    return pt.reduce_partials(_logs(spark, folder))


def collect_partials(spark, folder) -> DataFrame:
    return pt.collect_partials(load_share(spark, folder))


# The combined result
def combine_logs(spark, folder) -> DataFrame:
    return cb.combined(_logs(spark, folder))


def combine_logs_strict(spark, folder) -> DataFrame:
    return cb.combined_strict(_logs(spark, folder))


def publish_combined_csv(spark, folder) -> DataFrame:
    return cb.result_lines(_logs(spark, folder))


def publish_combined_counts(spark, folder) -> DataFrame:
    return cb.counted_lines(_logs(spark, folder))


def per_collector_combined(spark, folder) -> DataFrame:
    return cb.per_collector_combined(_logs(spark, folder))


def compare_with_published(spark, folder) -> DataFrame:
    return cb.compare_with_published(_logs(spark, folder))


def refresh_combined(spark, folder) -> DataFrame:
    return cb.refresh_changes(load_share(spark, folder), REFRESH_T0, REFRESH_T1)


def pairs_lost_by_removal(spark, folder) -> DataFrame:
    return cb.pairs_lost_by_removal(load_share(spark, folder))


# Analytics
def addresses_per_environment(spark, folder) -> DataFrame:
    return an.addresses_per_environment(_logs(spark, folder))


def shared_addresses(spark, folder) -> DataFrame:
    return an.shared_addresses(_logs(spark, folder))


def environment_overlap(spark, folder) -> DataFrame:
    return an.environment_overlap(_logs(spark, folder))


def subnet_rollup(spark, folder) -> DataFrame:
    return an.subnet_rollup(_logs(spark, folder))


def address_ranges(spark, folder) -> DataFrame:
    return an.address_ranges(_logs(spark, folder))


def cidr_cover(spark, folder) -> DataFrame:
    return an.cidr_cover(_logs(spark, folder))


def address_groups_by_environment_set(spark, folder) -> DataFrame:
    return an.address_groups_by_environment_set(_logs(spark, folder))


def region_stage_rollup(spark, folder) -> DataFrame:
    return an.region_stage_rollup(_logs(spark, folder))


def first_last_seen(spark, folder) -> DataFrame:
    return an.first_last_seen(_logs(spark, folder))


def daily_new_pairs(spark, folder) -> DataFrame:
    return an.daily_new_pairs(load_share(spark, folder))


def daily_distinct_addresses(spark, folder) -> DataFrame:
    return an.daily_distinct_addresses(_logs(spark, folder))


def top_addresses_by_records(spark, folder) -> DataFrame:
    return an.top_addresses_by_records(_logs(spark, folder))


def top_talkers_by_count(spark, folder) -> DataFrame:
    return an.top_talkers_by_count(_logs(spark, folder))


def approx_distinct_addresses(spark, folder) -> DataFrame:
    return an.approx_distinct_addresses(_logs(spark, folder))


def approx_heavy_hitters(spark, folder) -> DataFrame:
    return an.approx_heavy_hitters(_logs(spark, folder))


def environment_flows(spark, folder) -> DataFrame:
    return fl.environment_flows(ShareLogs(load_share(spark, folder), carry=("modified_at",)))


def trailing_week_addresses(spark, folder) -> DataFrame:
    sketches = f"{work_dir(spark)}/sketches-{uuid.uuid4().hex}"
    sk.add_sketches(ShareLogs(load_share(spark, folder), carry=("modified_at",)), sketches, "all")
    return sk.trailing_addresses(spark, sketches)


def reserved_addresses(spark, folder) -> DataFrame:
    table = f"{work_dir(spark)}/addresses-{uuid.uuid4().hex}"
    at.write_address_table(_logs(spark, folder).pairs.withColumn("ip_key", ipv4.address_key("source_ip")), table)
    return at.find_blocks(spark, table)


def approx_count_quantiles(spark, folder) -> DataFrame:
    return an.approx_count_quantiles(_logs(spark, folder))


def traffic_outlier_scores(spark, folder) -> DataFrame:
    return an.traffic_outlier_scores(_logs(spark, folder))


def collector_summary(spark, folder) -> DataFrame:
    return an.collector_summary(_logs(spark, folder))


def feed_gaps(spark, folder) -> DataFrame:
    return fd.feed_gaps(load_share(spark, folder))


def pairs_missed_by_header(spark, folder) -> DataFrame:
    return fd.pairs_missed_by_header(_logs(spark, folder))


# Launch requests
def resolve_run_settings(spark, folder) -> DataFrame:
    return rn.resolve_run_settings(load_share(spark, folder).requests).drop("requested_at")


def launch_requests(spark, folder) -> DataFrame:
    return rn.launch_requests(load_share(spark, folder))


def last_ok_run_per_output(spark, folder) -> DataFrame:
    return rn.last_ok_run_per_output(load_share(spark, folder))


def execute_run_requests(spark, folder) -> DataFrame:
    return rn.execute_run_requests(load_share(spark, folder))


def runner_coverage(spark, folder) -> DataFrame:
    return rn.runner_coverage(load_share(spark, folder))
