"""Analytics over the valid records and distinct pairs.

Everything here is an aggregation over already deduplicated data.  Per-group
rankings are built so that no single environment or address has to fit one
task: top-k runs in two salted stages, consecutive runs use distributed ranks,
and pairwise environment overlap is computed from environment *sets* (one row
per distinct set) rather than from every address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netfold.functions import ipv4
from netfold.functions import names as nm
from netfold.operators import rows as rw
from netfold.operators.ordering import with_positions
from netfold.session import stored
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs

TOP_SALT_BUCKETS = 64
MAX_IPV4_KEY = 4294967295


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based INT rank.

    Two stages: a top-k inside each (group, salt) bucket, then a top-k over at
    most ``k * TOP_SALT_BUCKETS`` candidates per group.  Exact, and a group with
    millions of rows never lands in one task.
    """
    salt = F.pmod(F.xxhash64(*[c for c in df.columns if c not in group]), F.lit(TOP_SALT_BUCKETS))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    cand = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(rank_name, F.row_number().over(w2).cast("int")).where(F.col(rank_name) <= k)


def addresses_per_environment(logs: ShareLogs) -> DataFrame:
    """Per environment with a usable file: files, records, valid records, distinct addresses and keys."""
    usable = logs.scan.usable.select("file_id").join(logs.files.select("file_id", "environment"), "file_id")
    files = usable.groupBy("environment").agg(F.count("*").alias("files"))
    valid = ipv4.is_valid_address("source_ip")
    recs = logs.rows.groupBy("environment").agg(
        F.count("*").alias("records"), F.count(F.when(valid, 1)).alias("valid_records"))
    distinct = logs.pairs.groupBy("environment").agg(
        F.count("*").alias("distinct_addresses"),
        F.countDistinct(ipv4.address_key("source_ip")).alias("distinct_keys"))
    out = files.join(recs, "environment", "left").join(distinct, "environment", "left")
    counts = ("records", "valid_records", "distinct_addresses", "distinct_keys")
    return out.select("environment", "files", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def _environment_sets(logs: ShareLogs) -> DataFrame:
    """One row per address text: its sorted set of environments (bounded by the environment count)."""
    return logs.pairs.groupBy("source_ip").agg(F.sort_array(F.collect_set("environment")).alias("environments"))


def shared_addresses(logs: ShareLogs) -> DataFrame:
    """Addresses paired with two or more environments."""
    sets = _environment_sets(logs)
    return sets.where(F.size("environments") >= 2).select(
        "source_ip", "environments", F.size("environments").cast("bigint").alias("n_environments"))


def address_groups_by_environment_set(logs: ShareLogs) -> DataFrame:
    """Addresses counted by the exact set of environments they occur in."""
    return _environment_sets(logs).groupBy("environments").agg(F.count("*").alias("addresses")).select(
        "environments", F.size("environments").cast("int").alias("n_environments"), "addresses")


def environment_overlap(logs: ShareLogs) -> DataFrame:
    """Shared address count and Jaccard similarity of every two environments that share an address.

    Addresses are first collapsed to their environment set, so the pairwise
    expansion runs over distinct sets, not over addresses.
    """
    groups = _environment_sets(logs).where(F.size("environments") >= 2).groupBy("environments").agg(
        F.count("*").alias("n"))
    a = groups.select("environments", "n", F.posexplode("environments").alias("ia", "env_a"))
    pairs = a.select("n", "env_a", F.explode(F.slice("environments", F.col("ia") + 2, 1 << 30)).alias("env_b"))
    shared = pairs.groupBy("env_a", "env_b").agg(F.sum("n").alias("shared"))
    sizes = logs.pairs.groupBy("environment").agg(F.count("*").alias("size"))
    sa = sizes.select(F.col("environment").alias("env_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("environment").alias("env_b"), F.col("size").alias("size_b"))
    out = shared.join(sa, "env_a").join(sb, "env_b")
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return out.select("env_a", "env_b", F.col("shared").cast("bigint").alias("shared"),
                      union.cast("bigint").alias("union_size"),
                      (F.col("shared") / union).cast("double").alias("jaccard"))


def subnet_rollup(logs: ShareLogs) -> DataFrame:
    """Distinct addresses and keys per environment and /24 network."""
    keyed = logs.pairs.withColumn("ip_key", ipv4.address_key("source_ip"))
    keyed = keyed.withColumn("prefix_key", F.floor(F.col("ip_key") / 256).cast("bigint"))
    # First three parts as decimal numbers without leading zeros.
    parts = [F.regexp_extract("source_ip", r"\A([0-9]+)\.([0-9]+)\.([0-9]+)\.", i).cast("decimal(38,0)")
             .cast("string") for i in (1, 2, 3)]
    keyed = keyed.withColumn("prefix", F.concat_ws(".", *parts))
    return keyed.groupBy("environment", "prefix_key").agg(
        F.min("prefix").alias("prefix"), F.count("*").alias("addresses"),
        F.countDistinct("ip_key").alias("keys"))


def _environment_keys(logs: ShareLogs) -> DataFrame:
    return logs.pairs.select("environment", ipv4.address_key("source_ip").alias("ip_key")).distinct()


def address_ranges(logs: ShareLogs) -> DataFrame:
    """Maximal runs of consecutive numeric keys per environment (gaps and islands).

    A key minus its rank is constant along a run; ranks come from
    :func:`with_positions`, which spreads a large environment over many tasks.
    """
    keys = _environment_keys(logs)
    ranked = with_positions(keys, [F.col("ip_key")], ["environment"], name="rk")
    return (ranked.groupBy("environment", (F.col("ip_key") - F.col("rk")).alias("island"))
            .agg(F.min("ip_key").alias("range_start"), F.max("ip_key").alias("range_end"),
                 F.count("*").alias("n_keys"))
            .select("environment", "range_start", "range_end", "n_keys"))


def cidr_cover(logs: ShareLogs) -> DataFrame:
    """Fewest CIDR blocks covering exactly each environment's key set (keys up to 2^32 - 1).

    Maximal runs never share a block, and inside a run a block of size 2^k is
    part of the cover exactly when it lies in the run and its aligned parent
    block does not; at each level at most the first and the last aligned block
    qualify, so each run expands to at most 66 candidates.
    """
    keys = _environment_keys(logs).where(F.col("ip_key") <= MAX_IPV4_KEY)
    ranked = with_positions(keys, [F.col("ip_key")], ["environment"], name="rk")
    runs = ranked.groupBy("environment", (F.col("ip_key") - F.col("rk")).alias("island")).agg(
        F.min("ip_key").alias("s"), F.max("ip_key").alias("e"))
    lv = runs.select("environment", "s", "e", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("k"))
    b = F.expr("shiftleft(CAST(1 AS BIGINT), k)")
    lo = F.ceil(F.col("s") / b).cast("bigint") * b
    hi = F.floor((F.col("e") + 1) / b).cast("bigint") * b
    pb = b * 2
    plo = F.ceil(F.col("s") / pb).cast("bigint") * pb
    phi = F.floor((F.col("e") + 1) / pb).cast("bigint") * pb
    lv = lv.select("environment", "k", b.alias("b"), lo.alias("lo"), hi.alias("hi"), plo.alias("plo"),
                   phi.alias("phi"))
    cand = lv.select("environment", "k", "b", "lo", "hi", "plo", "phi",
                     F.explode(F.array(F.col("lo"), F.col("hi") - F.col("b"))).alias("x")).distinct()
    inside = (F.col("x") >= F.col("lo")) & (F.col("x") + F.col("b") <= F.col("hi"))
    in_parent = (F.col("x") >= F.col("plo")) & (F.col("x") + F.col("b") <= F.col("phi"))
    blocks = cand.where(inside & ~in_parent)
    plen = (F.lit(32) - F.col("k")).cast("int")
    return blocks.select(
        "environment", F.col("x").alias("first_key"), (F.col("x") + F.col("b") - 1).alias("last_key"),
        plen.alias("prefix_len"), F.concat(ipv4.dotted_quad("x"), F.lit("/"), plen.cast("string")).alias("network"))


def region_stage_rollup(logs: ShareLogs) -> DataFrame:
    """Distinct addresses and records by region and stage with subtotals (a cube)."""
    files = logs.files.select("file_id", nm.name_tokens("name").alias("t"))
    rows = logs.valid_rows.select("file_id", "source_ip").join(
        files.select("file_id", F.col("t").getItem(0).alias("region"), F.col("t").getItem(1).alias("stage")),
        "file_id")
    cube = rows.cube("region", "stage").agg(
        F.countDistinct("source_ip").alias("addresses"), F.count("*").alias("records"),
        F.grouping_id("region", "stage").alias("g"))
    level = (F.when(F.col("g") == 0, "region_stage").when(F.col("g") == 1, "region")
             .when(F.col("g") == 2, "stage").otherwise("all"))
    return cube.select(level.alias("level"), "region", "stage", "addresses", "records")


def first_last_seen(logs: ShareLogs) -> DataFrame:
    """Per pair: earliest and latest modification time of the files holding it, and how many files."""
    files = logs.files.select("file_id", "modified_at")
    rows = logs.valid_rows.select("file_id", "source_ip", "environment").join(files, "file_id")
    return rows.groupBy("source_ip", "environment").agg(
        F.min("modified_at").alias("first_modified_at"), F.max("modified_at").alias("last_modified_at"),
        F.countDistinct("file_id").alias("files"))


def daily_distinct_addresses(logs: ShareLogs) -> DataFrame:
    """Distinct valid addresses and records per environment and modification day."""
    files = logs.files.select("file_id", F.to_date("modified_at").alias("day"))
    rows = logs.valid_rows.select("file_id", "source_ip", "environment").join(files, "file_id")
    return rows.groupBy("day", "environment").agg(
        F.countDistinct("source_ip").alias("addresses"), F.count("*").alias("records"))


def first_arrivals(share: sh.Share) -> DataFrame:
    """Every pair ever delivered by an accepted input file, with its first arrival time.

    Files count whether or not they were later removed.
    """
    files = (share.entries.where((F.col("kind") == "file") & F.col("path").startswith(sh.INBOUND_ROOT)
                                 & nm.name_accepted("name"))
             .select(F.col("entry_id").alias("file_id"), nm.environment("name").alias("environment"),
                     "arrived_at", "removed_at"))
    logs = ShareLogs(share, files=files, carry=("arrived_at",))
    return logs.valid_rows.groupBy("source_ip", "environment").agg(F.min("arrived_at").alias("first_arrived_at"))


def daily_new_pairs(share: sh.Share) -> DataFrame:
    """Pairs counted on the day they first arrived, per environment."""
    return first_arrivals(share).groupBy(F.to_date("first_arrived_at").alias("day"), "environment").agg(
        F.count("*").alias("new_pairs"))


def top_addresses_by_records(logs: ShareLogs, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most records in each environment."""
    counts = logs.valid_rows.groupBy("environment", "source_ip").agg(F.count("*").alias("records"))
    counts = counts.withColumn("ip_key", ipv4.address_key("source_ip"))
    order = [F.col("records").desc(), F.col("ip_key").asc(), F.col("source_ip").asc()]
    return top_k_per_group(counts, ["environment"], order, k).select("environment", "rank", "source_ip", "records")


def top_talkers_by_count(logs: ShareLogs, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the largest summed event count over all environments."""
    totals = rw.pair_traffic_totals(logs).groupBy("source_ip").agg(
        F.sum("total_count").alias("total_count"), F.count("*").alias("environments"))
    totals = totals.where(F.col("total_count").isNotNull()).withColumn("ip_key", ipv4.address_key("source_ip"))
    order = [F.col("total_count").desc(), F.col("ip_key").asc(), F.col("source_ip").asc()]
    top = totals.orderBy(*order).limit(k)
    # At most k rows remain, so a global window is cheap here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "source_ip", "total_count", "environments")


def approx_distinct_addresses(logs: ShareLogs, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid addresses per environment and overall."""
    rows = logs.valid_rows.select("environment", "source_ip")
    est = rows.rollup("environment").agg(F.approx_count_distinct("source_ip", rsd).alias("estimate"),
                                          F.grouping("environment").alias("g"))
    return est.select(F.when(F.col("g") == 0, F.col("environment")).alias("environment"),
                      F.col("estimate").cast("double").alias("estimate"))


def approx_heavy_hitters(logs: ShareLogs, threshold: float = 0.01) -> DataFrame:
    """Addresses carrying at least ``threshold`` of all valid records, with their share.

    Counts are combined map-side before the shuffle, so a hot address costs one
    partial row per task.  The share is exact, well within the allowed error.
    """
    counts = logs.valid_rows.groupBy("source_ip").agg(F.count("*").alias("n"))
    total = logs.valid_rows.agg(F.count("*").alias("total"))
    # One-row total joined on a constant key: no cross join.
    shares = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return shares.where(F.col("n") >= F.col("total") * threshold).select(
        "source_ip", (F.col("n") / F.col("total")).cast("double").alias("share"))


#: Values from which the quantile sketch keeps its bound.
SMALL_GROUP = 500


def approx_count_quantiles(logs: ShareLogs) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-record counts per environment.

    A reported value's rank is within 1 % of the number of values from the rank asked for.  The sketch
    may miss by one place, which is more than that for a small environment, so these are counted out.
    """
    shares = (0.5, 0.9, 0.99)
    rows = stored(rw.traffic_rows(logs).where(F.col("count").isNotNull()).select("environment", "count"))
    sketched = stored(rows.groupBy("environment").agg(F.count("*").alias("n"), F.percentile_approx("count", list(shares), 10000).alias("q")))
    small = sketched.where(F.col("n") < SMALL_GROUP)
    exact = (rows.join(small.select("environment", "n"), "environment").groupBy("environment", "n")
             .agg(F.sort_array(F.collect_list("count")).alias("values"))  # fewer than SMALL_GROUP
             .select("environment", "n", F.array(*[
                 F.element_at("values", F.greatest(F.round(F.col("n") * f), F.lit(1)).cast("int")) for f in shares]).alias("q")))
    return sketched.where(F.col("n") >= SMALL_GROUP).unionByName(exact).select(
        "environment", "n", *[F.col("q")[i].alias(f"q{round(100 * f)}") for i, f in enumerate(shares)])


def traffic_outlier_scores(logs: ShareLogs, threshold: float = 3.5, least_spread: float = 0.1) -> DataFrame:
    """Robust outlier score of each address's traffic within its environment.

    Per environment the typical traffic is the median of log(1 + total count)
    over its addresses and the spread is the median absolute deviation (both
    approximate percentiles, so memory stays bounded).  Where more than half of the
    addresses agree, that deviation is 0 and the mean one takes its place; a spread
    never counts as less than ``least_spread``.  An address's score is
    the larger of its robust z-scores for total count and peak rate; above
    ``threshold`` it is flagged.

    The few rows per environment are stored, so Spark knows how small they are and need not
    bring all addresses of an environment into one task to join them.
    """
    totals = rw.pair_traffic_totals(logs).where(F.col("total_count").isNotNull())
    t = stored(totals.select("source_ip", "environment", "total_count", "max_rate",
                             F.log1p(F.greatest(F.col("total_count"), F.lit(0))).alias("lc"),
                             F.log1p(F.greatest(F.coalesce("max_rate", F.lit(0)), F.lit(0))).alias("lr")))
    med = t.groupBy("environment").agg(F.percentile_approx("lc", 0.5, 1000).alias("mc"),
                                       F.percentile_approx("lr", 0.5, 1000).alias("mr"))
    t = t.join(stored(med), "environment")
    mad = t.groupBy("environment").agg(
        F.percentile_approx(F.abs(F.col("lc") - F.col("mc")), 0.5, 1000).alias("dc"),
        F.percentile_approx(F.abs(F.col("lr") - F.col("mr")), 0.5, 1000).alias("dr"),
        F.avg(F.abs(F.col("lc") - F.col("mc"))).alias("ac"), F.avg(F.abs(F.col("lr") - F.col("mr"))).alias("ar"))
    t = t.join(stored(mad), "environment")

    def z(x, middle, median_off, mean_off):
        # Both factors make the deviation comparable with a normal distribution's.
        spread = F.when(F.col(median_off) > 0, 1.4826 * F.col(median_off)).otherwise(1.2533 * F.col(mean_off))
        return F.abs(F.col(x) - F.col(middle)) / F.greatest(spread, F.lit(least_spread))

    score = F.greatest(z("lc", "mc", "dc", "ac"), z("lr", "mr", "dr", "ar"))
    return t.select("environment", "source_ip", "total_count", "max_rate", score.alias("score"),
                    (score > threshold).alias("outlier"))


def collector_summary(logs: ShareLogs) -> DataFrame:
    """Per collector folder: files, accepted, usable, records, valid records and distinct pairs."""
    allf = logs.all_files.select("file_id", sh.collector("path").alias("collector"),
                                 nm.name_accepted("name").alias("accepted"))
    usable = logs.scan.usable.select("file_id", F.lit(True).alias("usable"))
    files = allf.join(usable, "file_id", "left").groupBy("collector").agg(
        F.count("*").alias("files"), F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"))
    fc = allf.select("file_id", "collector")
    rows = logs.rows.select("file_id", "source_ip", "environment").join(fc, "file_id")
    valid = ipv4.is_valid_address("source_ip")
    recs = rows.groupBy("collector").agg(F.count("*").alias("records"), F.count(F.when(valid, 1)).alias("valid_records"))
    pairs = (rows.where(valid).select("collector", "source_ip", "environment").distinct()
             .groupBy("collector").agg(F.count("*").alias("pairs")))
    out = files.join(recs, "collector", "left").join(pairs, "collector", "left")
    cols = ("files", "accepted", "usable", "records", "valid_records", "pairs")
    return out.select("collector", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
