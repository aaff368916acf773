"""Which environments send traffic to which."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netfold.functions import ipv4
from netfold.operators.rows import traffic_table
from netfold.session import stored
from netfold.sources.logs import ShareLogs


def environment_flows(logs: ShareLogs) -> DataFrame:
    """Traffic between environments: a destination belongs to every environment whose logs name it as a source.

    Returns ``from_environment``, ``to_environment`` (null for destinations that no log knows), ``records``,
    the numbers of different ``sources`` and ``destinations``, and ``events``, the sum of the event counts.
    Spellings of one address count together.  ``logs`` must carry ``modified_at``.

    Records are summed up per pair of addresses before the destinations are looked up, so a
    busy address is joined once per partner and not once per record.  What the join gives is dealt out
    anew before it is counted: a known address may have many environments, and all of it would be counted in the task that joins it.
    """
    rows = traffic_table(logs).where(ipv4.is_valid_address("source_ip") & ipv4.is_valid_address("destination_ip"))
    talks = stored(rows.groupBy("environment", ipv4.address_key("source_ip").alias("source"), ipv4.address_key("destination_ip").alias("destination"))
                   .agg(F.count("*").alias("records"), F.sum(F.col("event_count").cast("decimal(28,0)")).alias("events")))
    known = stored(logs.pairs.select(ipv4.address_key("source_ip").alias("destination"), F.col("environment").alias("to_environment")).distinct())
    met = logs.scan.spread(talks.join(known, "destination", "left"), "environment", "source", "destination")
    return (met.groupBy(F.col("environment").alias("from_environment"), "to_environment")
            .agg(F.sum("records").alias("records"), F.countDistinct("source").alias("sources"),
                 F.countDistinct("destination").alias("destinations"), F.sum("events").cast("decimal(38,0)").alias("events")))
