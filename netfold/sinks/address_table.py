"""The combined result as a table laid out for looking up address ranges.

Rows lie in folders by first octet, in order of their numeric address.  A lookup opens only
the folders of its ranges, and file statistics skip what lies outside them there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.operators.ordering import address_order
from netfold.sinks.publish import commit_folder

TABLE_SCHEMA = "source_ip STRING, environment STRING, ip_key BIGINT, block BIGINT"

#: Blocks whose addresses should not come in from the public internet (first address, prefix length, use).
RESERVED_BLOCKS = (
    ("0.0.0.0", 8, "this network"),
    ("10.0.0.0", 8, "private"),
    ("100.64.0.0", 10, "carrier"),
    ("127.0.0.0", 8, "loopback"),
    ("169.254.0.0", 16, "link-local"),
    ("172.16.0.0", 12, "private"),
    ("192.168.0.0", 16, "private"),
    ("224.0.0.0", 4, "multicast"),
    ("240.0.0.0", 4, "future use"),
)


def write_address_table(pairs: DataFrame, folder: str) -> bool:
    """Store pairs with their ``ip_key`` in ``folder``, which appears when it is complete.

    Range partitions are written in parallel, so an octet with most of the rows has several files.
    Returns False, and writes nothing, where the folder exists.
    """
    rows = pairs.select("source_ip", "environment", "ip_key", F.shiftright("ip_key", 24).alias("block"))
    ordered = rows.repartitionByRange(*address_order()).sortWithinPartitions("block", *address_order())
    return commit_folder(ordered, folder, ["block"])


def _bounds(address: str, prefix: int) -> tuple[int, int]:
    low = int.from_bytes(bytes(map(int, address.split("."))), "big")
    return low, low + 2 ** (32 - prefix) - 1


def _inside(address: str, prefix: int) -> Column:
    low, high = _bounds(address, prefix)
    return F.col("block").between(low >> 24, high >> 24) & F.col("ip_key").between(low, high)


def find_blocks(spark: SparkSession, folder: str, blocks=RESERVED_BLOCKS) -> DataFrame:
    """The stored pairs inside any of a few address blocks, with the ``use`` of the first one that holds them."""
    use, wanted = F.lit(None).cast("string"), F.lit(False)
    for address, prefix, name in reversed(blocks):
        inside = _inside(address, prefix)
        use, wanted = F.when(inside, name).otherwise(use), inside | wanted
    rows = spark.read.schema(TABLE_SCHEMA).parquet(folder).where(wanted)
    return rows.select("source_ip", "environment", "ip_key", use.alias("use"))
