"""Total orders over large results without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`with_positions` instead range-partitions the rows on the sort keys and
stores them with their partition's number.  It then numbers rows inside each
partition and adds the sizes of all earlier ones.  Storing them matters: range
boundaries are sampled, so computing the partitions twice could give two splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netfold.functions import ipv4
from netfold.session import stored


def address_order(ip_key: str = "ip_key", environment: str = "environment", source_ip: str = "source_ip"):
    """Sort keys of the published result: numeric key, then environment, then address text.

    Spark compares strings by UTF-8 bytes, which orders them by code point.
    """
    return [F.col(ip_key), F.col(environment), F.col(source_ip)]


def with_positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                   name: str = "position", counted: Column | None = None) -> DataFrame:
    """Add a 1-based BIGINT ``name``: rank by ``order`` within each ``group`` (all rows when empty).

    Rows equal on every sort key still get distinct positions.  With ``counted``, a row gets the
    number of rows up to it for which that holds.  Work is spread over range partitions, so
    neither a large group nor the whole result has to fit one task.
    """
    keys = [F.col(g) for g in group] + list(order)
    ranged = stored(df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *group).orderBy(*order)
    local = F.row_number() if counted is None else F.count_if(counted)
    numbered = ranged.withColumn("_local", local.over(local_w if counted is None else local_w.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = numbered.groupBy("_pid", *group).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, ["_pid", *group])
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_off")


def with_address_positions(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Pairs with ``ip_key`` and their position in published order."""
    keyed = pairs.withColumn("ip_key", ipv4.address_key("source_ip"))
    return with_positions(keyed, address_order(), group)
