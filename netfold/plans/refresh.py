"""The nightly run on a real folder: read what is new or changed, publish the full result.

A state folder keeps, for every file of the last run, its size and modification time and
the addresses it held.  A run lists the folder, reads only files that differ, and puts the
result together from the stored addresses.  The list of files is written last, in one step:
if a run fails, the old result and the old list stay, and the next run starts from them.

Paths are kept relative to the input folder, so it may be moved or mounted elsewhere.
Only one run at a time may use a state folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.operators.files import file_audit
from netfold.operators.ordering import with_address_positions
from netfold.session import stored
from netfold.sinks import publish
from netfold.sources.folder import SPLIT_BYTES, folder_share, list_tree, open_store
from netfold.sources.logs import ShareLogs

FILES = "path string, size_bytes long, modified_at timestamp_ntz, status string, environment string, pairs long, read_in string"
ADDRESSES = "path string, source_ip string, read_in string"
#: Runs whose addresses may lie apart; beyond it, a run writes them together.
MAX_PIECES = 30


def _last_list(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame]:
    """Number and content of the newest list of files; 0 and no rows before the first run."""
    folder, fs, _ = publish._fs(spark, state_dir)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    last = max((int(n.removeprefix("files-")) for n in names if n.startswith("files-")), default=0)
    return last, spark.read.schema(FILES).parquet(f"{state_dir}/files-{last}") if last else spark.createDataFrame([], FILES)


def _held(spark: SparkSession, state_dir: str, files: DataFrame) -> DataFrame:
    """Addresses of ``files`` as they were last read, with each file's environment."""
    runs = [r[0] for r in files.where("pairs > 0").select("read_in").distinct().collect()]  # at most MAX_PIECES and one
    if not runs:
        return spark.createDataFrame([], f"{ADDRESSES}, environment string")
    stored_ = spark.read.schema(ADDRESSES).parquet(*[f"{state_dir}/addresses-{r}" for r in runs])
    return stored_.join(files.select("path", "read_in", "environment"), ["path", "read_in"])


def refresh_folder(spark: SparkSession, input_dir: str, output_dir: str, state_dir: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Bring ``Combined.csv`` in ``output_dir`` up to date with the logs below ``input_dir``.

    Returns one row per file there now or at the last run: ``path`` (from the input folder on),
    ``action`` ('new', 'changed', 'same' or 'gone'), ``status`` and ``environment`` as in
    :func:`netfold.operators.files.file_audit` and ``pairs``, the file's distinct valid addresses; these
    three are null for a file that is gone.  Files that can't be read are passed over.
    """
    publish.require_folders(spark, output_dir, input_dir)
    state_dir = state_dir.rstrip("/")
    number, before = _last_list(spark, state_dir)
    top = open_store(input_dir)[1].rstrip("/")
    listed = list_tree(spark, input_dir).where("kind = 'file'")
    now = listed.select(F.substring("path", len(top) + 1, 2**31 - 1).alias("path"), *[F.col(c).alias(f"new_{c}") for c in ("size_bytes", "modified_at")])
    same = F.col("size_bytes").eqNullSafe(F.col("new_size_bytes")) & F.col("modified_at").eqNullSafe(F.col("new_modified_at"))
    action = (F.when(F.col("new_size_bytes").isNull(), "gone").when(F.col("read_in").isNull(), "new").when(same, "same").otherwise("changed"))
    files = stored(before.join(now, "path", "full").withColumn("action", action))

    run = uuid.uuid4().hex
    fresh = files.where("action in ('new', 'changed')").select(F.concat(F.lit(top), "path").alias("path"))
    logs = ShareLogs(folder_share(spark, input_dir, split_bytes, entries=listed.join(fresh, "path", "left_semi")), root="")
    below = F.substring("path", len(top) + 1, 2**31 - 1)
    found = logs.addresses_by("file_id").join(logs.files.select("file_id", below.alias("path")), "file_id")
    publish.commit_folder(found.select("path", "source_ip", F.lit(run).alias("read_in")), f"{state_dir}/addresses-{run}")
    counts = spark.read.schema(ADDRESSES).parquet(f"{state_dir}/addresses-{run}").groupBy("path").agg(F.count("*").alias("pairs"))
    read = file_audit(logs).select(below.alias("path"), "status", "environment").join(counts, "path", "left")
    sizes = files.select("path", F.col("new_size_bytes").alias("size_bytes"), F.col("new_modified_at").alias("modified_at"))
    read = read.join(sizes, "path").withColumn("pairs", F.coalesce("pairs", F.lit(0))).withColumn("read_in", F.lit(run))
    columns = before.columns
    after = stored(files.where("action = 'same'").select(*columns).unionByName(read.select(*columns)))

    if after.where("pairs > 0").select("read_in").distinct().count() > MAX_PIECES:
        run = uuid.uuid4().hex
        publish.commit_folder(_held(spark, state_dir, after).select("path", "source_ip", F.lit(run).alias("read_in")), f"{state_dir}/addresses-{run}")
        after = stored(after.withColumn("read_in", F.lit(run)))
    result = with_address_positions(_held(spark, state_dir, after).select("source_ip", "environment").distinct())
    any_usable = after.agg((F.count_if(F.col("status") == "accepted") > 0).alias("has_input"))
    publish.publish_lines(publish.csv_lines(result, ["source_ip", "environment"], publish.RESULT_HEADER, has_input=any_usable), output_dir)
    publish.commit_folder(after, f"{state_dir}/files-{number + 1}")
    return files.select("path", "action").join(after.select("path", "status", "environment", "pairs"), "path", "left")
