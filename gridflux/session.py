"""Session settings the jobs rely on, and the shared folder for durable state."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Landed readings take about three bytes each on disk, so this much holds some three million of them.
MAX_SPLIT_BYTES = 8 << 20
_SPLIT = "spark.sql.files.maxPartitionBytes"
_MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin what the jobs assume: UTC session time and adaptive execution.

    Timestamps are instants; `to_date`, `hour` and timestamp text all follow the
    session zone, so it is pinned to UTC and local time is derived explicitly.
    """
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Split files by bytes per core rather than a fixed 4 MB opening cost, so a
    # few mid-sized landed files still spread over all cores.
    conf.set("spark.sql.files.openCostInBytes", str(512 * 1024))
    # A scan task adds up its readings in memory, so what it may read is bounded
    # in a measure that suits them; a smaller setting of the session stays.
    # So is what small shuffle partitions are merged to: rows take some twenty times
    # their shuffled bytes in memory, and a task with too many spills them.
    for key in (_SPLIT, _MERGED):
        if split_bytes(spark, key) > MAX_SPLIT_BYTES:
            conf.set(key, str(MAX_SPLIT_BYTES))
    return spark


def split_bytes(spark: SparkSession, key: str = _SPLIT) -> int:
    """Most bytes that one task is given, as the session is set: of files in a scan, or by another `key`."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))


def spread_shuffles(spark: SparkSession, n_bytes: int) -> None:
    """Deal shuffles out so finely that a task adds up no more than one scan task of an input of `n_bytes` reads.

    A fixed number of partitions grows with the input. Adaptive execution merges
    those that turn out small; a higher number of the session stays.
    """
    least = -(-n_bytes // MAX_SPLIT_BYTES)
    if least > int(spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_FIRST_PARTITIONS, str(least))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder named by `spark.checkpoint.dir`.

    Executors and the driver exchange intermediate tables through it, so a
    cluster must name shared storage. A local session without the setting gets a
    private folder, which its only machine shares with itself.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = _local_root()
    return root


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="gridflux-state-")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "gridflux", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(_CHECKPOINT_KEY, _local_root())
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)
