"""Session settings the jobs rely on and the shared work folder they write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a deployment should give every session that runs these jobs. Calendar
# attributes (dates, months, hours) are defined in UTC, adaptive execution picks
# join strategies from measured sizes and splits skewed join keys, and ANSI mode
# makes bad casts visible instead of silently wrapping.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing_conf(
    input_bytes: int,
    cores: int,
    target_partition_bytes: int = 128 << 20,
    max_partitions: int = 100_000,
) -> dict[str, str]:
    """Shuffle and scan sizing for a given input volume and cluster size.

    The initial shuffle partition count is one partition per
    ``target_partition_bytes`` of input, at least three waves of tasks over all
    cores and at most ``max_partitions`` (beyond that the per-partition
    bookkeeping on the driver outweighs the gain; shuffled data is far smaller
    than the raw input once columns are pruned and aggregates are partial).
    Adaptive execution then coalesces partitions that turn out small. Scans
    split files into pieces of the target size.
    """
    wanted = -(-input_bytes // target_partition_bytes)
    partitions = min(max(3 * cores, wanted), max(max_partitions, 3 * cores))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def build_session(app_name: str = "tillroll", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with RECOMMENDED_CONF plus the given overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every calendar rule here assumes."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Settings for reading very many small files, which hold until the block ends.

    By default Spark looks up to 10,000 files in a task each, and reads 32 small ones per
    task, so that starting tasks takes most of the time.
    """
    wanted = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": str(256 << 10),
    }
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``), which on a cluster names shared storage. If
    none is set, one is placed under the session's warehouse directory, which is
    shared storage as well, and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_tillroll_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
