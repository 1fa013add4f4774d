"""Session settings the jobs are designed for.

``recommended_conf`` sizes shuffles from the input volume and turns on the
adaptive features the jobs rely on at scale (coalescing small shuffle
partitions, splitting skewed join partitions) plus the RocksDB state store
for the streams. Apply it when building the session:

    builder = SparkSession.builder
    for key, value in recommended_conf(input_bytes=100 * 2**40, cores=8000).items():
        builder = builder.config(key, value)
"""

from __future__ import annotations

TARGET_PARTITION_BYTES = 192 * 2**20


def recommended_conf(input_bytes: int, cores: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a workload reading about ``input_bytes`` on ``cores`` cores.

    Shuffle partitions are sized so one holds about
    ``target_partition_bytes`` of the input (at least two per core); adaptive
    execution then merges the small ones, so over-estimating is cheap.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * 2**20),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
