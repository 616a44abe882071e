"""Size thresholds at which operators switch strategy. They affect speed and memory, but never change an exact result.

Each can be set per session, for example ``--conf spark.hexmeter.rowsPerTask=2000000``.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hexmeter import folders


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df_or_spark: DataFrame | SparkSession) -> int:
        spark = (
            df_or_spark
            if isinstance(df_or_spark, SparkSession)
            else df_or_spark.sparkSession
        )
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows of one key or tile that a task processes; larger groups are split.
ROWS_PER_TASK = Limit("spark.hexmeter.rowsPerTask", 500_000)

# Broadcast threshold for tables with a known row count; larger ones are shuffled.
BROADCAST_ROWS = Limit("spark.hexmeter.broadcastRows", 1_000_000)

# Maximum join matches per row; above this, a search is used instead of the join.
JOIN_MATCHES_PER_ROW = Limit("spark.hexmeter.partnersPerRow", 64)

# Rows per partition of a small training set. Each partition sends MLlib a histogram of about 20 kB per tree node, so
# the overhead of smaller partitions outweighs the parallelism. Like a seed, this affects which samples a model draws.
TRAINING_ROWS_PER_TASK = Limit("spark.hexmeter.trainingRowsPerTask", 50_000)

# Maximum labelled rows for MLlib to train an entire forest and hold it in memory. Above this, the lower levels are
# trained in tasks and stored as a table. This also affects which samples a model draws.
WHOLE_FOREST_ROWS = Limit("spark.hexmeter.wholeForestRows", 5_000)

# Maximum labelled rows for MLlib to fit each booster separately, unless it is cross-validated. Above this, all boosters
# in a search share their passes over the data. This also affects which samples a model draws.
SINGLE_BOOSTER_ROWS = Limit("spark.hexmeter.singleBoosterRows", 5_000)

# Bytes of staged files read per task; larger CSV files are split.
SPLIT_BYTES = Limit("spark.hexmeter.splitBytes", 16 << 20)

# Maximum bytes of a staged file's text per row, unless a single line or list item is longer.
PART_BYTES = Limit("spark.hexmeter.partBytes", 256 << 10)

# A single task processes input up to this size quickly, so hot key detection is skipped.
SMALL_INPUT_BYTES = Limit("spark.hexmeter.smallInputBytes", 16 << 20)


def _estimate_size_bytes(spark: SparkSession, plan_node: JavaObject) -> int:
    if (
        plan_node.nodeName() == "LogicalRDD"
        and plan_node.rdd().getCheckpointFile().isDefined()
    ):
        return folders.size(spark, plan_node.rdd().getCheckpointFile().get())
    return plan_node.stats().sizeInBytes()


def is_small_input(df: DataFrame) -> bool:
    """Return whether the source files and checkpoints of ``df`` total less than :data:`SMALL_INPUT_BYTES`."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    remaining_bytes = SMALL_INPUT_BYTES.of(df)
    for plan_node in map(leaf_nodes.apply, range(leaf_nodes.size())):
        if plan_node.nodeName() not in (
            "LogicalRelation",
            "LogicalRDD",
            "LocalRelation",
            "Range",
        ):
            return False
        remaining_bytes -= _estimate_size_bytes(df.sparkSession, plan_node)
    return remaining_bytes > 0


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects and filters a stored table, so rescanning is cheaper than materializing."""
    plan_node = df._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan_node = plan_node.child()
    return plan_node.nodeName() in ("LogicalRelation", "LogicalRDD", "LocalRelation")
