"""Session helpers: the shared folder for written tables and guarded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Attributes of up to so many securities or institutions (about 100 MB) are sent to the positions, not the reverse.
MAX_SENT_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables and streaming checkpoints go below it, so they
    survive the loss of any executor.  The setting is read from the session;
    a job never invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        checkpoint = spark.sparkContext.getCheckpointDir()
        path = checkpoint if checkpoint else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running a job"
        )
    return path.rstrip("/")


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast-hint ``df`` only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger inputs are returned
    unhinted, so Spark falls back to a shuffled join (and adaptive execution
    may still broadcast them from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
