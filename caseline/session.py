"""Session settings and the shared work folder.

``build_session`` gives the settings the jobs are written for: adaptive execution (runtime
join re-planning, partition coalescing, skew splitting), runtime bloom filters, ANSI mode,
the RocksDB state store for streaming, and no web UI.
``work_folder`` hands out a fresh folder under the cluster's shared checkpoint folder for
job outputs and stream checkpoints; it never falls back to a machine-local folder on a
cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "caseline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Bloom filters built from a selective side (a report window's case ids) prune the
        # big side's scan. Their size is capped by maxNumBits, so the creation side may be
        # large without the filter growing.
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1024GB",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset, a checkpoint folder set on the SparkContext is used; failing that, a
    local-mode session (tests, a laptop) gets a fresh temporary folder, while a cluster
    session raises, since a machine-local folder would not survive an executor or driver
    move.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a shared folder; jobs keep outputs and "
                "stream checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="caseline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/caseline/{name}/{uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` materialized in the shared checkpoint folder, its lineage cut.

    Used where a result is read several times (counted, then written, then profiled) or
    where a recomputation must see exactly the same rows; a lost executor then re-reads
    the checkpoint instead of recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` written once as a Parquet table in the shared work folder and read back.

    Like ``checkpointed``, but each row is computed once (a checkpoint runs its last stage
    twice), the table is compressed, and later readers take only the columns they need. The
    order of rows is not kept. Small row groups bound the memory of the writing tasks.
    """
    folder = work_folder(df.sparkSession, "stored")
    df.write.option("parquet.block.size", 16 * 1024**2).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
