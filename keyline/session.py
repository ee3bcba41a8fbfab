"""Session-level helpers: scratch folders, materialized frames and shipped code.

Every folder the library writes on its own account (rendered text, table
versions, store batches, receipts) lives under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that is shared storage, so the output of
a task survives the loss of the executor that wrote it.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: File notices up to this number are broadcast to the scan of their lines.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: the library never falls back to a
    machine-local folder, which executors on other hosts could not see.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for the "
            "loader's working files"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/keyline-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage with files that every executor can read, so neither a lost
    executor nor a second use of the frame repeats the work before it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows against ``max_rows``.

    For file notices, which are small next to the lines but grow with them.
    Beyond the bound the frame is returned unchanged and the planner chooses.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    A small input stored as one Parquet row group is read by a single task,
    and every projection fused with the scan (splitting and converting each
    line) would run on one core.  Large inputs have far more splits than
    cores and are returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Needed only by steps that run Python on executors (the batched store
    writer).  When the checkpoint root is a local path the package is zipped
    there and added with ``addPyFile``, as ``--py-files`` would; on shared
    storage the package is expected to be installed on the cluster.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        _shipped.add(sc.applicationId)
        return
    local = root.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    target = f"{local}/keyline-{uuid.uuid4().hex}.zip"
    package = os.path.dirname(os.path.abspath(__file__))
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _shipped.add(sc.applicationId)
