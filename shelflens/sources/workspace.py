"""Working space for intermediate results, in the shared folder named by ``spark.checkpoint.dir``.

Whatever is put there outlives any executor. Spark gives each application a folder of its own
below that setting, which can be expired as a whole once the application has ended.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 16 << 20

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_workspace_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, setting it if needed. Only local mode has a default."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflens-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the workspace, prefixed with ``purpose``."""
    return f"{get_workspace_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, to reuse a result across several consumers or truncate a long lineage."""
    get_workspace_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_for_joins(rows: DataFrame) -> DataFrame:
    """Materialize a flat DataFrame and add a broadcast hint if its estimated size fits ``MAX_BROADCAST_BYTES``.

    Spark has no size statistics for a checkpoint. AQE would measure it again in every join, and only after
    shuffling the other side too.
    """
    checkpointed_df = materialize(rows)
    string_size_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in checkpointed_df.dtypes
        if dtype == "string"
    )
    (size_bytes,) = checkpointed_df.selectExpr(
        f"sum({' + '.join([f'{8 * (len(checkpointed_df.columns) + 1)}L', *string_size_exprs])})"
    ).first()
    return (
        broadcast(checkpointed_df)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else checkpointed_df
    )


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_as_parquet(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a checkpoint and supports column pruning."""
    path = new_workspace_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
