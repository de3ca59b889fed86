"""Where jobs keep checkpoints, state and delivered outputs.

Jobs write to the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when the session has none (a local run or a
test) is a fresh temporary folder created and registered.
"""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    A local session without one gets a fresh temporary folder. On a cluster a
    machine-local folder would be wrong (executors could not see it), so
    there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="panelreach-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_id() -> str:
    """A sortable identifier for one run of a job: UTC time, then a random suffix."""
    now = datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{run_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate once as a table below the shared folder and read it back.

    Used where a plan reads one intermediate twice (a median's pooled
    values, a report's per-key metrics). Spark infers different filters for
    the two uses, so it would otherwise rescan and re-aggregate the inputs
    for each. The written table also cuts the lineage: a lost executor does
    not send the job back to the raw scans.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "intermediate")
    df.write.parquet(path)
    made = _made_here.get()
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


_made_here: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("intermediates", default=None)


@contextlib.contextmanager
def intermediates(spark: SparkSession):
    """Remove, on leaving, the intermediate tables materialized inside the block.

    For jobs that deliver their results: once the deliveries are written, the
    intermediates they were computed from are no longer read. Only folders
    made by materialize in this block are removed. Worker threads started
    inside the block inherit it when given a copy of the context.
    """
    made: list[str] = []
    token = _made_here.set(made)
    try:
        yield
    finally:
        _made_here.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(conf).delete(jpath, True)
