"""Delivering finished reports in full.

``replace`` keeps one delivery in a stable folder that any reader can use: the new one is written aside and
then moved in place of the old one, which is moved to ``<root>/_replaced`` and never deleted. A run that is
stopped between these two moves leaves no stable folder; ``read_report`` then reads the old one where it is.

``deliver`` is for tables that are read while newer ones are written. Every delivery goes to a new folder ``<root>/<name>/run=<id>``; ids sort by
time. Spark writes ``_SUCCESS`` when the write commits, and readers take the
newest committed run. A rerun therefore replaces what readers see, a stopped
run leaves nothing visible, and nothing is ever deleted.

``deliver_parts`` is for large tables of which a delivery changes only some parts, such as days. Unchanged parts stay
where they are; the list of all parts' folders is a small table that ``deliver`` switches in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelreach.session import run_id
from panelreach.sources.lookups import CSV_TEXT_OPTIONS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _write(df: DataFrame, path: str, fmt: str, partition_by: Sequence[str] | None) -> None:
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.options(**CSV_TEXT_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def replace(df: DataFrame, root: str, name: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None) -> str:
    """Write all rows of a report to ``<root>/<name>`` in place of what was there; return that folder."""
    root, run = root.rstrip("/"), run_id()
    final, fresh, old = f"{root}/{name}", f"{root}/_written/{run}/{name}", f"{root}/_replaced/{run}/{name}"
    _write(df, fresh, fmt, partition_by)
    fs, target = _fs(df.sparkSession, final)
    (_, source), (_, aside) = _fs(df.sparkSession, fresh), _fs(df.sparkSession, old)
    if fs.exists(target):
        fs.mkdirs(aside.getParent())
        if not fs.rename(target, aside):
            raise OSError(f"can't move {final} to {old}")
    if not fs.rename(source, target):
        fs.rename(aside, target)
        raise OSError(f"can't move {fresh} to {final}")
    return final


def _standing(spark: SparkSession, root: str, name: str) -> str:
    """Where a report is: its stable folder or, after a run stopped half-way, the one moved aside last."""
    final = f"{root}/{name}"
    fs, path = _fs(spark, final)
    aside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_replaced/*/{name}")
    replaced = [] if fs.exists(path) else [x.getPath().toString() for x in fs.globStatus(aside) or []]
    return max(replaced, default=final)


def read_report(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The delivery that ``replace`` left, also if its last run was stopped."""
    reader = spark.read.options(**CSV_TEXT_OPTIONS) if fmt == "csv" else spark.read
    return reader.format(fmt).load(_standing(spark, root.rstrip("/"), name))


def deliver(df: DataFrame, root: str, name: str, fmt: str = "parquet",
            partition_by: Sequence[str] | None = None) -> str:
    """Write all rows of a report as a new run; return the run's folder."""
    path = f"{root.rstrip('/')}/{name}/run={run_id()}"
    _write(df, path, fmt, partition_by)
    return path


def latest_run(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed run of a report, or None."""
    fs, base = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return None
    runs = sorted(
        (st.getPath().toString() for st in fs.listStatus(base)
         if st.isDirectory() and st.getPath().getName().startswith("run=")),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for run in runs:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(run + "/_SUCCESS")):
            return run
    return None


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    run = latest_run(spark, root, name)
    if run is None:
        raise FileNotFoundError(f"no committed run of {name} under {root}")
    if fmt == "csv":
        return spark.read.options(**CSV_TEXT_OPTIONS).csv(run)
    return spark.read.format(fmt).load(run)


def remove_own_run(spark: SparkSession, path: str) -> None:
    """Delete one run folder that the calling job wrote itself earlier in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def _parts(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Folder of each part of a table by its partition (``day=17450``); few, as they are days or the like."""
    if latest_run(spark, root, f"{name}_parts") is None:
        return {}
    return {r.part: r.folder for r in read_latest(spark, root, f"{name}_parts").collect()}


def deliver_parts(df: DataFrame, root: str, name: str, by: str) -> list[str]:
    """Write rows as new versions of the parts (values of the column ``by``) that they hold; return these parts."""
    spark, root = df.sparkSession, root.rstrip("/")
    run = deliver(df, root, name, partition_by=[by])
    fs, path = _fs(spark, run)
    new = {st.getPath().getName(): st.getPath().toString() for st in fs.listStatus(path) if st.isDirectory()}
    rows = list((_parts(spark, root, name) | new).items())
    deliver(spark.createDataFrame(rows, "part string, folder string").coalesce(1), root, f"{name}_parts")
    return sorted(new)


def read_parts(spark: SparkSession, root: str, name: str, only: Sequence[str] | None = None) -> DataFrame | None:
    """The newest version of each part, or of some; without the column that parts them. None if there is none."""
    folders = [folder for part, folder in _parts(spark, root.rstrip("/"), name).items() if only is None or part in only]
    return spark.read.parquet(*folders) if folders else None
