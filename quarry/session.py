"""Session-level helpers: where to cut lineage and where jobs may write.

The caller owns the ``SparkSession``. Jobs that loop or write results need a folder that every
executor can reach; that is the folder named by ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private folder of its own, created for the run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Tables stored so far by the innermost ``tidy`` function under way.
_stored: ContextVar[list[str] | None] = ContextVar("stored_tables", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one job's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and return a scan of it.

    Loops call this once per round so that plans stay flat and a lost executor costs one round
    of recomputation at most. A written table (rather than ``Dataset.checkpoint``) gives the
    optimizer the real size of the data: a checkpointed plan keeps the size estimate of the
    plan it replaced, and join estimates multiply, so over many rounds the estimates explode.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage")
    df.write.parquet(path)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    return spark.read.schema(df.schema).parquet(path)  # without a schema, Spark runs a job to find it


def tidy(job: Callable) -> Callable:
    """Remove the tables that ``job`` has stored with :func:`cut_lineage` and no longer needs.

    ``job`` returns a DataFrame or a tuple with some. Tables that these still read stay; an
    enclosing ``tidy`` function removes them once its own result does without them. Nothing else
    may hold on to a table that ``job`` has stored. A result made from an RDD doesn't tell what it
    reads, so then all tables stay.
    """

    @wraps(job)
    def run(*args, **kwargs):
        stored: list[str] = []
        token = _stored.set(stored)
        try:
            result = job(*args, **kwargs)
        finally:
            _stored.reset(token)
        frames = [r for r in (result if isinstance(result, tuple) else (result,)) if isinstance(r, DataFrame)]
        read = {file.rsplit("/", 2)[-2] for df in frames for file in df.inputFiles()}
        needed = [path for path in stored if path.rsplit("/", 1)[-1] in read or any(map(_reads_rdd, frames))]
        for path in set(stored) - set(needed):
            _remove_folder(frames[0].sparkSession, path)
        if (outer := _stored.get()) is not None:
            outer.extend(needed)
        return result

    return run


def _reads_rdd(df: DataFrame) -> bool:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return any(leaves.apply(i).nodeName() in ("LogicalRDD", "ExternalRDD", "Scan ExistingRDD") for i in range(leaves.size()))


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def completed_attempt(spark: SparkSession, folder: str, marker: str = "trace") -> str | None:
    """The first attempt folder under ``folder`` whose ``marker`` table has a commit marker.

    Jobs that save progress write every attempt to a new folder and the marker table last, so
    an attempt cut short is never mistaken for a finished one and nothing has to be deleted.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    for status in sorted(fs.listStatus(path), key=lambda st: st.getPath().getName()):
        attempt = status.getPath().toString()
        if path_exists(spark, f"{attempt}/{marker}/_SUCCESS"):
            return attempt
    return None
