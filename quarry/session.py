"""Reading and writing the tables of an archive, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quarry.schema import TABLES

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet``.

    The archive's tables are read with their declared types, which saves a job
    that would look them up in the files.
    """
    reader = spark.read.schema(TABLES[name].stored()) if name in TABLES else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write intermediate and output tables below.

    ``spark.checkpoint.dir`` names it.  Where that is unset, a folder inside
    the session's warehouse is used.  On a cluster that must not be a folder of
    one machine, since every executor would write to a disk of its own.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if on_one_machine(_fs(spark, warehouse)[0].getScheme(), spark.sparkContext.master):
        raise ValueError(f"{warehouse} is a local folder; name one that all executors share in {CHECKPOINT_CONF}")
    return f"{warehouse}/quarry-work"


def on_one_machine(scheme: str, master: str) -> bool:
    """Whether files of this scheme stay on the machine that writes them while others take part in the run."""
    return scheme == "file" and not (master == "local" or master.startswith("local["))


# Folders made for the jobs that run now, and all that this process was given.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)
_own: set[str] = set()


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the work folder for one run."""
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _own.add(path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_dir` named in this run; any other is refused."""
    if path not in _own:
        raise ValueError(f"{path} was not made by this run")
    fs, p = _fs(spark, path)
    fs.delete(p, True)
    _own.discard(path)


def saved(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written once below the work folder and read back.

    Later steps then start from stored files: nothing is computed twice, a
    lost executor costs only its own tasks, and Spark plans joins with the
    true size of the table instead of an estimate.
    """
    spark = df.sparkSession
    path = new_dir(spark, label)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def compiled_rows(spark: SparkSession) -> Iterator[None]:
    """For writing tables of many columns with an expression each.

    Spark joins the code for a row into one method, and Java interprets methods
    of over 8000 bytes instead of compiling them, which is several times slower.
    Inside this block, Spark splits such code up.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def leaves_result_only(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``job`` returns, then delete every table that :func:`saved` wrote for it on the way.

    For jobs whose result has no order, as a stored table has none.
    """
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        outer = _made.set([])
        try:
            result = job(spark, *args, **kwargs)
        finally:
            steps = _made.get()
            _made.reset(outer)
        result = saved(result, job.__name__)
        for path in steps:
            remove(spark, path)
        return result

    return run


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getLen()


def publish(spark: SparkSession, made: str, path: str) -> None:
    """Rename the finished folder ``made`` to ``path``, which must not exist yet."""
    fs, source = _fs(spark, made)
    target = _fs(spark, path)[1]
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} cannot take the new tables")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing any earlier one."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


# Session settings the jobs are planned for: adaptive execution re-plans joins
# from measured sizes (broadcasting only what is measured small) and splits
# skewed join partitions, e.g. the answers of one very popular question.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder):
    """Apply :data:`RECOMMENDED_CONF` to a ``SparkSession.Builder``."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder
