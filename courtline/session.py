"""Where jobs keep intermediate and stored tables.

Every job that writes (model stores, merged match tables, streaming state)
takes its output folder as an argument. When a convenience job has to pick a
folder itself, it uses the shared folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets
a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        # The setting may live only in the session conf; checkpoint() reads the context's.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="courtline-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it from there.

    Later stages start from these files, so a lost executor costs no more than
    its own tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages restart from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, as Spark itself finds it, and the path in it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop file system."""
    fs, target = _hadoop(spark, path)
    return fs.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, target = _hadoop(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(target) if status.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file and not a folder or a pattern."""
    fs, target = _hadoop(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small marker file in one step: readers see the old text or the new one."""
    jvm = spark.sparkContext._jvm
    fs, target = _hadoop(spark, path)
    _, fresh = _hadoop(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(fresh, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(fresh), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when there is none."""
    fs, target = _hadoop(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def ship_task_code() -> None:
    """Send this package's task-side functions to Python workers by value.

    Functions of a registered package are pickled with their code instead of
    by module name, so executors run ``applyInArrow``/``mapInPandas`` helpers
    without the package being installed there.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if package.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(package)
