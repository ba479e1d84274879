"""Session construction and the shared checkpoint location."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced, skewed join
    partitions are split and small join sides are broadcast only after their real size
    is known.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and resumable job state.

    It is read from the session (the context's checkpoint directory or ``spark.checkpoint.dir``).
    Without either, a folder in the session's warehouse is used, which executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir") or (
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tessera-checkpoints")
    sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def input_mark(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files under ``path``; any change gives another mark."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    files = []
    while found.hasNext():
        status = found.next()
        files.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return "\n".join(sorted(files))


def state_dir(spark: SparkSession, job: str, table: str, *identity: object) -> str:
    """The folder under the checkpoint root where ``job`` keeps resumable state for one table.

    It depends on the parameters in ``identity`` and on the files of ``table``, so a stopped run
    resumes but a changed table never meets state that was computed from its former rows.
    """
    parts = [table, input_mark(spark, table), *identity]
    digest = hashlib.sha1("\x1f".join(str(part) for part in parts).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tessera/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder was fully written by a Spark job (it holds ``_SUCCESS``)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the fully written folders under ``path``, in order; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    return sorted(name for status in found if is_complete(spark, f"{path}/{(name := status.getPath().getName())}"))


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a job reads the same intermediate table in several actions; the copy lives
    in the shared checkpoint folder, so a lost executor does not force recomputation from
    the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_frame(spark: SparkSession, rows: list[tuple], schema: str):
    """A small parameter table (target ids, k values, centres) built through Arrow.

    Going through pandas and Arrow keeps the conversion in the JVM, so no Python worker
    is started just to deserialise a handful of rows.
    """
    import pandas as pd
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    names = [f.name for f in struct.fields]
    if not rows:
        return spark.createDataFrame([], struct)
    return spark.createDataFrame(pd.DataFrame.from_records(rows, columns=names), schema=struct)
