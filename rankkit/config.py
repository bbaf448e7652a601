"""Session-level settings shared by jobs: the shared work folder and its children."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    with ``setCheckpointDir``).  Only a local-mode session without one gets a
    fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankkit-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder every executor can reach"
    )


def new_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder under the shared work folder and read them back.

    Lineage and plan statistics start afresh, so loops keep short plans."""
    path = new_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def finished_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` that a Spark write finished."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(str(s.getPath().getParent().getName()) for s in found or [])


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return int(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength())


def input_signature(spark: SparkSession, path: str) -> str:
    """Path, length and modification time of every file of an input (a file or
    a folder), for keying derived tables."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing, found = fs.listFiles(hpath, True), []
    while listing.hasNext():
        status = listing.next()
        found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return "\n".join(sorted(found))


def derived_dir(spark: SparkSession, name: str, *parts: object) -> str:
    """A stable folder under the work folder for a table derived from inputs
    and parameters (``parts``); the same inputs give the same folder."""
    import hashlib

    key = hashlib.sha1("\x1f".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"{work_dir(spark).rstrip('/')}/derived/{name}-{key}"


def is_complete(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> bool:
    """Whether a Spark write into ``path`` finished (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{marker}")
