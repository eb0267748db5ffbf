"""Session construction and the shared work folder.

Jobs that must write (node tables, per-arm report files, the current-document table) write below
the folder the cluster names in ``spark.checkpoint.dir``, so outputs survive executor loss and are
visible to every node. A run never reuses a folder: each gets a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "cohortlake") -> SparkSession:
    """A local session with the settings the library expects (tests and single-machine runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; set one only on a local master where none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="cohortlake-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


_own_folders: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/cohortlake-{name}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_dir`` named in this run; any other path is refused."""
    if path not in _own_folders:
        raise ValueError(f"{path} is no work folder of this run")
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)
    _own_folders.discard(path)


@contextmanager
def private_folder(spark: SparkSession) -> Iterator[str]:
    """A work folder for tables with raw patient numbers, which goes when the job ends, also when it fails."""
    path = work_dir(spark, "private")
    try:
        yield path
    finally:
        remove_own(spark, path)


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files matching a glob pattern (a listing, not a read)."""
    hpath, fs = _fs(spark, pattern)
    found = fs.globStatus(hpath) or []
    return sorted(str(st.getPath().toString()) for st in found if st.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small new file, which appears under its name only once it is complete. An existing file is refused."""
    hidden, fs = _fs(spark, f"{path}.{uuid.uuid4().hex[:8]}.new")
    stream = fs.create(hidden, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    target, _ = _fs(spark, path)
    if fs.exists(target) or not fs.rename(hidden, target):
        fs.delete(hidden, False)
        raise FileExistsError(f"{path} was written by another run")


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file this run wrote to its final name (any Hadoop-compatible file system)."""
    source, fs = _fs(spark, src)
    target, _ = _fs(spark, dst)
    if not fs.rename(source, target):
        raise OSError(f"could not move {src} to {dst}")
