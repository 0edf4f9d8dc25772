"""Small-file and folder operations on the cluster file system.

Everything goes through Hadoop's ``FileSystem`` of the running session, so
paths may be local, HDFS or object-store URIs alike.  Only the driver uses
these, and only for markers and manifests of a few bytes; data always moves
through Spark readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def shared_work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the cluster shares between nodes.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context);
    the library never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all nodes can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared work root."""
    return f"{shared_work_root(spark)}/heatspell/{purpose}-{uuid.uuid4().hex}"


def encoded_path(spark: SparkSession, path: str) -> str:
    """The absolute path part of a location, URI-encoded as in the file locations Spark reports.

    Scheme and authority are left out, since they may be spelled in
    different ways (``file:/`` or ``file:///``).
    """
    fs, p = _jvm_path(spark, path)
    return fs.makeQualified(p).toUri().getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one non-hidden entry."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a hidden temporary name, then an
    overwriting rename, so readers see the old or the new content, never a part."""
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, p, rename_options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
