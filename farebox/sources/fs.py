"""File-system checks through Hadoop's FileSystem API.

Using the cluster's own file-system client means the same checks work on local disk,
HDFS and object stores, and nothing is read through Python file APIs on the Spark
driver machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def _hidden(root: str, path: str) -> bool:
    """True if any component of ``path`` below ``root`` starts with ``_`` or ``.``.

    Spark's readers skip such files and folders (commit markers, ``_temporary`` and
    ``.spark-staging-*`` leftovers of a stopped write), and so do these checks.
    """
    rest = path[len(root):] if path.startswith(root) else path.rsplit("/", 1)[-1]
    return any(part.startswith(("_", ".")) for part in rest.split("/") if part)


def has_file(spark: SparkSession, root: str, suffix: str = ".parquet", non_empty: bool = True) -> bool:
    """True if any visible file under ``root`` (recursively) ends in ``suffix``.

    Listing stops at the first match.
    """
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return False
    base = str(fs.makeQualified(p).toString())
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        path = str(status.getPath().toString())
        if _hidden(base, path) or not path.endswith(suffix):
            continue
        if not non_empty or status.getLen() > 0:
            return True
    return False


def children(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Visible folders and ``suffix`` files directly in ``folder``, by name; none if it is a file."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.getFileStatus(p).isDirectory():
        return []
    found = []
    for status in fs.listStatus(p):
        name = str(status.getPath().getName())
        if not name.startswith(("_", ".")) and (status.isDirectory() or name.endswith(suffix)):
            found.append(f"{folder.rstrip('/')}/{name}")
    return sorted(found)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
