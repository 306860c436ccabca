"""Path utilities backed by the same Hadoop file systems that Spark reads and writes."""

import re
from collections.abc import Container

from pyspark.sql import SparkSession

# Write option that enables the _SUCCESS marker, which may be disabled in the cluster config.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def locate(spark: SparkSession, path: str):
    """Resolve a path to its Hadoop ``FileSystem`` and ``Path`` objects."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    fs, hadoop_path = locate(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_present(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` with a clear message if an input path is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}.")


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if an output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"The output folder {path} exists already.")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def size_of(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_completed_folders(
    spark: SparkSession, parent: str, known_completed: Container[str] = ()
) -> list[str]:
    """List the names of the immediate subdirectories of ``parent`` with a ``_SUCCESS`` marker.

    Names in ``known_completed`` skip the marker check, so a repeat call costs only one listing.
    """
    if not is_folder(spark, parent):
        return []
    fs, hadoop_path = locate(spark, parent)
    apache = spark._jvm.org.apache
    children = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    # Fetch all paths as one string, "{a,b}", to avoid a slow Py4J round trip per path.
    names = re.findall(
        r"/([^/,]+)[,}]", apache.commons.lang3.ArrayUtils.toString(children)
    )
    return [
        name
        for name in names
        if name in known_completed or fs.exists(hadoop_path.suffix(f"/{name}/_SUCCESS"))
    ]
