"""File system utilities for local, HDFS and object store paths."""

import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

# Spark's partition directory name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The streaming file sink's log of committed files. When it exists, Spark reads only the files it lists.
COMMIT_LOG = "_spark_metadata"


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in every process."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_streaming_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a streaming file sink's commit log."""
    return exists(spark, join_path(path, COMMIT_LOG))


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """List the file and directory names at ``path``, excluding hidden ones that start with ``_`` or ``.``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    child_paths = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    names = [
        child_path.rpartition("/")[2]
        for child_path in _paths_to_strings(spark, child_paths)
    ]
    return [name for name in names if name and not name.startswith(("_", "."))]


def input_files(df: DataFrame) -> list[str]:
    """Return the same paths as ``DataFrame.inputFiles``, without making a JVM call per file."""
    return _paths_to_strings(df.sparkSession, df._jdf.inputFiles())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    input_stream = fs.open(hadoop_path)
    try:
        return bytes(input_stream.readAllBytes()).decode()
    finally:
        input_stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by writing to a temporary path and renaming it. Raise if ``path`` already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/_{uuid.uuid4().hex}")
    output_stream = fs.create(temp_path, False)
    try:
        output_stream.write(text.encode())
    finally:
        output_stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already")


def require_empty(spark: SparkSession, *paths: str) -> None:
    """Raise if any path contains data. Jobs that create a table fail rather than delete existing data."""
    for path in paths:
        if list_visible_names(spark, path) or is_streaming_output(spark, path):
            raise FileExistsError(
                f"{path} already holds data; this job writes to a new folder"
            )


def require_not_streaming_output(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is a streaming sink, where a batch write would be invisible or destroy committed files."""
    if is_streaming_output(spark, path):
        raise FileExistsError(
            f"{path} is written by a stream, so no batch job may write to it"
        )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any path equals or contains another, so that writing one table cannot corrupt another."""
    qualified_paths = sorted(join_path(qualify_path(spark, path), "") for path in paths)
    for current_path, next_path in zip(qualified_paths, qualified_paths[1:]):
        if next_path.startswith(current_path):
            raise ValueError(
                f"{next_path} and {current_path} overlap; each table needs a folder of its own"
            )


def run_once(
    spark: SparkSession, marker_path: str, action: Callable[[], None] = lambda: None
) -> None:
    """Run ``action`` unless the marker file exists, then create the marker to record its success."""
    fs, hadoop_path = get_fs_and_path(spark, marker_path)
    if not fs.exists(hadoop_path):
        action()
        fs.createNewFile(hadoop_path)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def to_hadoop_paths(spark: SparkSession, paths: Iterable[str]) -> Iterator:
    """Convert strings to Hadoop ``Path`` objects, with one JVM call per path."""
    return map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, paths)


def _paths_to_strings(spark: SparkSession, paths) -> list[str]:
    """Convert a JVM array of paths to strings in a single transfer, since one call per path would take seconds."""
    joined_paths = spark.sparkContext._jvm.scala.Predef.genericWrapArray(
        paths
    ).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []
