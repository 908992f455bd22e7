"""Hadoop file system helpers for Spark paths (file:, hdfs:, s3a: and so on)."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cardwarden.session import preferring

# By default, a file stream ignores new files modified more than a week before the newest one,
# which can skip files that were moved in or copied with their timestamps preserved.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that reduces the number of tasks used to list and read many small files.

    By default Spark lists each path in a separate task, and adds a 4 MB open cost per file when packing splits.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "32k",
    }
    return preferring(spark, settings)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve `path` to."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of the files and subfolders that Spark would read in `folder`, if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield f"{folder}/{name}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def has_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_subfolder_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the direct subfolders that Spark would read, fetching them from the JVM in one call."""
    # Only directories have a '.' entry. Escape it so that path normalisation does not remove it.
    fs, pattern = get_fs_and_path(spark, rf"{escape_glob(folder)}/[^_.]*/\.")
    # Fail if the folder is missing; the glob alone would treat it as empty.
    fs.getFileStatus(get_fs_and_path(spark, folder)[1])
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(pattern)
    )
    joined = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return [path.rstrip("/").rpartition("/")[2] for path in joined.split("\0") if path]


def file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each file that Spark would read in `folder`."""
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(folder)}/[^_.]*")
    return [status.getLen() for status in fs.globStatus(hadoop_path)]


def listed_files(scan: DataFrame) -> DataFrame:
    """Return the `path` of each input file, including empty ones. Reuses Spark's listing within the JVM."""
    spark = scan.sparkSession
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    # Use an RDD: expressions over a local relation are evaluated in a single thread whenever a plan is optimised.
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    ).toDF("path")
