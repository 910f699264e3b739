"""Parquet folders that become visible to readers only once Spark has committed them.

Jobs write each increment to its own folder, such as `run=3`, and readers load only folders that
contain Spark's `_SUCCESS` marker. A failed job therefore exposes no partial output, on any file
system that Hadoop supports.

A folder is only ever deleted by the process that created it.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.sources.tables import create_empty_df

# Parquet options for transactions. Dictionary encoding only adds overhead for high-cardinality columns.
_HIGH_CARDINALITY_COLUMNS = (
    "transaction_id row_seq timestamp user_id ip_address amount net_amount".split()
)
PARQUET_WRITE_OPTIONS = {"compression": "zstd"} | {
    f"parquet.enable.dictionary#{c}": "false" for c in _HIGH_CARDINALITY_COLUMNS
}

_MADE_HERE: set[str] = set()


def _java_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, name)


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of `location`, including its scheme."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they are missing."""
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob `pattern`."""
    file_system, path = hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(path)):
        return []
    # Join the paths in the JVM to transfer them all in a single Py4J call.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def find_latest_file_number(spark: SparkSession, folder: str) -> int:
    """Return the last of the files 1, 2, 3, ... in `folder`, or 0. Binary search avoids a listing."""

    def is_missing(number: int) -> bool:
        return not exists(spark, f"{folder}/{number}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def create_file_if_absent(spark: SparkSession, location: str, text: str = "") -> bool:
    """Create a small file unless it exists. Only one of several concurrent callers gets True."""
    file_system, path = hadoop_path(spark, location)
    if file_system.getScheme() == "file":
        # Hadoop's local file system does not check and create atomically.
        file_system.mkdirs(path.getParent())
        try:
            with open(
                file_system.pathToFile(path).getPath(), "x", encoding="utf-8"
            ) as file:
                file.write(text)
        except FileExistsError:
            return False
        return True
    try:
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())
    except Py4JJavaError:
        if not file_system.exists(path):
            raise
        return False
    return True


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    file_system, path = hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a `target` whose parent exists. Not guaranteed to be atomic."""
    file_system, path = hadoop_path(spark, source)
    if not file_system.rename(path, hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def mark_owned(spark: SparkSession, location: str) -> None:
    """Record that this process created `location`, allowing `remove_if_owned` to delete it."""
    _MADE_HERE.add(qualify_path(spark, location))


def remove_if_owned(spark: SparkSession, location: str) -> bool:
    """Delete `location` and return True if this process created it; otherwise return False."""
    location = qualify_path(spark, location)
    if location not in _MADE_HERE:
        return False
    file_system, path = hadoop_path(spark, location)
    file_system.delete(path, True)
    descendants = [
        owned for owned in list(_MADE_HERE) if owned.startswith(f"{location}/")
    ]
    _MADE_HERE.difference_update([location, *descendants])
    return True


def remove_or_archive(spark: SparkSession, location: str, archived_as: str) -> None:
    """Delete or archive any superseded output so that readers no longer see it.

    Output this process created is deleted. Anything else is moved intact to the new path `archived_as`.
    """
    if not remove_if_owned(spark, location) and exists(spark, location):
        make_folder(spark, archived_as.rpartition("/")[0])
        move(spark, location, archived_as)


def make_owned_folder(spark: SparkSession, folder: str) -> None:
    """If `folder` is missing, create it and mark it as owned by this process."""
    if not exists(spark, folder):
        make_folder(spark, folder)
        mark_owned(spark, folder)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging folder under `parent` and delete it on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    make_owned_folder(spark, folder)
    try:
        yield folder
    finally:
        remove_if_owned(spark, folder)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match `pattern` and contain a `_SUCCESS` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in matching(spark, f"{pattern}/_SUCCESS")
    ]


def parse_partition_number(folder: str, label: str) -> int:
    """Parse the number from the last `<label>=<number>` segment of a folder's path."""
    return int(re.findall(rf"/{label}=(-?\d+)", folder)[-1])


def write_folder(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write `rows` as Parquet to a new folder and commit it with a `_SUCCESS` marker."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**PARQUET_WRITE_OPTIONS).parquet(
        folder, partitionBy=list(partition_by)
    )
    mark_owned(rows.sparkSession, folder)


def overwrite_partitions(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite the partitions present in `rows`, leaving all others unchanged."""
    writer = rows.write.options(
        **PARQUET_WRITE_OPTIONS, partitionOverwriteMode="dynamic"
    )
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by))


def read_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    skip_files: Collection[str] = (),
) -> DataFrame:
    """Read `folders` under `root` as one DataFrame. `schema` may include partition columns."""
    if not folders:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(*folders)
    if skip_files:
        files = [unquote(file) for file in df.inputFiles() if file not in skip_files]
        return read_folders(spark, root, files, schema)
    return df.selectExpr(*[f"`{name}`" for name in schema.names])


def unreadable_files(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> list[str]:
    """List Parquet files in `folders` that lack a footer or yield fewer rows than it reports."""
    if not folders:
        return []
    reader = spark.read.schema(schema).options(
        ignoreCorruptFiles=True, recursiveFileLookup=True
    )
    df = reader.parquet(*folders)
    by_file = df.withColumn("_file", F.input_file_name()).groupBy("_file")
    # A plain count reads only the footers, whereas hashing every column decodes every page.
    decoded_counts = by_file.agg(
        F.count("*").alias("rows"), F.max(F.xxhash64(*schema.names))
    )
    file_paths = F.array_remove(F.split(F.lit(" ".join(df.inputFiles())), " "), "")
    input_files = spark.range(1).select(F.explode(file_paths).alias("_file"))
    row_counts = input_files.join(by_file.count(), "_file", "left").join(
        decoded_counts, "_file", "left"
    )
    suspect_files = row_counts.filter(
        "count IS NULL OR rows IS DISTINCT FROM count"
    ).collect()
    zero_row_files = sorted(
        file for file, footer_count, *_ in suspect_files if footer_count is None
    )
    corrupt_files = [
        file for file, footer_count, *_ in suspect_files if footer_count is not None
    ]
    return sorted([*corrupt_files, *_find_files_without_footer(spark, zero_row_files)])


def _find_files_without_footer(spark: SparkSession, files: list[str]) -> list[str]:
    """Separate corrupt files from valid empty ones by recursively halving the list on read failure."""
    if not files:
        return []
    try:
        spark.read.parquet(
            *map(unquote, files), mergeSchema=True, recursiveFileLookup=True
        )
        return []
    except Py4JJavaError:
        if len(files) == 1:
            return files
    return _find_files_without_footer(spark, files[::2]) + _find_files_without_footer(
        spark, files[1::2]
    )
