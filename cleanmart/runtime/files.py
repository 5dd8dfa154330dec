"""File utilities for any file system supported by the session's Hadoop configuration."""

import io
import posixpath
import re
from collections.abc import Iterable
from functools import lru_cache
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from cleanmart.runtime.session import task_slots

FILE_BYTES_PER_TASK = 128 << 20


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isDirectory(jvm_path)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    (file_system, src_path), (_, dst_path) = hadoop_path(spark, path), hadoop_path(
        spark, target
    )
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise FileExistsError(target)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def list_names(
    spark: SparkSession, directory: str, only_folders: bool = False
) -> list[str]:
    """Return the sorted names directly under `directory`, or an empty list if it doesn't exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    matching_entries = (
        entry for entry in entries if not only_folders or entry.isDirectory()
    )
    return sorted(entry.getPath().getName() for entry in matching_entries)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `uri` of each non-hidden file, with enough partitions for the total size.

    Uses Spark's file index, which unlike a scan includes empty files. The listing stays in the JVM.
    """
    scan = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)._jdf
    jvm = spark._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan.inputFiles()).toVector()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    n_bytes = int(str(scan.queryExecution().analyzed().stats().sizeInBytes()))
    uris_df = DataFrame(uri_dataset.toDF(), spark).toDF("uri")
    n_tasks = n_bytes // FILE_BYTES_PER_TASK
    return uris_df.repartition(max(n_tasks, task_slots(spark)))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def input_files(df: DataFrame) -> list[str]:
    """List input files, avoiding the JVM call per file that `DataFrame.inputFiles` makes."""
    string_utils = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    listing = string_utils.join("\n", df._jdf.inputFiles())
    return listing.split("\n") if listing else []


def total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size of the files at `uris`, given in the format `input_files` returns."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    uri_class = spark._jvm.java.net.URI
    conf = spark._jsc.hadoopConfiguration()
    jvm_paths = (path_class(uri_class(uri)) for uri in uris)
    return sum(
        path.getFileSystem(conf).getFileStatus(path).getLen() for path in jvm_paths
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. `path` must not already exist."""
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, temp_path)
    stream = file_system.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


class OwnFolder:
    """A new, uniquely named directory. These are the only directories the library ever deletes."""

    _by_path: dict[str, "OwnFolder"] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark
        self._file_system, self._location = hadoop_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        self._by_path[self.path] = self

    @classmethod
    def at(cls, path: str) -> "OwnFolder | None":
        """Return the directory at `path` if this application created it and it wasn't replaced."""
        directory = cls._by_path.get(path)
        if directory and (
            path.endswith(directory.name)
            or exists(directory._spark, directory._name_tag())
        ):
            return directory
        return None

    def move(self, target: str) -> None:
        """Rename the directory, recording its unique name with an empty, hidden marker file."""
        self._file_system.createNewFile(hadoop_path(self._spark, self._name_tag())[1])
        rename(self._spark, self.path, target)
        self._by_path[target] = self._by_path.pop(self.path)
        self.path, self._location = target, hadoop_path(self._spark, target)[1]

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
        self._by_path.pop(self.path, None)

    def remove_on_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)

    def _name_tag(self) -> str:
        return f"{self.path}/.{self.name}"


class TaskFiles:
    """File access by URI for Python tasks, which use Arrow's file systems instead of Hadoop's."""

    def __init__(self):
        self._connect = lru_cache(FileSystem.from_uri)

    def open(self, uri: str) -> BinaryIO:
        file_system, path = self._locate(uri)
        return io.BufferedReader(file_system.open_input_file(path), 1 << 20)

    def write(self, uri: str, content: bytes) -> None:
        file_system, path = self._locate(uri)
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(path, compression=None) as stream:
            stream.write(content)

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        directory, _, name = re.sub(r"\As3[an]:", "s3:", uri).rpartition("/")
        file_system, path = self._connect(quote(directory, safe="%/:@"))
        return file_system, f"{path}/{unquote(name)}"
