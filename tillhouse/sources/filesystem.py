"""Small-file operations on any Hadoop-compatible file system configured in Spark."""

import fnmatch
from uuid import uuid4

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return each input file's ``uri`` from Spark's file index, without collecting to Python."""
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def _fetch_jvm_strings(spark: SparkSession, array: JavaArray) -> list[str]:
    """Fetch a JVM array as strings in bulk, avoiding one Py4J call per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._path(subfolder)
        return (
            self._names_of(self._files.listStatus(path))
            if self._files.exists(path)
            else []
        )

    def names_like(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, such as ``_*.{csv,txt}``."""
        statuses = self._files.globStatus(self._path(pattern))
        return self._names_of(statuses) if statuses else []

    def _names_of(self, statuses: JavaArray) -> list[str]:
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = _fetch_jvm_strings(self._spark, file_util.stat2Paths(statuses))
        return sorted(path.rpartition("/")[2] for path in paths)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern, such as ``sales/year=*``."""
        paths = [""]
        for segment in pattern.split("/"):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in fnmatch.filter(self.names(parent), segment)
            ]
        return [self.location + path for path in paths]

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._new_path(self.location)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid4().hex}.partial")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder owned by this run."""
        return OwnFolder(self._spark, f"{self.location}/{prefix}{uuid4().hex}")


class OwnFolder(Folder):
    """A folder created by this run. The library never deletes any other kind of folder."""

    def remove(self) -> None:
        """Delete the folder and everything in it."""
        self._files.delete(self._new_path(self.location), True)
