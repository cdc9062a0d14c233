"""File operations using the Hadoop FileSystem API, so they work on every file system Spark can write to."""

import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The names that Spark's file sources skip as hidden, and a glob that matches a superset of them.
_HIDDEN_NAME_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(?:_[^=]*|\..*|.*\._COPYING_)", re.DOTALL
)
_HIDDEN_GLOB = "{_*,.*,*._COPYING_}"


class FileMetadata(NamedTuple):
    path: str
    file_bytes: int
    micros: int


def literal_pattern(path: str) -> str:
    """Escape glob characters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_source_files(source: DataFrame) -> tuple[DataFrame, int]:
    """Return each input file's `listed_uri`, including empty files, and the file count. The URIs stay in the JVM."""
    spark = source.sparkSession
    uris = source._jdf.inputFiles()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uris)
    return DataFrame(
        spark._jsparkSession.createDataset(uri_seq, string_encoder).toDF(), spark
    ).toDF("listed_uri"), len(uris)


class Location:
    """A file or folder, resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI."""
        return cls(spark, unquote(uri))

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the URI with a scheme that Arrow's file systems accept."""
        return re.sub("^s3a:", "s3:", self.uri())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def lies_in(self, folder: "Location") -> bool:
        """Return whether this location exists and is a descendant of `folder`."""
        return self.uri().startswith(f"{folder.uri().rstrip('/')}/") and self.exists()

    def facts(self) -> FileMetadata:
        status = self._files.getFileStatus(self._path)
        return FileMetadata(
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime() * 1000,
        )

    def file_count(self) -> int:
        return self._files.getContentSummary(self._path).getFileCount()

    def hidden_files(self) -> Iterator["Location"]:
        """Yield the files that a recursive scan of this location skips because they or their subfolder are hidden."""
        if self.is_file():
            yield from (
                [self] if _HIDDEN_NAME_PATTERN.fullmatch(self._path.getName()) else []
            )
            return
        for depth in count():
            if not len(self._glob("/*" * (depth + 1))):
                return
            for status in self._glob("/*" * depth + f"/{_HIDDEN_GLOB}"):
                *parent_names, name = (
                    status.getPath().toString().split("/")[-depth - 1 :]
                )
                if _HIDDEN_NAME_PATTERN.fullmatch(name) and not any(
                    map(_HIDDEN_NAME_PATTERN.fullmatch, parent_names)
                ):
                    files = self._files.listFiles(status.getPath(), True)
                    while files.hasNext():
                        yield Location(self._spark, files.next().getPath().toString())

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing. For small folders."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def copy_to(self, target: "Location") -> None:
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri()} to {target.uri()}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_when_spark_exits(self) -> None:
        self._files.deleteOnExit(self._path)

    def _glob(self, pattern: str):
        return self._files.globStatus(
            Location(self._spark, literal_pattern(self.facts().path) + pattern)._path
        )
