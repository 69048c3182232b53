"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Thin wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, as required by non-Spark libraries."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """List the names of a folder's direct children, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def last_name(self, folder: str, suffix: str) -> str | None:
        """Return the lexicographically last name in `folder` that ends with `suffix`, if any."""
        fs, pattern = self._open(f"{escape_glob(folder)}/*{suffix}")
        matches = fs.globStatus(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str | None:
        """Return the first line of a plain or compressed text file, or None if it is empty."""
        fs, hadoop_path = self._open(path)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._configuration).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        with closing(
            codec.createInputStream(stream) if codec else stream
        ) as decompressed:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(
                decompressed, "UTF-8"
            )
            return getattr(self._jvm, "java.io.BufferedReader")(reader).readLine()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._open(path)
        temp_path = self._hadoop_path(f"{path}.draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"another writer has published {path}")

    def new_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path
