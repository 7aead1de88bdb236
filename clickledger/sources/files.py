"""Small-file I/O and directory listings on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for Hadoop file system operations that the DataFrame API lacks. Does not process table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._gateway = spark.sparkContext._gateway

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last matching name in sort order, without transferring the full listing to Python."""
        fs, hadoop_path = self._locate(f"{directory}/{pattern}")
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, content: str, replace: bool = False) -> None:
        """Write a file atomically. Fails if the file already exists, unless ``replace`` is set."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(
            fs.makeQualified(hadoop_path).getParent(), f".draft-{uuid.uuid4().hex}"
        )
        self.write_bytes(temp_path.toString(), content.encode())
        self._rename(temp_path, hadoop_path, replace)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file in place. This is not atomic, so use it only for paths that no reader references yet."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        self._rename(self._path(source), self._path(target), replace=False)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def _rename(self, source, target, replace: bool) -> None:
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        fs = target.getFileSystem(self._conf)
        self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(
            source, target, options
        )
