"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def can_relink(self, path: str) -> bool:
        """Return whether the path supports native concat without copying data, as on HDFS."""
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str, reverse: bool = False) -> Iterator[str]:
        """Yield matching paths sorted by name, fetching each one lazily from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        indices = range(0 if statuses is None else len(statuses))
        for index in reversed(indices) if reverse else indices:
            yield statuses[index].getPath().toString()

    def ensure_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._path(path))) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as output_stream:
            output_stream.write(bytearray(text, "utf-8"))

    def move_new(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        dst_path = self._path(target)
        self._fs.mkdirs(dst_path.getParent())
        if not self._fs.rename(self._path(source), dst_path):
            raise OSError(f"Cannot move {source} to {target}")

    def publish_file(self, source: str, target: str) -> None:
        """Rename a completed file to its final path, overwriting any existing file."""
        if self.is_folder(target):
            raise IsADirectoryError(target)
        src, dst = self._path(source), self._path(target)
        # A local rename overwrites an existing file; HDFS and object stores require the OVERWRITE option.
        can_use_plain_rename = (
            self._fs.getUri().getScheme() == "file" or not self.exists(target)
        )
        if can_use_plain_rename and self._fs.rename(src, dst):
            return
        rename_enum = getattr(self._hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        ).rename(src, dst, options)

    def concatenate(self, parts: list[str], target: str) -> None:
        """Concatenate files into a new file, using native concat where supported (HDFS) or a stream copy otherwise."""
        dst_path = self._path(target)
        src_paths = [
            path
            for path in map(self._path, parts)
            if self._fs.getFileStatus(path).getLen()
        ]
        if self.can_relink(target):
            path_array = self._gateway.new_array(self._path, len(src_paths))
            for index, src_path in enumerate(src_paths):
                path_array[index] = src_path
            self.write_text(target)
            self._fs.concat(dst_path, path_array)
            return
        with closing(self._fs.create(dst_path, False)) as output_stream:
            for src_path in src_paths:
                with closing(self._fs.open(src_path)) as input_stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a new staging directory under `parent_dir` that readers ignore, and delete it recursively on exit."""
        path = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        self.ensure_folder(path)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def session_folder(self, parent_dir: str, prefix: str) -> str:
        """Create a temporary directory under `parent_dir` that is deleted recursively when the application exits."""
        path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self.ensure_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path
