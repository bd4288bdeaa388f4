"""Utilities for the file system that Spark is configured to use (HDFS, S3A, local)."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for Hadoop file system operations not exposed by DataFrame readers and writers."""

    def __init__(self, spark: SparkSession) -> None:
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()
        self._hadoop = sc._jvm.org.apache.hadoop.fs

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def uri(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def sole_file(self, path: str) -> str | None:
        """Return ``path`` if it is a file, its only entry if that is a file, or None otherwise."""
        fs, hadoop_path = self._resolve(path)
        statuses = fs.listStatus(hadoop_path)
        is_single_file = len(statuses) == 1 and statuses[0].isFile()
        return statuses[0].getPath().toString() if is_single_file else None

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def file_sizes(self, path: str) -> dict[str, int]:
        """Map file names to sizes in bytes for a single file or a directory (non-recursive)."""
        fs, hadoop_path = self._resolve(path)
        files = (status for status in fs.listStatus(hadoop_path) if status.isFile())
        return {status.getPath().getName(): status.getLen() for status in files}

    def create_marker(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path, False).close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, True)) as file:
            file.write(text.encode())

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as file:
            return file.readAllBytes().decode()

    def concatenate(
        self, target_path: str, parts: Iterable[bytes | tuple[str, int]]
    ) -> None:
        """Stream ``parts`` into a new file. Each is raw bytes or a ``(path, start offset)`` pair."""
        fs, hadoop_path = self._resolve(target_path)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for part in parts:
                if isinstance(part, bytes):
                    output_stream.write(part)
                    continue
                path, offset = part
                with closing(fs.open(self._hadoop.Path(path))) as input_stream:
                    input_stream.seek(offset)
                    input_stream.transferTo(output_stream)

    def publish(self, staging_path: str, target_path: str) -> None:
        """Atomically rename a staged file to its target so readers never see a partial write."""
        fs, source_path = self._resolve(staging_path)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        file_context.rename(source_path, self._hadoop.Path(target_path), options)

    def _make_folder(self, prefix: str):
        directory = f"{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)
        return directory, fs, hadoop_path

    def new_folder(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a directory named ``<prefix>-<uuid>`` and return its path and a cleanup callback."""
        directory, fs, hadoop_path = self._make_folder(prefix)
        return directory, lambda: fs.delete(hadoop_path, True)

    def folder_until_exit(self, prefix: str) -> str:
        """Like ``new_folder``, but the directory is deleted when the process exits."""
        directory, fs, hadoop_path = self._make_folder(prefix)
        fs.deleteOnExit(hadoop_path)
        return directory

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique temporary directory under ``parent_dir`` and delete it afterwards."""
        temp_dir, cleanup = self.new_folder(f"{parent_dir}/_working")
        try:
            yield temp_dir
        finally:
            cleanup()
