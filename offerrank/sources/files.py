"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API for directory listings, marker files and small metadata files."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_local(self, path: str) -> bool:
        return self._locate(path)[0].getUri().getScheme() == "file"

    def local_path(self, path: str) -> str:
        """Return the absolute path without its URI scheme. `path` must satisfy `is_local`."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def data_files(self, path: str) -> list[str]:
        """Return `[path]` for a file, or the files in a directory excluding hidden and marker files."""
        fs, hadoop_path = self._locate(path)
        if fs.getFileStatus(hadoop_path).isFile():
            return [path]
        return [
            f"{path}/{name}"
            for name in self.names(path)
            if not name.startswith(("_", "."))
        ]

    def first_line(self, path: str) -> str:
        """Read the text before the first line feed of a UTF-8 file, decompressing it if needed."""
        fs, hadoop_path = self._locate(path)
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._hadoop_conf
        )
        codec = codec_factory.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        scanner = self._jvm.java.util.Scanner(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        try:
            return scanner.next() if scanner.useDelimiter("\n").hasNext() else ""
        finally:
            scanner.close()

    def touch(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, False).close()

    def publish(self, path: str, content: str | bytes) -> None:
        """Write a small file to a hidden temporary path and rename it, so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(
            hadoop_path.getParent(), f"_{hadoop_path.getName()}.draft"
        )
        stream = fs.create(temp_path, True)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def concatenate(self, part_files: list[str], target: str) -> None:
        """Concatenate plain text files that share a header line into a new file, writing the header only once."""
        header_bytes = len(self.first_line(part_files[0]).encode()) + 1
        fs, hadoop_path = self._locate(target)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for i, part_file in enumerate(part_files):
                with closing(fs.open(self._path(part_file))) as input_stream:
                    self._jvm.org.apache.hadoop.io.IOUtils.skipFully(
                        input_stream, header_bytes if i else 0
                    )
                    self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, 1 << 20
                    )

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target` in a single operation, overwriting any existing file."""
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        fs, hadoop_path = self._locate(source)
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), self._hadoop_conf)
        file_context.rename(hadoop_path, self._path(target), options)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under `parent` and delete it on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)
