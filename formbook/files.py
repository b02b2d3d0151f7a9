"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import batched
from uuid import uuid4

from pyspark.sql import SparkSession

_STAGING_DIR = "_staging"
_CONCAT_CAPABILITY = "fs.capability.paths.concat"
# Maximum number of files per concat call, to limit the size of each file system request.
PARTS_AT_ONCE = 500


class Folder:
    """A directory on the Hadoop file system resolved from its path. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._on_one_machine = (
            re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None
        )
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        self._hadoop_path = self._hadoop_class("Path")
        self._fs = self._hadoop_path(path).getFileSystem(self._settings)

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subdir: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, excluding staging directories; empty if it does not exist."""
        dir_path = self._entry(subdir)
        if not self._fs.exists(dir_path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(dir_path))
        return sorted(name for name in names if not name.startswith(_STAGING_DIR))

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._fs.create(self._entry(name), False).close()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        with self.staging() as staging_dir:
            with closing(self._fs.create(self._entry(f"{staging_dir}/text"))) as stream:
                stream.write(text.encode())
            self.publish({f"{staging_dir}/text": name})

    def can_concatenate(self) -> bool:
        """Return whether files can be concatenated without network transfer, as on HDFS or local disk in local mode."""
        if self._fs.getUri().getScheme() == "file":
            return self._on_one_machine
        return self._fs.hasPathCapability(self._entry(""), _CONCAT_CAPABILITY)

    def concatenate(self, parts: Sequence[str]) -> str:
        """Concatenate non-empty files from one staging directory in order, and return the output file name."""
        if len(parts) == 1:
            return parts[0]
        if len(parts) > PARTS_AT_ONCE:
            return self.concatenate(
                [self.concatenate(batch) for batch in batched(parts, PARTS_AT_ONCE)]
            )
        output_name = f"{parts[0]}.joined"
        output_path = self._entry(output_name)
        source_paths = self._gateway.new_array(self._hadoop_path, len(parts))
        for i, part in enumerate(parts):
            source_paths[i] = self._entry(part)
        if self._fs.hasPathCapability(output_path, _CONCAT_CAPABILITY):
            self.create_marker(output_name)
            self._fs.concat(output_path, source_paths)
        else:
            with closing(self._fs.create(output_path)) as output_stream:
                for source_path in source_paths:
                    with closing(self._fs.open(source_path)) as input_stream:
                        input_stream.transferTo(output_stream)
        return output_name

    def publish(self, renames: dict[str, str]) -> None:
        """Rename staged files to their final names, overwriting any existing files."""
        for source, target in renames.items():
            source_path = self._entry(source)
            target_path = self._entry(target)
            # A plain rename is much cheaper, but cannot overwrite an existing file.
            if self._fs.exists(target_path) or not self._fs.rename(
                source_path, target_path
            ):
                self._rename_over(source_path, target_path)

    def _rename_over(self, source, target) -> None:
        context = self._hadoop_class("FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context.rename(source, target, options)

    def _create_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        return name

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a staging subdirectory that readers ignore, yield its name, and delete it on exit."""
        name = self._create_unique(_STAGING_DIR)
        try:
            yield name
        finally:
            self._fs.delete(self._entry(name), True)

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits, and return its path."""
        name = self._create_unique(prefix)
        self._fs.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"


def list_existing_paths(spark: SparkSession, path: str) -> list[str]:
    """Return ``[path]`` if the directory has content, else ``[]``. A reader given no paths returns no rows."""
    return [path] if Folder(spark, path).names() else []
