"""Small-file I/O and directory listings through the Hadoop FileSystem API, using the session's configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, ignoring its trailing slashes."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def existing_paths(spark: SparkSession, folder: str, names: Iterable[str]) -> list[str]:
    """Return the paths of the ``names`` that exist in ``folder``, without listing the directory."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    return [
        join_path(folder, name)
        for name in names
        if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to ``target``. If interrupted, a retry moves the remaining files."""
    fs, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    for name in list_names(spark, source):
        if not name.startswith("_") and not fs.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
        ):
            raise OSError(f"could not move {name} to {target}")


def fingerprint(spark: SparkSession, folders: Sequence[str]) -> int | None:
    """Hash the file metadata in ``folders`` to detect added, removed or rewritten files without reading them."""
    listing = spark.read.format("binaryFile").load(list(folders))
    return listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using ``write_bytes_atomically``."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


class ManagedFolder:
    """A uniquely named directory created by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._system, self._location = _resolve_filesystem(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
