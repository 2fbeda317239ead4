"""Open files of any storage from Python tasks."""

from __future__ import annotations

from pyarrow import fs

#: Hadoop's names of object stores, and the names by which pyarrow knows them.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "wasbs": "abfs"}


def arrow_uri(path: str) -> str:
    """The address under which pyarrow knows what Spark calls ``path``."""
    scheme, colon, rest = path.partition(":/")
    return f"{SCHEMES.get(scheme, scheme)}{colon}{rest}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that a path lies in, and the path there."""
    return fs.FileSystem.from_uri(arrow_uri(path)) if ":/" in path else (fs.LocalFileSystem(), path)
