"""Files that tasks write and read themselves, in any storage that all executors reach."""

from __future__ import annotations

from pyarrow import fs


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it.  The schemes of Hadoop's S3 clients
    stand for ``s3``."""
    for scheme in ("s3a://", "s3n://"):
        uri = uri.replace(scheme, "s3://", 1) if uri.startswith(scheme) else uri
    return fs.FileSystem.from_uri(uri)
