"""Direct file I/O from Python tasks, on storage shared by all executors."""

import re

from pyarrow.fs import FileSystem


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, such as one from ``Folder.uri``."""
    return FileSystem.from_uri(to_arrow_uri(uri))


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for Arrow, mapping the connector schemes ``s3a``/``s3n`` to ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", uri)
