"""Opening files inside tasks through Arrow's file systems (local, HDFS, object stores).

Spark lists files with their plain paths (``file:/data/서울 파일.csv``); Arrow expects a URI,
so the path is percent-encoded before Arrow parses it and decodes it again.
"""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs as pafs


def _resolve(path: str):
    return pafs.FileSystem.from_uri(quote(path, safe=":/"))


def open_input_file(path: str):
    """A seekable handle on the file (for archives, which are read by offset)."""
    filesystem, inner = _resolve(path)
    return filesystem.open_input_file(inner)


def open_input_stream(path: str):
    """A sequential handle on the file (for reading its first bytes)."""
    filesystem, inner = _resolve(path)
    return filesystem.open_input_stream(inner)
