"""Reaching single files from inside a task, on any store that Arrow knows."""

from __future__ import annotations

import re
import urllib.parse

import pyarrow.fs as pafs


def arrow_file(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the name on it of a path as Spark writes it."""
    if path.startswith(("file:", "/")):
        return pafs.LocalFileSystem(), "/" + re.sub(r"^file:(//)?", "", path).lstrip("/")
    parts = urllib.parse.urlsplit(re.sub(r"^s3a://", "s3://", path))
    return pafs.FileSystem.from_uri(f"{parts.scheme}://{parts.netloc}{urllib.parse.quote(parts.path)}")
