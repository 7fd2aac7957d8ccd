"""Files of separately compressed gzip members, written and read by tasks on shared storage."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

COMPRESSION_LEVEL = 3
TARGET_FILE_BYTES = 2**28


class MemberLocation(NamedTuple):
    """Where a member lies: the name of its file, and its first byte and length there."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """Writes one new file, which stays hidden until it is complete.

    It is then named after its task and its content. A task that runs twice therefore never damages
    a file, and with the same rows it leaves the same file.
    """

    def __init__(self, folder: str, suffix: str) -> None:
        self._files, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._digest = hashlib.sha256()
        self.size = 0
        self._hidden = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._hidden, None, buffer_size=2**20
        )

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a member, and return its offset and length."""
        member = gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Close the file and return its name."""
        self._stream.close()
        task = TaskContext.get().partitionId()
        name = f"{task:05d}-{self._digest.hexdigest()[:24]}{self._suffix}"
        self._files.move(self._hidden, f"{self._folder}/{name}")
        return name


class MemberReader:
    """Reads single members by their byte ranges. Going through them file by file is fastest."""

    def __init__(self, folder: str) -> None:
        self._files, self._folder = _resolve_filesystem(folder)
        self._name: str | None = None
        self._open: pa.NativeFile | None = None

    def read(self, place: MemberLocation) -> bytes:
        if place.file != self._name:
            self._name = place.file
            self._open = self._files.open_input_file(f"{self._folder}/{place.file}")
        return gzip.decompress(self._open.read_at(place.length, place.offset))


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a full location as Hadoop spells it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))
