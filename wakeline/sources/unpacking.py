"""Streaming decompression of a ZIP or Zstandard archive inside a task, so that it need not fit in memory."""

import io
import zipfile
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import zstandard

from wakeline import storage
from wakeline.functions.names import ZSTD_SUFFIX
from wakeline.problems import format_error

# Kept small because each chunk of Zstandard input is decompressed in a single call.
_COMPRESSED_CHUNK_BYTES = 64 << 10
_MAX_WINDOW_BYTES = 1 << 31
_FRAME_HEADER_BYTES = 18


class StorageReadError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task fails and Spark retries it."""


class CorruptArchiveError(Exception):
    """An archive cannot be decompressed or fails a checksum."""


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except (StorageReadError, MemoryError):
        raise
    except Exception as error:
        # Corrupt data raises many unrelated exception types, from both the codecs and header parsing.
        raise CorruptArchiveError(format_error(error)) from error


class ArchiveMember(ABC):
    """An archive entry. After decompression, ``window_bytes`` is the largest window size of its Zstandard frames."""

    name: str
    window_bytes = 0

    def unpack(self) -> Iterator[bytes]:
        """Yield decompressed chunks. May raise :class:`CorruptArchiveError`, even after the last chunk."""
        with _wrap_archive_errors():
            yield from self._chunks()

    def check(self) -> None:
        deque(self.unpack(), maxlen=0)

    @abstractmethod
    def _chunks(self) -> Iterator[bytes]: ...


class _ZipMember(ArchiveMember):
    def __init__(self, zip_file: zipfile.ZipFile, entry: zipfile.ZipInfo):
        self.name = entry.filename
        self._bundle = zip_file
        self._entry = entry

    def _chunks(self) -> Iterator[bytes]:
        with self._bundle.open(self._entry) as stream:
            yield from storage.iter_chunks(stream)


class _ZstdFrameReader(ArchiveMember):
    """Decompresses consecutive Zstandard frames. The ``zstandard`` stream reader would not report truncated input."""

    def __init__(self, name: str, stream: BinaryIO):
        self.name, self._stream = name, stream

    def _chunks(self) -> Iterator[bytes]:
        self._stream.seek(0)
        decompressor, header = None, b""
        for compressed in storage.iter_chunks(self._stream, _COMPRESSED_CHUNK_BYTES):
            while compressed:
                if decompressor is None or decompressor.eof:
                    decompressor = zstandard.ZstdDecompressor(
                        max_window_size=_MAX_WINDOW_BYTES
                    ).decompressobj()
                    header = b""
                header += compressed[: _FRAME_HEADER_BYTES - len(header)]
                yield decompressor.decompress(compressed)
                compressed = decompressor.unused_data
                if decompressor.eof:
                    self.window_bytes = max(
                        self.window_bytes,
                        zstandard.get_frame_parameters(header).window_size,
                    )
        if decompressor is None or not decompressor.eof:
            raise EOFError("the Zstandard data is empty or cut off")


def list_members(archive: dict) -> list[ArchiveMember]:
    """List the members, in stored order, of an archive given by ``file_name`` and either ``payload`` or ``path``."""
    with _wrap_archive_errors():
        stream = (
            io.BytesIO(archive["payload"])
            if "payload" in archive
            else _StorageFileWrapper(archive["path"])
        )
        if archive["file_name"].endswith(ZSTD_SUFFIX):
            return [_ZstdFrameReader(archive["file_name"].removesuffix(".zst"), stream)]
        zip_file = zipfile.ZipFile(stream)
        return [_ZipMember(zip_file, entry) for entry in zip_file.infolist()]


class MemberReader:
    """Decompresses members by ``member_no``. Keeps the last archive open, as opening one reads its whole directory."""

    def __init__(self) -> None:
        self._path, self._members = None, []

    def unpack(self, member: dict) -> Iterator[bytes]:
        if member["path"] != self._path:
            self._path, self._members = member["path"], list_members(member)
        return self._members[member["member_no"] - 1].unpack()


class _StorageFileWrapper:
    """Wraps a file in shared storage so that I/O errors are not mistaken for archive corruption."""

    def __init__(self, path: str):
        self._file = self._guarded(storage.open_file, path)
        self.tell, self.seekable = self._file.tell, self._file.seekable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # For a tiny archive, zipfile seeks before the start and expects the OSError that a regular file raises.
            raise OSError(str(error)) from error

    def read(self, size: int | None = None) -> bytes:
        return self._guarded(self._file.read, size)

    @staticmethod
    def _guarded(operation: Callable, argument: object):
        try:
            return operation(argument)
        except (FileNotFoundError, PermissionError):
            raise
        except OSError as error:
            raise StorageReadError(str(error)) from error
