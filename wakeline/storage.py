"""File-level access to shared storage, usable inside Spark tasks.

Paths use the Hadoop format (``file:/data/a b.csv``, ``hdfs://host/data``, ``s3a://bucket/data``),
without URL encoding. Use :func:`wakeline.session.qualify_path` to convert a user-supplied path to that format.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from pyarrow import NativeFile, fs

CHUNK_BYTES = 8 << 20
RETIRED_FOLDER = "_retired"

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
# Folders where this library and Spark keep in-progress or superseded files.
_INTERNAL_FOLDER_PATTERN = re.compile(
    rf"{RETIRED_FOLDER}|_draft-[0-9a-f]{{32}}|_temporary|_spark_metadata|\.spark-staging-.*"
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_HIERARCHICAL_FILESYSTEMS = ("local", "hdfs")
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class ListingEntry(NamedTuple):
    """A file or folder, with its name relative to the listed folder."""

    name: str
    is_file: bool
    size_bytes: int | None
    stamp: str


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, base_path.rstrip("/") + path


def is_folder(uri: str) -> bool:
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def exists(uri: str) -> bool:
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def stamp(uri: str) -> str:
    """Return a fingerprint of the file's size and modification time, which changes whenever it is rewritten."""
    filesystem, path = _resolve_uri(uri)
    return _file_fingerprint(filesystem.get_file_info(path))


def _file_fingerprint(info: fs.FileInfo) -> str:
    return f"{info.size}@{info.mtime_ns}"


def require_folder(uri: str) -> None:
    if not is_folder(uri):
        raise FileNotFoundError(f"No such folder: {uri}")


def list_folder(uri: str, recursive: bool = False) -> list[ListingEntry]:
    """Return a folder's entries sorted by name, or an empty list if the folder does not exist."""
    filesystem, path = _resolve_uri(uri)
    infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return sorted(
        ListingEntry(
            info.path[len(path) :].lstrip("/"),
            info.is_file,
            info.size,
            _file_fingerprint(info),
        )
        for info in infos
    )


def open_file(uri: str) -> NativeFile:
    """Open a file for seekable reading of its raw bytes."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def iter_chunks(stream: BinaryIO, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    while chunk := stream.read(size):
        yield chunk


def read_chunks(uri: str, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    with open_file(uri) as stream:
        yield from iter_chunks(stream, size)


@contextmanager
def new_file(uri: str, drafts: str | None = None) -> Iterator[NativeFile]:
    """Write a file atomically: yield a stream to a temporary file, then rename it to ``uri`` on success.

    Readers see the old file or the new one, never a partial write, and task retries do not collide. Jobs pass their
    own staging folder as ``drafts``, so that partial files left by a lost executor are removed with that folder.
    """
    filesystem, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = (
        f"{_resolve_uri(drafts)[1] if drafts else folder}/.draft-{uuid.uuid4().hex}"
    )
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
        raise


def write_file(uri: str, chunks: Iterable[bytes], drafts: str | None = None) -> int:
    """Write the chunks atomically using :func:`new_file` and return the number of bytes written."""
    with new_file(uri, drafts) as stream:
        return sum(stream.write(chunk) for chunk in chunks)


def read_json(uri: str) -> object:
    """Parse a small JSON file, or return None if it does not exist."""
    return json.loads(b"".join(read_chunks(uri))) if exists(uri) else None


def write_json(uri: str, value: object) -> None:
    write_file(uri, [json.dumps(value).encode()])


def make_folder(uri: str) -> None:
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path)


def move(source: str, target: str) -> None:
    """Rename a file or folder. Object stores have no real folders, so their files are moved one by one."""
    filesystem, path = _resolve_uri(source)
    if filesystem.type_name not in _HIERARCHICAL_FILESYSTEMS and is_folder(source):
        for entry in list_folder(source):
            move(f"{source}/{entry.name}", f"{target}/{entry.name}")
    else:
        make_folder(target.rpartition("/")[0])
        filesystem.move(path, _resolve_uri(target)[1])


def is_internal(name: str) -> bool:
    """Check whether a relative path is inside an internal folder of this library or Spark."""
    return any(map(_INTERNAL_FOLDER_PATTERN.fullmatch, name.split("/")[:-1]))


def retire(root: str, names: Iterable[str]) -> None:
    """Soft-delete the named outputs by moving them out of ``root``, skipping any that do not exist.

    They are kept in a ``_retired`` folder next to ``root``, or inside it if it is a bucket or filesystem root.
    """
    parent, _, folder = (
        root.rpartition("/")
        if _URI_PATTERN.fullmatch(root)["path"].strip("/")
        else (root, "/", "top")
    )
    retired_dir = f"{parent}/{RETIRED_FOLDER}/{folder}/{uuid.uuid4().hex}"
    for name in names:
        if exists(f"{root}/{name}"):
            move(f"{root}/{name}", f"{retired_dir}/{name}")


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of folder that this library deletes."""

    def __init__(self, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        make_folder(self.path)

    def remove(self) -> None:
        if exists(self.path):
            filesystem, path = _resolve_uri(self.path)
            filesystem.delete_dir(path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self.remove()
