"""Write feed archives and their members as plain files from Spark tasks.

Spark has no sink for named binary files. Paths are deterministic and each write is atomic,
so task retries are idempotent.
"""

import hashlib
import json
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Row

from routeloom.sources import zip_members

_MAX_NAME_LENGTH = 255

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def store_archives(archives: Iterable[Row], root_uri: str) -> None:
    """Write each raw archive and its extracted members, then write its metadata as a completion marker.

    <agency>/raw/year=<yyyy>/month=<MM>/day=<dd>/<name>.zip
    <agency>/extracted/year=<yyyy>/month=<MM>/day=<dd>/<name>/<member>.txt
    <agency>/metadata/year=<yyyy>/month=<MM>/day=<dd>/<name>.json
    """
    file_system, root = fs.FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))
    store = fs.SubTreeFileSystem(root, file_system)
    for archive in archives:
        raw_path, extracted_path, metadata_path = (
            f"{_sanitize_path_segment(archive.agency)}/{zone}/{archive.day_folder}/{archive.stored_name}"
            for zone in ("raw", "extracted", "metadata")
        )
        if store.get_file_info(f"{metadata_path}.json").is_file:
            continue
        with _open_atomic_write(store, f"{raw_path}.zip") as target:
            target.write(archive.zip_bytes)
        member_paths, corrupt_members = _extract_members(
            store, archive.zip_bytes, extracted_path
        )
        metadata = json.loads(archive.description) | {
            "files": [f"{raw_path}.zip", *member_paths],
            "damaged": corrupt_members,
        }
        with _open_atomic_write(store, f"{metadata_path}.json") as target:
            target.write(json.dumps(metadata, indent=2).encode())


def _extract_members(
    store: fs.FileSystem, zip_bytes: bytes, output_dir: str
) -> tuple[list[str], list[str]]:
    """Extract the .txt members and return the written paths and the names of any corrupt members."""
    archive = zip_members.open_archive(zip_bytes)
    member_paths = []
    corrupt_members = []
    for name in (name for name in archive.namelist() if name.endswith(".txt")):
        if not zip_members.is_valid_member(archive, name):
            corrupt_members.append(name)
            continue
        member_paths.append(f"{output_dir}/{_sanitize_path_segment(name)}")
        with archive.open(name) as source, _open_atomic_write(
            store, member_paths[-1]
        ) as target:
            shutil.copyfileobj(source, target)
    return member_paths, corrupt_members


@contextmanager
def _open_atomic_write(store: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    store.create_dir(parent_dir)
    with store.open_output_stream(temp_path, compression=None) as target:
        yield target
    store.move(temp_path, path)


def _sanitize_path_segment(name: str) -> str:
    """Escape an untrusted name as a single path segment of bounded length, preventing path traversal."""
    escaped = quote(name, safe="")
    if len(escaped) > _MAX_NAME_LENGTH:
        return hashlib.sha256(name.encode()).hexdigest()
    return escaped if escaped.strip(".") else f"%00{escaped}"
