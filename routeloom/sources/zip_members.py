"""Read zipped CSV files inside a task, the only feed loading step with no built-in Spark reader.

Members are streamed, so memory usage scales with the compressed size of one archive, not its row count.
"""

import csv
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, zip_longest
from typing import IO

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark import cloudpickle

BLOCK_SIZE = 1 << 20

# Exceptions that zipfile raises for truncated, corrupt or encrypted archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Matches the longest prefix of complete CSV rows. A quote only opens a quoted field at the start of a field.
_COMPLETE_ROWS_PATTERN = re.compile(
    r'(?:(?:[^"\r\n]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+[\r\n])*+'
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SingleFileArchive:
    """Adapter that exposes an extracted file as a single-member archive."""

    def __init__(self, name: str, content: bytes):
        self._name, self._content = name, content

    def namelist(self) -> list[str]:
        return [self._name]

    def open(self, name: str) -> IO[bytes]:
        return io.BytesIO(self._content)


Archive = zipfile.ZipFile | SingleFileArchive


def open_archive(content: bytes) -> zipfile.ZipFile | None:
    """Open a ZIP archive, or return None if its member list is unreadable."""
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def open_validated_archive(
    content: bytes, text_members: Sequence[str] = (), loose_member: str | None = None
) -> Archive | None:
    """Open an archive, or return None if any member is corrupt or any of `text_members` is not UTF-8."""
    archive = (
        SingleFileArchive(loose_member, content)
        if loose_member
        else open_archive(content)
    )
    if archive and all(
        is_valid_member(archive, name, as_text=name in text_members)
        for name in archive.namelist()
    ):
        return archive
    return None


def is_valid_member(archive: Archive, member: str, as_text: bool = False) -> bool:
    """Return whether a member is fully readable, passes its checksum and, if `as_text`, is valid UTF-8."""
    try:
        with _text(archive, member) if as_text else archive.open(member) as stream:
            while stream.read(BLOCK_SIZE):
                pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def pack(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in sorted(members.items()):
            archive.writestr(
                zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED, compresslevel=1
            )
    return buffer.getvalue()


def iter_csv_blocks(
    archive: Archive, member: str, size: int = BLOCK_SIZE
) -> Iterator[tuple[list[str], str]]:
    """Yield (header, block) pairs, where each block holds about `size` characters of unparsed data rows."""
    stream = _text(archive, member)
    header = next(_rows(stream), [])
    buffer = stream.read(size)
    while buffer:
        next_chunk = stream.read(size)
        end = _COMPLETE_ROWS_PATTERN.match(buffer).end() if next_chunk else len(buffer)
        if buffer[:end].strip("\r\n"):
            yield header, buffer[:end]
        buffer = buffer[end:] + next_chunk


def parse_csv_block(
    header: list[str], block: str, columns: Sequence[str]
) -> list[pa.Array]:
    """Parse `columns` from a CSV block. Missing columns and fields are null; extra fields are ignored."""
    arrays = _parse_uniform_columns(block, len(header)) or _parse_ragged_columns(block)
    arrays_by_name = dict(zip(header, arrays, strict=False))
    return [
        arrays_by_name.get(name, pa.nulls(len(arrays[0]), pa.string()))
        for name in columns
    ]


def read_csv_records(
    archive: Archive, member: str, limit: int | None
) -> tuple[list[dict[str, str]], int]:
    """Return up to `limit` rows as dicts, and the total row count. A missing, corrupt or non-UTF-8 member has no rows."""
    if member not in archive.namelist() or not is_valid_member(
        archive, member, as_text=True
    ):
        return [], 0
    rows = _rows(_text(archive, member))
    header = next(rows, [])
    records = [dict(zip(header, row, strict=False)) for row in islice(rows, limit)]
    return records, len(records) + sum(1 for _ in rows)


def _parse_uniform_columns(block: str, num_columns: int) -> list[pa.Array] | None:
    """Parse a block with Arrow's vectorized reader. Return None unless every row has `num_columns` fields."""
    if block.startswith("\ufeff"):
        return None
    names = [str(index) for index in range(num_columns)]
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(content := block.encode()),
            arrow_csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(content) + 1
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
        )
    except pa.ArrowInvalid:
        return None
    return [column.combine_chunks() for column in table.columns]


def _parse_ragged_columns(block: str) -> list[pa.Array]:
    return [
        pa.array(column, pa.string())
        for column in zip_longest(*_rows(io.StringIO(block, newline="")))
    ]


def _text(archive: Archive, member: str) -> IO[str]:
    """Open a member as text, stripping any byte-order mark. A missing member reads as empty."""
    if member not in archive.namelist():
        return io.StringIO()
    return io.TextIOWrapper(archive.open(member), "utf-8-sig", newline="")


def _rows(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse CSV rows with fields of any length, skipping blank lines."""
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(lines))
