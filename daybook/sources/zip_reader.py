"""Read one CSV member of a ZIP archive. Runs on executors and uses only the standard library."""

from __future__ import annotations

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
    OverflowError,
)
_CHARACTERS_PER_READ = 1 << 20
_RECORDS_PER_CHUNK = 1000


def _open_member(content: bytes | None, member: str) -> io.TextIOWrapper:
    archive = zipfile.ZipFile(io.BytesIO(content or b""))
    return io.TextIOWrapper(archive.open(member), encoding="utf-8-sig", newline="")


def check_member(content: bytes | None, member: str) -> Iterator[tuple]:
    """Yield ``(reason,)``: 'unreadable', 'member_missing', or None if the whole member decompresses to valid UTF-8."""
    reason = None
    try:
        with _open_member(content, member) as stream:
            while stream.read(_CHARACTERS_PER_READ):
                pass
    except KeyError:
        reason = "member_missing"
    except _CORRUPT_ARCHIVE_ERRORS:
        reason = "unreadable"
    yield (reason,)


def read_member(content: bytes | None, member: str) -> Iterator[tuple]:
    """Yield ``(reason, header, records_before, records)``: a status row with no records, then one row per chunk.

    The whole member is validated first, so a corrupt archive yields no records. It is streamed rather than
    fully decompressed into memory. Blank rows are skipped.
    """
    [(reason,)] = check_member(content, member)
    if reason:
        yield reason, None, None, None
        return
    csv.field_size_limit(2**31 - 1)
    with _open_member(content, member) as stream:
        rows = (
            row
            for row in csv.reader(stream)
            if len(row) > 1 or (row and not row[0].isspace())
        )
        header, offset = next(rows, []), 0
        yield None, header, None, None
        while records := list(islice(rows, _RECORDS_PER_CHUNK)):
            yield None, header, offset, records
            offset += len(records)
