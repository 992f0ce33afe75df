"""Web archives packed in ZIP files, read in place.

A package holds its members stored, not compressed: ``archive/data.warc.gz`` with each record as a gzip
member of its own, and ``indexes/index.cdx``, one line for each record with its place in that member.
The reader parses the end record and the central directory (with their ZIP64 forms), finds where a
member's bytes lie, and fetches single records by range. Nothing is unpacked to disk.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_END, _END64, _LOCATOR, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF


class Member(NamedTuple):
    start: int  # of its bytes in the package
    size: int


def _at(f: BinaryIO, place: int, size: int) -> bytes:
    f.seek(place)
    data = f.read(size)
    if len(data) < size:
        raise ValueError(f"the package ends within the {size} bytes at {place}")
    return data


def _directory(f: BinaryIO) -> tuple[int, int, int]:
    """Entries, size and start of the central directory."""
    length = f.seek(0, io.SEEK_END)
    tail = _at(f, max(0, length - 65_557), min(length, 65_557))  # the end record and the longest comment
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP end record")
    entries, size, start = struct.unpack_from("<10xHII", tail, end)
    locator = length - len(tail) + end - 20
    if _FULL16 == entries or _FULL32 in (size, start):
        if locator < 0 or (found := _at(f, locator, 20))[:4] != _LOCATOR:
            raise ValueError("no ZIP64 locator")
        record = _at(f, struct.unpack_from("<8xQ", found)[0], 56)
        if record[:4] != _END64:
            raise ValueError("no ZIP64 end record")
        entries, size, start = struct.unpack_from("<32xQQQ", record)
    return entries, size, start


def members(f: BinaryIO) -> dict[str, Member]:
    """Where each stored member's bytes lie in the package. Compressed members are left out, since
    ranges of them can't be read."""
    entries, size, start = _directory(f)
    directory, at, found = _at(f, start, size), 0, {}
    for _ in range(entries):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("damaged central directory")
        method, packed, plain, n_name, n_extra, n_comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, wide = directory[at + 46 + n_name:at + 46 + n_name + n_extra], b""
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            wide, extra = (extra[4:4 + n] if kind == 1 else wide), extra[4 + n:]
        values = []
        for value in (plain, packed, header):  # only the fields that are full are in the extra part
            if value == _FULL32:
                value, wide = struct.unpack_from("<Q", wide)[0], wide[8:]
            values.append(value)
        if method == 0:
            local = _at(f, values[2], 30)
            if local[:4] != _LOCAL:
                raise ValueError(f"no local header for {name}")
            found[name] = Member(values[2] + 30 + sum(struct.unpack_from("<26xHH", local)), values[1])
        at += 46 + n_name + n_extra + n_comment
    return found


class Writer:
    """Writes records one by one; the index is kept until the package is closed."""

    def __init__(self, f: BinaryIO):
        self._zip = zipfile.ZipFile(f, "w", zipfile.ZIP_STORED, allowZip64=True)
        self._member, self._at, self._index = self._zip.open(ARCHIVE, "w", force_zip64=True), 0, []

    def add(self, headers: dict[str, str], payload: bytes) -> None:
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(payload)}", "", ""]
        packed = gzip.compress("\r\n".join(lines).encode() + payload + b"\r\n\r\n", 1, mtime=0)
        self._member.write(packed)
        self._index.append(json.dumps({"id": headers["WARC-Record-ID"], "offset": self._at, "length": len(packed)}))
        self._at += len(packed)

    def close(self) -> None:
        self._member.close()
        self._zip.writestr(INDEX, "\n".join(self._index))
        self._zip.close()


def record_places(f: BinaryIO) -> list[tuple[int, int]]:
    """Start and length, in the package, of each record that its index lists."""
    found = members(f)
    lines = _at(f, *found[INDEX]).decode().splitlines()
    return [(found[ARCHIVE].start + entry["offset"], entry["length"]) for entry in map(json.loads, lines)]


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def read_records(f: BinaryIO, places: list[tuple[int, int]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records fetched one by one from their ranges."""
    for start, length in places:
        yield parse_record(_at(f, start, length))
