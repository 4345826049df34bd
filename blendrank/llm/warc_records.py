"""Serialize and parse a single WARC 1.1 record (ISO 28500), either uncompressed or as its own gzip member."""

import io
import re
import uuid
import zlib
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

# The standard profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS + 16
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: header fields keyed by lowercase name, content block and end offset in the file."""

    fields: dict[str, str]
    block: bytes
    end: int

    def payload_and_size(self) -> tuple[bytes | None, int | None]:
        """Return the block without HTTP headers, and its size. A revisit has only a size, from its HTTP headers."""
        headers, payload = b"", self.block
        if self.fields.get("content-type", "").startswith("application/http"):
            headers, _, payload = self.block.partition(_BLANK_LINE)
        if self.fields.get("warc-type") != "revisit":
            return payload, len(payload)
        length_match = re.search(rb"(?im)^content-length:\s*(\d{1,18})\s*$", headers)
        return None, length_match and int(length_match[1])

    def number(self, field: str) -> int | None:
        return (
            int(self.fields[field])
            if re.fullmatch(r"-?[0-9]+", self.fields.get(field, ""))
            else None
        )


def encode_page(page: dict, date: str, compress: bool) -> bytes:
    """Serialize a page as a response record, or as a revisit with only HTTP headers if ``refers_to`` is set."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}".encode()
    block += _BLANK_LINE + (page["payload"] or b"")
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], page["digest"], date),
            "Refers-To-Page-ID": page["refers_to"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    record = header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compress else record


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def read_record_at(
    file: BinaryIO, offset: int, file_size: int, is_gzipped: bool, with_block: bool
) -> Record | None:
    """Return the well-formed record at ``offset``, or None. It may still be embedded in another record's payload."""
    file.seek(offset)
    member = _GzipMember(file) if is_gzipped else None
    stream = io.BufferedReader(member) if member else file
    try:
        fields = _read_fields(stream)
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            return None
        size, block = int(fields["content-length"]), b""
        if member:
            block = _read_block(stream, size, with_block)
        elif file.tell() + size > file_size:
            return None
        elif with_block:
            block = file.read(size)
        else:
            file.seek(size, io.SEEK_CUR)
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or (member and stream.read(1)):
            return None
    except (zlib.error, EOFError):
        return None
    return Record(fields, block, file.tell() - (member.n_unused if member else 0))


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse the header fields after the version line. Return an empty dict if any line is malformed."""
    if stream.read(10) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return {}
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return {}
    return fields


def _read_block(stream: BinaryIO, size: int, keep_data: bool) -> bytes:
    """Read a block in chunks, so an incorrect size cannot allocate more memory than the stream's actual length."""
    chunks = []
    while size and (chunk := stream.read(min(size, 1 << 20))):
        size -= len(chunk)
        if keep_data:
            chunks.append(chunk)
    return b"".join(chunks)


class _GzipMember(io.RawIOBase):
    """A stream that decompresses the single gzip member at a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def n_unused(self) -> int:
        """The number of bytes read from the file past the end of the member."""
        return len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
