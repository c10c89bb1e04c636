"""Read and write WARC 1.1 records and archives, following the "Zstandard Compression for WARC Files" spec.

An archive starts with a skippable frame containing the dictionary. Each record is then stored in its own
frame, with a size and checksum, which allows random access by offset.
"""

import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

from gustline.errors import DataError

_VERSION_LINE = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"

_SKIPPABLE_HEADER_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D

_READ_BYTES = 1 << 14


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting headers whose value is None."""
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    )
    return b"".join(
        ["\r\n".join([_VERSION_LINE, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    headers = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in headers}, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    headers, body = parse_message(record)
    length = headers.get("content-length", "")
    if not (
        record.startswith(b"WARC/")
        and length.isdecimal()
        and body[int(length) :] == _BLANK_LINE
    ):
        raise DataError("a frame doesn't hold exactly one WARC record")
    return headers, body[: int(length)]


class ArchiveWriter:
    """Writes the dictionary frame on construction, followed by one frame per record."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, level: int) -> None:
        self._stream = stream
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary
        )
        stream.write(
            struct.pack(
                _SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict)
            )
            + compressed_dict
        )

    def write(self, record: bytes) -> None:
        """Append a record."""
        self._stream.write(self._compressor.compress(record))


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each record frame. Raise DataError on a corrupt archive."""
    try:
        buffer, position, dictionary = (
            stream.read(struct.calcsize(_SKIPPABLE_HEADER_FORMAT)),
            0,
            None,
        )
        if buffer[:4] == _DICTIONARY_MAGIC.to_bytes(4, "little"):
            frame_data = stream.read(struct.unpack(_SKIPPABLE_HEADER_FORMAT, buffer)[1])
            dict_bytes = (
                zstandard.decompress(frame_data)
                if frame_data.startswith(zstandard.FRAME_HEADER)
                else frame_data
            )
            buffer, position, dictionary = (
                b"",
                len(buffer) + len(frame_data),
                zstandard.ZstdCompressionDict(dict_bytes),
            )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        while buffer := buffer or stream.read(_READ_BYTES):
            frame_decoder, parts, start = decompressor.decompressobj(), [], position
            while not frame_decoder.eof:
                if not (chunk := buffer or stream.read(_READ_BYTES)):
                    raise DataError("the archive ends inside a record")
                parts.append(frame_decoder.decompress(chunk))
                buffer = frame_decoder.unused_data
                position += len(chunk) - len(buffer)
            if record := b"".join(parts):
                yield start, position - start, record
    except (zstandard.ZstdError, struct.error) as error:
        raise DataError(f"the archive is damaged: {error}") from error
