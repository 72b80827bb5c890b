"""Read and write token id files in the Zstandard seekable format.

    frame per document | directory (skippable frame) | seek table (skippable frame)

Each frame is compressed independently. The seek table lists each frame's compressed size, uncompressed size and
checksum (the low 32 bits of its XXH64). The directory stores the bytes per token id, the document ids, and a checksum
covering both of these and the documents' seek table entries. A standard ``zstd -d`` skips the last two frames and
outputs all token ids in order. Integers are little-endian.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from flatlake.llm.arrays import sizes_to_offsets
from flatlake.llm.tokens import ID_TYPE

# Magic numbers and flag defined by the seekable format, plus an unused magic number for the directory.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
DIRECTORY_MAGIC = 0x184D2A50

SKIPPABLE_HEADER_FORMAT = "<II"
DIRECTORY_HEADER_FORMAT = "<IB"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class FrameWriter:
    """Writes documents to a stream incrementally, buffering 20 bytes of metadata per document until ``finish``."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._doc_ids = bytearray()

    def add(self, doc_id: int, ids: bytes) -> None:
        """Append a document as one frame."""
        uncompressed = (
            np.frombuffer(ids, ID_TYPE).astype(f"<u{self._id_bytes}").tobytes()
        )
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._doc_ids += struct.pack("<q", doc_id)

    def finish(self) -> None:
        """Append the directory and the seek table."""
        checksum = _checksum(bytes([self._id_bytes]) + self._doc_ids + self._entries)
        header = struct.pack(DIRECTORY_HEADER_FORMAT, checksum, self._id_bytes)
        self._write_frame(
            _build_skippable_frame(DIRECTORY_MAGIC, header + self._doc_ids), b""
        )
        footer = struct.pack(
            FOOTER_FORMAT,
            len(self._entries) // struct.calcsize(ENTRY_FORMAT),
            CHECKSUM_FLAG,
            SEEKABLE_MAGIC,
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY_FORMAT, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Provides random access to documents. Opening a file reads only its trailing metadata.

    ``doc_ids`` holds each frame's document id, and ``starts`` holds its token offset within the file.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - struct.calcsize(FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._read(table_end, file.size())
        )
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC) or not n_frames:
            raise CorruptFileError("The file does not end with a seek table.")
        entries = np.frombuffer(
            self._read(table_end - n_frames * struct.calcsize(ENTRY_FORMAT), table_end),
            "<u4",
        )
        self._offsets = sizes_to_offsets(entries[0::3])
        self._checksums = entries[2::3]

        directory = self._read(*self._offsets[-2:])[
            struct.calcsize(SKIPPABLE_HEADER_FORMAT) :
        ]
        checksum, self._id_bytes = struct.unpack_from(
            DIRECTORY_HEADER_FORMAT, directory
        )
        doc_ids = directory[struct.calcsize(DIRECTORY_HEADER_FORMAT) :]
        if checksum != _checksum(
            bytes([self._id_bytes]) + doc_ids + entries[:-3].tobytes()
        ):
            raise CorruptFileError(
                "The directory or the seek table does not match its checksum."
            )
        self.doc_ids = np.frombuffer(doc_ids, "<i8")
        self.starts = sizes_to_offsets(entries[1::3])[:-1] // self._id_bytes

    def ids(self, frame_index: int) -> bytes:
        """Read and decompress one frame, verify its checksum, and return its token ids."""
        try:
            uncompressed = zstandard.decompress(
                self._read(*self._offsets[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Document {self.doc_ids[frame_index]} cannot be decompressed."
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"Document {self.doc_ids[frame_index]} does not match its checksum."
            )
        return (
            np.frombuffer(uncompressed, f"<u{self._id_bytes}").astype(ID_TYPE).tobytes()
        )

    def _read(self, start: int, end: int) -> bytes:
        if start < 0 or end > self._file.size():
            raise CorruptFileError("The file is shorter than its seek table says.")
        return self._file.read_at(int(end - start), int(start))
