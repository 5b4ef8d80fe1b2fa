"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table stores frame sizes to allow random access.
"""

import struct
from itertools import accumulate
from os import SEEK_END
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"  # magic number, payload size
_ENTRY = "<II"  # compressed size, decompressed size
_FOOTER = "<IBI"  # frame count, flags, magic number


class SeekableWriter:
    """Writer for seekable Zstandard streams, with a checksum in each frame."""

    def __init__(self, output: BinaryIO, level: int):
        self._output = output
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Compress and write `content` as an independent frame, and return the frame index."""
        frame = self._compressor.compress(content)
        self._output.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        self.size += len(frame)
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._output.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Random-access reader that locates frames using the file's seek table."""

    def __init__(self, source: BinaryIO):
        footer_size = struct.calcsize(_FOOTER)
        source.seek(-footer_size, SEEK_END)
        self.frames, flags, magic = struct.unpack(_FOOTER, source.read(footer_size))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(
                "The file does not end in a plain seek table; it may be cut off"
            )
        table_size = self.frames * struct.calcsize(_ENTRY)
        source.seek(-footer_size - table_size, SEEK_END)
        frame_sizes = (
            compressed_size
            for compressed_size, _ in struct.iter_unpack(
                _ENTRY, source.read(table_size)
            )
        )
        self._source = source
        self._starts = list(accumulate(frame_sizes, initial=0))
        self._decompressor = zstandard.ZstdDecompressor()

    def read_frame(self, index: int) -> bytes:
        """Read and decompress the frame at `index`, raising an error on a checksum mismatch."""
        self._source.seek(self._starts[index])
        return self._decompressor.decompress(
            self._source.read(self._starts[index + 1] - self._starts[index])
        )
