"""Read multi-member gzip files, with support for resuming after a corrupt member."""

import io
import zlib
from typing import BinaryIO

MEMBER_HEADER = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 64 * 1024


class GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members, beginning at byte offset ``start``.

    Corrupt or truncated input raises ``zlib.error`` or ``EOFError``.

    Attributes:
        member_start: file offset of the current member.
        verified: number of decompressed bytes from members that passed checksum validation.
    """

    def __init__(self, file: BinaryIO, start: int) -> None:
        file.seek(start)
        self.member_start, self.verified = start, 0
        self._file = file
        self._input = b""
        self._inflater = None
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and (self._inflater or self._begin_member()):
            compressed = self._input or self._file.read(_CHUNK_BYTES)
            content = self._inflater.decompress(compressed, len(buffer))
            self._input = self._inflater.unconsumed_tail
            self._position += len(content)
            if self._inflater.eof:
                self._input, self._inflater = self._inflater.unused_data, None
                self.verified = self._position
            elif not compressed and not content:
                raise EOFError("The file ends within a gzip member")
        buffer[: len(content)] = content
        return len(content)

    def _begin_member(self) -> bool:
        """Skip zero padding and start the next member. Return False at end of file."""
        while not (remaining := self._input.lstrip(b"\0")):
            self._input = self._file.read(_CHUNK_BYTES)
            if not self._input:
                return False
        self.member_start = self._file.tell() - len(remaining)
        self._input, self._inflater = remaining, zlib.decompressobj(_GZIP_WBITS)
        return True


def find_member(file: BinaryIO, start: int) -> int | None:
    """Return the offset of the first candidate gzip header at or after ``start``, or None."""
    file.seek(start)
    window = b""
    while chunk := file.read(_CHUNK_BYTES):
        window = window[1 - len(MEMBER_HEADER) :] + chunk
        if (offset := window.find(MEMBER_HEADER)) >= 0:
            return file.tell() - len(window) + offset
    return None
