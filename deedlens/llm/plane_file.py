"""A random-access file format for token ids, compressed by byte plane or bit plane.

Ids are split into fixed-size blocks; only the last may be shorter. Each block is transposed into
planes holding the same byte (or bit) of every id, least significant first. Each plane is one
checksummed Zstandard frame, and a block's frames form its *chunk*. File layout (little-endian):

    chunks       the concatenated frames
    chunk index  uint64: the start offset of every frame, then the end offset of the last
    trailer      "IDPLANE1", uint64 ids, uint32 ids per block, uint8 planes, uint8 bits per plane
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<8sQIBB"


class PlaneWriter:
    """Appends ids of up to ``id_bits`` bits to a stream, buffering any incomplete block."""

    def __init__(
        self, stream: pa.NativeFile, id_bits: int, block_size: int, plane_bits: int
    ):
        self._stream = stream
        self._block_ids = block_size
        self._plane_bits = plane_bits
        self._planes = -(-id_bits // plane_bits)
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.zeros(0, np.uint32)
        self._offsets = [0]
        self.size = 0

    def append(self, ids: np.ndarray) -> None:
        self.size += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_ids:
            block, self._pending = np.split(self._pending, [self._block_ids])
            self._write_chunk(block)

    def finish(self) -> None:
        """Flush the last block, then write the chunk index and the trailer."""
        if len(self._pending):
            self._write_chunk(self._pending)
        layout = (self.size, self._block_ids, self._planes, self._plane_bits)
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(struct.pack(_TRAILER_FORMAT, _MAGIC, *layout))

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane_idx in range(self._planes):
            plane = (block >> plane_idx * self._plane_bits).astype(np.uint8)
            packed = np.packbits(plane & 1) if self._plane_bits == 1 else plane
            frame = self._compressor.compress(packed.tobytes())
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads any range of ids, decoding only the chunks it spans. Requires no Spark session."""

    def __init__(self, file: pa.NativeFile):
        trailer_bytes = struct.calcsize(_TRAILER_FORMAT)
        index_end = max(file.size() - trailer_bytes, 0)
        trailer = file.read_at(trailer_bytes, index_end)
        if len(trailer) < trailer_bytes or not trailer.startswith(_MAGIC):
            raise ValueError("not a complete file of token planes")
        layout = struct.unpack(_TRAILER_FORMAT, trailer)[1:]
        self.size, self._block_ids, self._planes, self._plane_bits = layout
        index_bytes = 8 * (-(-self.size // self._block_ids) * self._planes + 1)
        index = file.read_at(index_bytes, index_end - index_bytes)
        self._file = file
        self._offsets = np.frombuffer(index, "<u8").tolist()
        self._held_number, self._held = None, None

    def read(self, position: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at ``position``, as little-endian uint32."""
        if not 0 <= position <= position + count <= self.size:
            raise IndexError(f"ids {position} to {position + count} of {self.size}")
        parts = [np.zeros(0, "<u4")]
        while count:
            block_idx, offset = divmod(position, self._block_ids)
            parts.append(self._block(block_idx)[offset : offset + count])
            position = position + len(parts[-1])
            count = count - len(parts[-1])
        return np.concatenate(parts)

    def _block(self, block_idx: int) -> np.ndarray:
        if block_idx != self._held_number:
            block = np.zeros(
                min(self._block_ids, self.size - block_idx * self._block_ids), "<u4"
            )
            for plane_idx in range(self._planes):
                frame_idx = block_idx * self._planes + plane_idx
                start, end = self._offsets[frame_idx : frame_idx + 2]
                frame = self._file.read_at(end - start, start)
                packed = np.frombuffer(zstandard.decompress(frame), np.uint8)
                plane = (
                    np.unpackbits(packed, count=len(block))
                    if self._plane_bits == 1
                    else packed
                )
                block |= plane.astype("<u4") << plane_idx * self._plane_bits
            self._held_number, self._held = block_idx, block
        return self._held
