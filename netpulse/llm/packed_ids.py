"""Token ids as patched frame-of-reference blocks.

A block holds up to ``BLOCK`` ids. Its smallest id is subtracted, the rest is packed with as many
bits as most ids of the block need, and the few larger ones are stored apart with their places.
The start of every block is indexed, so a reader can unpack any range of ids alone.

Layout of a file, all numbers little-endian: ``PFOR`` and version, then the lengths of the sections
below as 64-bit numbers, then the sections: document ids (an Arrow stream), ids per document
(int64), block minima (uint32), block widths (uint8), exceptions per block (uint16), packed bits,
exception places (uint16), exception values (uint32).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MAGIC = b"PFOR\x01\x00\x00\x00"
BLOCK = 256
PACKED_SHARE = 0.94  # of a block's ids that the packed width must hold
_KINDS = (None, np.int64, np.uint32, np.uint8, np.uint16, None, np.uint16, np.uint32)


def _bit_length(x: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(x.astype(np.float64) + 1)).astype(np.uint8)


def pack_ids(ids: np.ndarray) -> list[np.ndarray]:
    """Minima, widths, exception counts, packed bits, exception places and exception values."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    padded = padded.reshape(blocks, BLOCK)
    least = padded.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = padded - least[:, None]
    middle = int(PACKED_SHARE * (BLOCK - 1))
    widths = _bit_length(np.partition(above, middle, axis=1)[:, middle]) if blocks else np.zeros(0, np.uint8)
    over = above >> widths[:, None] > 0
    places = np.nonzero(over)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        for own in np.array_split(same, len(same) // 500 + 1):
            bits = np.empty((len(own), BLOCK, int(width)), np.uint8)
            for i in range(int(width)):
                bits[:, :, i] = (above[own] >> np.uint32(i)) & np.uint32(1)
            packed[starts[own][:, None] + np.arange(int(width) * (BLOCK // 8))] = np.packbits(
                bits.reshape(len(own), -1), axis=1, bitorder="little")
    return [least, widths, over.sum(axis=1).astype(np.uint16), packed, places[1].astype(np.uint16), above[over]]


def unpack_ids(sections: list[np.ndarray], count: int, first: int = 0) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of packed sections; only their blocks are unpacked."""
    least, widths, exceptions, packed, places, values = sections
    one, last = first // BLOCK, -(-(first + count) // BLOCK)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = (np.cumsum(sizes) - sizes)[one:last]
    upto = np.concatenate([[0], np.cumsum(exceptions.astype(np.int64))])
    widths = widths[one:last]
    out = np.zeros((last - one, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        raw = packed[starts[own][:, None] + np.arange(int(width) * (BLOCK // 8))]
        bits = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(own), BLOCK, int(width))
        total = np.zeros((len(own), BLOCK), np.uint32)
        for i in range(int(width)):
            total |= bits[:, :, i].astype(np.uint32) << np.uint32(i)
        out[own] = total
    span = slice(int(upto[one]), int(upto[last]))
    out[np.repeat(np.arange(last - one), exceptions[one:last]), places[span]] = values[span]
    return (out + least[one:last][:, None]).reshape(-1)[first - one * BLOCK:][:count]


def to_bytes(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: the documents' ids, their lengths in token ids and all token ids in order."""
    stream = pa.BufferOutputStream()
    batch = pa.record_batch([doc_ids], ["doc_id"])
    with pa.ipc.new_stream(stream, batch.schema) as writer:
        writer.write_batch(batch)
    parts = [stream.getvalue().to_pybytes(), lengths.astype(np.int64).tobytes(), *[x.tobytes() for x in pack_ids(ids)]]
    return MAGIC + np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(parts)


def from_bytes(data: bytes) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Document ids, lengths in token ids and packed sections of a file."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a file of packed token ids")
    sizes = np.frombuffer(data, np.int64, len(_KINDS), len(MAGIC))
    ends = np.cumsum(sizes) + len(MAGIC) + 8 * len(_KINDS)
    parts = [data[end - size: end] for size, end in zip(sizes.tolist(), ends.tolist())]
    doc_ids = pa.ipc.open_stream(parts[0]).read_all().column(0).combine_chunks()
    arrays = [np.frombuffer(p, kind or np.uint8) for p, kind in zip(parts, _KINDS)]
    return doc_ids, arrays[1], arrays[2:]
