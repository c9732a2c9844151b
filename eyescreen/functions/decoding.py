"""Decode image bytes into ``height x width x 3`` uint8 arrays in BGR order.

Spark only decodes images when reading a directory, so photos stored in a table are decoded here. PNG only requires
zlib; other formats fall back to Pillow if it is installed on the executors.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections import defaultdict
from functools import cache

import numpy as np

try:
    from PIL import Image
except ImportError:
    Image = None

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grayscale, RGB, palette, grayscale with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOUR_TYPE = 3
# PNG scanline filter types; 3 is Average.
_NO_FILTER, _SUB, _UP, _PAETH = 0, 1, 2, 4
# Upper bound on the DEFLATE compression ratio, used to reject headers that declare an impossible size.
_MAX_COMPRESSION_RATIO = 1032


class _UnsupportedFormatError(Exception):
    """Raised when the content is not an 8-bit, non-interlaced PNG, though it may still be a valid image."""


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return PNG chunk data concatenated by type. Raise if any chunk through IEND is truncated or fails its CRC."""
    chunks = defaultdict(list)
    offset = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks[chunk_type].append(content[offset + 8 : end])
        offset = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


@cache
def _filter_prediction_table() -> np.ndarray:
    """Build a (filter, left, up) predictor lookup table for Sub through Paeth, all relative to the upper-left pixel."""
    left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
    nearest = np.abs([up, left, left + up]).argmin(axis=0)
    return np.array(
        [left, up, (left + up) >> 1, nearest.choose([left, up, 0])], np.int16
    )


def _unfilter_rows(residuals: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters one anti-diagonal at a time, as pixels depend on their left and upper neighbours."""
    if filters[0] <= _UP and (filters == filters[0]).all():
        return (
            residuals
            if filters[0] == _NO_FILTER
            else residuals.cumsum(int(filters[0] == _SUB), dtype=np.uint8)
        )
    height, width, channels = residuals.shape
    padded = np.zeros((height + 1, width + 1, channels), np.int32)
    padded[1:, 1:] = residuals
    # Delta-encode unfiltered rows so they can be treated as Sub-filtered.
    unfiltered_rows = 1 + np.flatnonzero(filters == _NO_FILTER)
    padded[unfiltered_rows, 1:] = np.diff(padded[unfiltered_rows], axis=1)
    table = _filter_prediction_table()
    flat = padded.reshape(-1, channels)
    table_offsets = np.ravel_multi_index(
        (np.maximum(filters, _SUB) - _SUB, 255, 255), table.shape
    )[:, None]
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = top * width + diagonal, (bottom - 1) * width + diagonal + 1
        corner, up, left, curr = [
            flat[start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        ]
        curr += corner + table.take(
            (left - corner) * table.shape[2] + (up - corner) + table_offsets[top:bottom]
        )
        curr &= 0xFF
    return padded[1:, 1:].astype(np.uint8)


def _read_png(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Parse a complete PNG into its filtered samples, per-row filter types and optional palette."""
    if not content.startswith(PNG_SIGNATURE):
        raise _UnsupportedFormatError
    chunks = _read_chunks(content)
    width, height, bit_depth, colour_type, _, _, is_interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or is_interlaced:
        raise _UnsupportedFormatError
    stride = 1 + width * _CHANNELS[colour_type]
    if not (width and height) or height * stride > _MAX_COMPRESSION_RATIO * len(
        chunks[b"IDAT"]
    ):
        raise ValueError("impossible size")
    inflater = zlib.decompressobj()
    rows = np.frombuffer(
        inflater.decompress(chunks[b"IDAT"], height * stride + 1), np.uint8
    ).reshape(height, stride)
    if not inflater.eof or rows[:, 0].max() > _PAETH:
        raise ValueError("damaged pixel data")
    palette = None
    if colour_type == _PALETTE_COLOUR_TYPE:
        palette = np.frombuffer(
            chunks[b"PLTE"].ljust(256 * 3, b"\0"), np.uint8
        ).reshape(256, 3)
    return rows[:, 1:].reshape(height, width, -1), rows[:, 0], palette


def _read_with_pillow(content: bytes) -> np.ndarray | None:
    if Image is None:
        return None
    try:
        with Image.open(io.BytesIO(content)) as image:
            return np.asarray(image.convert("RGB"))[..., ::-1]
    except (OSError, SyntaxError, ValueError, Image.DecompressionBombError):
        return None


def decode(content: bytes | None, *, check_only: bool = False) -> np.ndarray | None:
    """Decode an image to BGR, expanding grayscale and dropping alpha. Return None if missing, truncated or invalid.

    ``check_only`` skips the last and most expensive step, which cannot fail. Use that result only for a None check.
    """
    try:
        residuals, filters, palette = _read_png(content or b"")
    except _UnsupportedFormatError:
        return _read_with_pillow(content or b"")
    except (KeyError, ValueError, struct.error, zlib.error):
        return None
    if check_only:
        return residuals
    samples = _unfilter_rows(residuals, filters)
    if palette is not None:
        samples = palette[samples[..., 0]]
    return (
        samples[..., 2::-1]
        if samples.shape[2] >= 3
        else samples[..., :1].repeat(3, axis=2)
    )


def from_raster(
    height: int | None, width: int | None, raster: bytes | None
) -> np.ndarray | None:
    """Convert an already decoded grayscale, BGR or BGRA raster to a BGR array."""
    if raster is None:
        return None
    samples = np.frombuffer(raster, np.uint8).reshape(height, width, -1)
    return samples[..., :3] if samples.shape[2] >= 3 else samples.repeat(3, axis=2)
