"""Generate small baseline JPEG files from DCT coefficients so that their exact pixel values are known."""

import struct

import numpy as np

_QUANTIZATION_STEP = 8
# (vertical, horizontal) frequencies of a block's first DCT coefficients, in zigzag order.
_FREQUENCIES = ((0, 0), (0, 1), (1, 0), (2, 0), (1, 1), (0, 2))
# YCbCr to BGR conversion matrix, with every channel level-shifted by -128.
_TO_BGR = np.array([[1, 1.772, 0], [1, -0.344136, -0.714136], [1, 0, 1.402]])


def _segment(marker, payload):
    return bytes([0xFF, marker]) + struct.pack(">H", len(payload) + 2) + bytes(payload)


def _huffman_encode(value):
    """Encode a coefficient as a bit string. Both Huffman tables use 4-bit size codes; size 0 also marks end of block."""
    size = abs(value).bit_length()
    return f"{size:04b}" + (
        f"{(value - (value < 0)) % 2**size:0{size}b}" if size else ""
    )


def _encode_jpeg(height, width, blocks):
    """Encode DCT coefficients, indexed by block and channel, as a JPEG. All AC coefficients must be nonzero."""
    blocks, component_ids = blocks.copy(), range(1, blocks.shape[1] + 1)
    blocks[:, :, 0] = np.diff(blocks[:, :, 0], axis=0, prepend=0)
    bits = "".join(
        _huffman_encode(value)
        for block in blocks.tolist()
        for channel in block
        for value in (*channel, 0)
    )
    bits += "1" * (-len(bits) % 8)
    return b"".join(
        [
            b"\xff\xd8",
            _segment(0xDB, [0] + [_QUANTIZATION_STEP] * 64),
            _segment(
                0xC0,
                [
                    8,
                    0,
                    height,
                    0,
                    width,
                    len(component_ids),
                    *(x for n in component_ids for x in (n, 0x11, 0)),
                ],
            ),
            *(
                _segment(0xC4, [table, 0, 0, 0, 9, *[0] * 12, *range(9)])
                for table in (0x00, 0x10)
            ),
            _segment(
                0xDA,
                [
                    len(component_ids),
                    *(x for n in component_ids for x in (n, 0)),
                    0,
                    63,
                    0,
                ],
            ),
            int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def solid_colour_jpeg(height, width, *channel_values):
    """Return a solid-colour JPEG of at most 8 x 8 pixels. The colour is given as Y or as Y, Cb and Cr."""
    return _encode_jpeg(height, width, np.reshape(channel_values, (1, -1, 1)) - 128)


def make_jpeg_with_expected_pixels(seed, height, width, channels):
    """Return a JPEG with random DCT coefficients and its expected BGR pixels, computed with an exact inverse DCT."""
    rng = np.random.default_rng(seed)
    shape = (-(-height // 8), -(-width // 8), channels, len(_FREQUENCIES))
    blocks = rng.integers(1, 8, shape) * rng.choice([-1, 1], shape)
    blocks[..., 0] = rng.integers(-45, 45, shape[:-1])
    basis_1d = [
        np.cos((2 * np.arange(8) + 1) * freq * np.pi / 16) / (2 if freq else 8**0.5)
        for freq in range(3)
    ]
    basis_2d = np.array(
        [
            np.outer(basis_1d[freq_y], basis_1d[freq_x])
            for freq_y, freq_x in _FREQUENCIES
        ]
    )
    planes = np.einsum(
        "rcnf,fyx->rycxn", _QUANTIZATION_STEP * blocks, basis_2d
    ).reshape(8 * shape[0], 8 * shape[1], channels)
    pixels = np.rint(planes[:height, :width]) @ _TO_BGR[:, :channels].T + 128
    return _encode_jpeg(height, width, blocks.reshape(-1, *shape[2:])), np.rint(
        pixels
    ).clip(0, 255)
