"""The PNG decoder against images encoded here, with every scanline filter."""

import struct
import zlib

import numpy as np
import pytest

from encore.functions.png import PngError, decode_png, encode_png, inspect_png


def pattern(image_id, height=8, width=6, channels=3):
    y, x, c = np.meshgrid(np.arange(height), np.arange(width), np.arange(channels), indexing="ij")
    return ((7 * image_id + 13 * y + 29 * x + 53 * c) % 256).astype(np.uint8)


def paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def encode_filtered(pixels, filter_for_row):
    """PNG encoder that filters each row with the given filter type (0 to 4)."""
    height, width, channels = pixels.shape
    color = {1: 0, 3: 2, 4: 6}[channels]
    raw = bytearray()
    prev = [0] * (width * channels)
    for y in range(height):
        row = [int(v) for v in pixels[y].reshape(-1)]
        kind = filter_for_row(y)
        out = []
        for x, v in enumerate(row):
            a = row[x - channels] if x >= channels else 0
            b = prev[x]
            c = prev[x - channels] if x >= channels else 0
            pred = [0, a, b, (a + b) // 2, paeth(a, b, c)][kind]
            out.append((v - pred) % 256)
        raw += bytes([kind] + out)
        prev = row

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_round_trip_with_all_filters(channels):
    pixels = pattern(11, 9, 7, channels)
    data = encode_filtered(pixels, lambda y: y % 5)
    height, width, source_channels, rgb = decode_png(data)
    assert (height, width, source_channels) == (9, 7, channels)
    got = np.frombuffer(rgb, dtype=np.uint8).reshape(9, 7, 3)
    expected = np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[..., :3]
    assert np.array_equal(got, expected)


def test_plain_encoder_round_trip():
    pixels = pattern(3)
    assert decode_png(encode_png(pixels))[3] == pixels.tobytes()


def test_broken_files_are_classified():
    good = encode_png(pattern(5))
    assert inspect_png(good)[0] == "ok"
    assert inspect_png(b"")[0] == "empty"
    # Made-up junk bytes and a file cut short, as damaged uploads look.
    assert inspect_png(b"not an image at all")[0] == "undecodable"
    assert inspect_png(good[: len(good) // 2])[0] == "undecodable"
    assert inspect_png(good[:-4])[0] == "undecodable"
    flipped = bytearray(good)
    flipped[40] ^= 0xFF
    assert inspect_png(bytes(flipped))[0] == "undecodable"
    with pytest.raises(PngError):
        decode_png(good[:30])
