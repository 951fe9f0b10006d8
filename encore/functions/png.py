"""A small, strict PNG decoder used inside Arrow-batched pandas UDFs.

It turns the bytes of one file into an 8-bit RGB raster (rows top to bottom,
pixels left to right, R, G, B), or says why it cannot: ``empty`` for a file of
zero bytes, ``undecodable`` for anything that is not a complete, valid PNG
(bad signature, damaged or missing chunks, bad checksums, a truncated or
short image stream).  Grey is copied to all three channels and alpha dropped.

Only per-image work lives here; distributing files over tasks, joining them
to catalog rows and aggregating is left to Spark.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS_BY_COLOR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class PngError(ValueError):
    """Raised with ``reason`` 'empty' or 'undecodable'."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
        self.detail = detail


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    end = len(data)
    while True:
        if pos + 8 > end:
            raise PngError("undecodable", "truncated before IEND")
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        if pos + 12 + length > end:
            raise PngError("undecodable", "truncated chunk")
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : pos + 12 + length])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError("undecodable", "chunk checksum mismatch")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind = int(rows[y, 0])
        line = rows[y, 1:]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            cur = line.reshape(-1, bpp) if stride % bpp == 0 else None
            if cur is not None:
                cur = np.cumsum(cur, axis=0, dtype=np.uint8).reshape(-1)
            else:
                cur = _sub_loop(line, bpp)
        elif kind == 2:
            cur = line + prev
        elif kind == 3:
            cur = _average_loop(line, prev, bpp)
        elif kind == 4:
            cur = _paeth_loop(line, prev, bpp)
        else:
            raise PngError("undecodable", f"bad filter type {kind}")
        out[y] = cur
        prev = cur
    return out


def _sub_loop(line: np.ndarray, bpp: int) -> np.ndarray:
    cur = bytearray(line.tobytes())
    for x in range(bpp, len(cur)):
        cur[x] = (cur[x] + cur[x - bpp]) & 0xFF
    return np.frombuffer(bytes(cur), dtype=np.uint8)


def _average_loop(line: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    cur = bytearray(line.tobytes())
    up = prev.tobytes()
    for x in range(len(cur)):
        left = cur[x - bpp] if x >= bpp else 0
        cur[x] = (cur[x] + ((left + up[x]) >> 1)) & 0xFF
    return np.frombuffer(bytes(cur), dtype=np.uint8)


def _paeth_loop(line: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    cur = bytearray(line.tobytes())
    up = prev.tobytes()
    for x in range(len(cur)):
        a = cur[x - bpp] if x >= bpp else 0
        b = up[x]
        c = up[x - bpp] if x >= bpp else 0
        p = a + b - c
        pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
        if pa <= pb and pa <= pc:
            pred = a
        elif pb <= pc:
            pred = b
        else:
            pred = c
        cur[x] = (cur[x] + pred) & 0xFF
    return np.frombuffer(bytes(cur), dtype=np.uint8)


def _parse(data: bytes | None):
    if data is None or len(data) == 0:
        raise PngError("empty", "no bytes")
    if not data.startswith(SIGNATURE):
        raise PngError("undecodable", "not a PNG signature")
    header = None
    palette = None
    idat = []
    seen_end = False
    for kind, body in _chunks(data):
        if header is None and kind != b"IHDR":
            raise PngError("undecodable", "first chunk is not IHDR")
        if kind == b"IHDR":
            if len(body) != 13:
                raise PngError("undecodable", "bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            if len(body) % 3:
                raise PngError("undecodable", "bad PLTE")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            seen_end = True
    if not seen_end or header is None:
        raise PngError("undecodable", "missing IEND")
    width, height, depth, color, compression, filtering, interlace = header
    if width == 0 or height == 0 or compression != 0 or filtering != 0:
        raise PngError("undecodable", "bad header fields")
    if color not in CHANNELS_BY_COLOR_TYPE:
        raise PngError("undecodable", f"bad colour type {color}")
    if interlace != 0:
        raise PngError("undecodable", "interlaced images are not supported")
    if depth not in (1, 2, 4, 8, 16) or (depth < 8 and color not in (0, 3)) or (depth == 16 and color == 3):
        raise PngError("undecodable", f"bad bit depth {depth}")
    if color == 3 and palette is None:
        raise PngError("undecodable", "palette image without PLTE")
    return width, height, depth, color, palette, b"".join(idat)


def inspect_png(data: bytes | None) -> tuple[str, int | None, int | None, int | None]:
    """(status, height, width, source_channels) without building the raster.

    status is 'ok', 'empty' or 'undecodable'.  The image stream is still fully
    decompressed, since a file is only valid when the stream is complete.
    """
    try:
        width, height, depth, color, _, stream = _parse(data)
        _decompress(stream, height, width, depth, color)
        if color == 3:
            decode_png(data)  # only the raster shows an index outside the palette
    except PngError as err:
        return err.reason, None, None, None
    return "ok", height, width, _source_channels(color)


def is_whole_png(data: bytes) -> bool:
    """Whether all chunks of a PNG are there and undamaged, whatever its image data holds."""
    try:
        return data.startswith(SIGNATURE) and [kind for kind, _ in _chunks(data)][-1:] == [b"IEND"]
    except PngError:
        return False


def _source_channels(color: int) -> int:
    return {0: 1, 2: 3, 3: 3, 4: 1, 6: 4}[color]


def _decompress(stream: bytes, height: int, width: int, depth: int, color: int):
    samples = CHANNELS_BY_COLOR_TYPE[color]
    stride = (width * samples * depth + 7) // 8
    expected = height * (stride + 1)
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(stream, expected + 1)
    except zlib.error as err:
        raise PngError("undecodable", f"bad image stream: {err}") from None
    if not inflater.eof or len(raw) != expected:
        raise PngError("undecodable", "image stream is truncated or the wrong size")
    if max(raw[:: stride + 1]) > 4:
        raise PngError("undecodable", "bad filter type")
    return raw, stride, samples


def decode_png(data: bytes | None) -> tuple[int, int, int, bytes]:
    """(height, width, source_channels, rgb bytes); raises :class:`PngError`."""
    width, height, depth, color, palette, stream = _parse(data)
    raw, stride, samples = _decompress(stream, height, width, depth, color)
    bpp = max(1, (samples * depth) // 8)
    pixels = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, stride, bpp)
    if depth == 16:
        values = pixels.reshape(height, width, samples, 2)[..., 0]
    elif depth == 8:
        values = pixels.reshape(height, width, samples)
    else:
        bits = np.unpackbits(pixels, axis=1)[:, : width * depth].reshape(height, width, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
        levels = (bits * weights).sum(axis=2).astype(np.uint16)
        if color == 0:
            levels = levels * (255 // ((1 << depth) - 1))
        values = levels.astype(np.uint8).reshape(height, width, 1)
    if color == 3:
        index = values[..., 0]
        if int(index.max()) >= len(palette):
            raise PngError("undecodable", "palette index out of range")
        rgb = palette[index]
    elif color in (0, 4):
        rgb = np.repeat(values[..., :1], 3, axis=2)
    else:
        rgb = values[..., :3]
    return height, width, _source_channels(color), np.ascontiguousarray(rgb, dtype=np.uint8).tobytes()


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode an 8-bit (h, w), (h, w, 3) or (h, w, 4) array as a PNG (filter type 0)."""
    array = np.asarray(pixels, dtype=np.uint8)
    if array.ndim == 2:
        array = array[..., None]
    height, width, channels = array.shape
    color = {1: 0, 3: 2, 4: 6}[channels]
    raw = b"".join(b"\x00" + array[y].tobytes() for y in range(height))

    def chunk(kind: bytes, body: bytes) -> bytes:
        crc = zlib.crc32(kind + body) & 0xFFFFFFFF
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", crc)

    header = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
