"""A quick validity check of image files, without decoding their pixels."""

from __future__ import annotations

import struct
import zlib

_PNG = b"\x89PNG\r\n\x1a\n"
#: Samples per pixel of each PNG colour type.
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: Start, size and step of the seven passes of an interlaced PNG.
_PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _png_error(data: bytes) -> str | None:
    at, header, expected, got = len(_PNG), None, 0, 0
    inflate = zlib.decompressobj()
    while at + 12 <= len(data):
        size, kind = struct.unpack(">I4s", data[at : at + 8])
        body = data[at + 8 : at + 8 + size]
        if data[at + 8 + size : at + 12 + size] != struct.pack(">I", zlib.crc32(kind + body)):
            return "damaged or cut off"
        at += 12 + size
        if header is None:
            if kind != b"IHDR" or size != 13:
                return "no header"
            header = width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", body)
            if not width or not height or colour not in _SAMPLES or depth not in (1, 2, 4, 8, 16):
                return "bad header"
            bits = depth * _SAMPLES[colour]
            for x, y, dx, dy in _PASSES if interlaced else ((0, 0, 1, 1),):
                w, h = (width - x + dx - 1) // dx, (height - y + dy - 1) // dy
                expected += h * (1 + (w * bits + 7) // 8) if w > 0 and h > 0 else 0
        elif kind == b"IDAT":
            while body and got <= expected:
                got += len(inflate.decompress(body, 1 << 20))
                body = inflate.unconsumed_tail
        elif kind == b"IEND":
            return None if got == expected else "wrong number of pixels"
    return "cut off"


def _jpeg_error(data: bytes) -> str | None:
    at, frame = 2, False
    while at + 4 <= len(data) and data[at] == 0xFF:
        kind, size = data[at + 1], struct.unpack(">H", data[at + 2 : at + 4])[0]
        if kind == 0xFF:  # padding
            at += 1
            continue
        frame |= 0xC0 <= kind <= 0xCF and kind not in (0xC4, 0xC8, 0xCC)
        if kind == 0xDA:
            return None if frame and data.rfind(b"\xff\xd9") > at else "cut off"
        at += 2 + size
    return "damaged or cut off"


def image_error(data: bytes | None) -> str | None:
    """Null if the bytes are an image, else why not.

    PNG files are checked in full but for pixel values, JPEG files by their
    markers from start to end, GIF, BMP, TIFF and WebP files by their start.
    """
    data = bytes(data or b"")
    try:
        if data.startswith(_PNG):
            return _png_error(data)
        if data.startswith(b"\xff\xd8"):
            return _jpeg_error(data)
    except (struct.error, zlib.error, ValueError) as error:
        return f"damaged: {error}"
    known = data.startswith((b"GIF87a", b"GIF89a", b"BM", b"II*\0", b"MM\0*")) or (data[:4] == b"RIFF" and data[8:12] == b"WEBP")
    return None if known and len(data) > 26 else "not an image" if data else "empty file"
