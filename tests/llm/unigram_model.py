"""Builds small SentencePiece unigram models from a list of pieces, for tests."""

import struct


def field(number: int, data: bytes) -> bytes:
    return bytes([number << 3 | 2]) + varint(len(data)) + data


def varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def unigram_model(pieces: dict[str, float]) -> bytes:
    """A serialized model with byte fallback; spaces are kept as they are."""
    rows = [("<unk>", 0.0, 2), *[(f"<0x{i:02X}>", 0.0, 6) for i in range(256)], *[(p, s, 1) for p, s in pieces.items()]]
    body = b"".join(field(1, field(1, p.encode()) + b"\x15" + struct.pack("<f", s) + b"\x18" + varint(kind)) for p, s, kind in rows)
    trainer = b"\x18\x01" + varint(35 << 3) + b"\x01"
    normalizer = field(1, b"identity") + b"\x18\x01\x20\x00\x28\x01"
    return body + field(2, trainer) + field(3, normalizer)
