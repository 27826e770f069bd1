"""Validate checksums embedded in credential formats to distinguish real secrets from false positives."""

import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets in ascending digit order, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the Base62 CRC-32 of the payload between them and the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58_check(key: str) -> bool:
    """Check whether the last four decoded bytes match the first four of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = bytes(len(key) - len(key.lstrip("1"))) + number.to_bytes(
        (number.bit_length() + 7) // 8
    )
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Check whether the key has a valid Bech32 checksum over its prefix and data."""
    prefix, _, data = key.lower().rpartition("1")
    symbols = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for symbol in symbols:
        overflow, remainder = divmod(remainder << 5 | symbol, 1 << 30)
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1


def passes_luhn(number: str) -> bool:
    """Check whether the number has a valid Luhn (mod 10) checksum, ignoring non-digit characters."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
