"""Validators for the checksums embedded in credentials and account numbers."""

import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets, ordered by digit value.
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients of the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_digits(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32(token: str) -> bool:
    """Check that the last six characters of a ``prefix_body`` token are the Base62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_digits(body[-6:], BASE62)


def has_base58_check(key: str) -> bool:
    """Validate the four-byte double SHA-256 checksum of a Base58Check key. Leading zero bytes are not supported."""
    value = _decode_digits(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(key: str) -> bool:
    hrp, _, data = key.lower().rpartition("1")
    expanded_hrp = [
        *(byte >> 5 for byte in hrp.encode()),
        0,
        *(byte & 31 for byte in hrp.encode()),
    ]
    remainder = 1
    for symbol in (*expanded_hrp, *map(BECH32.index, data)):
        carry, remainder = divmod(remainder << 5 | symbol, 1 << 30)
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            remainder ^= coefficient * (carry >> bit & 1)
    return remainder == 1


def has_luhn_digit(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_iban_digits(account: str) -> bool:
    """Validate an IBAN with the ISO 13616 mod-97 check."""
    iban = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
