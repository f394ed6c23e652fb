"""All credentials and account numbers in this file are fake test data or published example values."""

import hashlib
import random
import re
import zlib

import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from wakeline.llm import checksums
from wakeline.llm.secret_scan import (
    BASE_DETECTORS,
    CHECKSUM_DETECTORS,
    HEX_RUN,
    find_secrets,
    mask_secrets,
)

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
FRAGMENTS = [
    *"password PassWd SECRET token api_key apiKey toKen ſecret AKIA akia = = : \" ' abc xyz-12 İ 😀".split(),
    *(
        "0123456789ab",
        "deadbeef" * 3,
        "ABCD1234" * 2,
        " ",
        "  ",
        "\n",
        "token=",
        "secret: ",
    ),
]


def encode_base(value: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[value // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(width))
    )


def make_fake_token(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "X")
    return prefix + body + encode_base(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_fake_wallet_key() -> str:
    data = bytes.fromhex("0488ade4") + bytes(74)
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_base(int.from_bytes(data), checksums.BASE58, 111)


CHECKSUMMED_SECRETS = {
    "github_token": make_fake_token("ghp_"),
    "npm_token": make_fake_token("npm_"),
    "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    "wallet_key": make_fake_wallet_key(),
    "payment_card": "Card number: 4111 1111 1111 1111",
    "bank_account": "IBAN GB82 WEST 1234 5698 7654 32",
}


def brute_force(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_spans_match_full_text_regex_search(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        None,
        "",
        texts[0],
        f"{generate_text(1, 200_000)} token = 'abcdef'",
        "a" * 500_000,
        "token" * 100_000,
    ]
    docs = with_clashing_columns(
        table(spark, [(None, text) for text in texts]), "secrets"
    )
    rows = find_secrets(docs, BASE_DETECTORS).collect()
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    assert {span.kind for row in rows for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert all(list(map(tuple, row.secrets)) == brute_force(row.text) for row in rows)


def test_drops_matches_with_invalid_checksum(spark):
    expected = {
        f"é {secret} and more": [(kind, 2, 2 + len(secret))]
        for kind, secret in CHECKSUMMED_SECRETS.items()
    }
    expected |= {
        f"é {secret[:-1]}7 and more": [] for secret in CHECKSUMMED_SECRETS.values()
    }
    rows = find_secrets(table(spark, enumerate(expected)), CHECKSUM_DETECTORS).collect()
    assert {row.text: list(map(tuple, row.secrets)) for row in rows} == expected


@pytest.mark.parametrize(
    "example", ["A12UEL5L", "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"]
)
def test_published_bech32_examples(example):
    assert checksums.has_bech32_check(example) and not checksums.has_bech32_check(
        example[:-1] + "2"
    )


def test_masking_merges_overlapping_secrets(spark):
    docs = with_clashing_columns(
        table(
            spark,
            [(1, f"é token={'ab' * 15} and {'0' * 24}."), (2, None), (3, "plain")],
        )
    )
    masked = mask_secrets(docs).collect()
    assert {row.doc_id: row.text for row in masked} == {
        1: "é [SECRET] and [SECRET].",
        2: None,
        3: "plain",
    }
    assert preserves_conflicting_columns(masked)


def test_handles_detector_without_keywords_and_empty_input(spark):
    assert find_secrets(table(spark, [(1, "f" * 24)]), [HEX_RUN]).first().secrets == [
        ("hex", 0, 24)
    ]
    assert find_secrets(table(spark, [])).collect() == []
