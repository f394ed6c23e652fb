r"""Pre-tokenization regex patterns with character classes pinned to match tiktoken, which the rank files target.

The set of letters and numbers changes with every Unicode version, and regex engines use different versions. A text
must get the same token ids wherever it is encoded, so classes such as ``\p{L}`` are expanded to the code point ranges
that tiktoken's engine matches. tiktoken is only used to resolve these classes, never to encode documents.
"""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

_REGEX_TOKEN = re.compile(r"(?P<named>\\[pP]\{\w+\}|\\[sSdDwW])|\\.|[\[\]]")
_SURROGATES = range(0xD800, 0xE000)


def expand_named_classes(pattern: str) -> str:
    """Return the pattern with every named character class expanded to explicit ranges, for use with ``re``."""
    is_in_brackets = False

    def expand_token(match: re.Match) -> str:
        nonlocal is_in_brackets
        if match["named"]:
            return (
                _class_to_ranges(match[0])
                if is_in_brackets
                else f"[{_class_to_ranges(match[0])}]"
            )
        is_in_brackets = {"[": True, "]": False}.get(match[0], is_in_brackets)
        return match[0]

    return _REGEX_TOKEN.sub(expand_token, pattern)


@cache
def _class_to_ranges(named_class: str) -> str:
    """Return a class's code point ranges by round-tripping all code points through tiktoken, which drops non-matches."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe",
        pat_str=f"{named_class}{{1,16}}",
        mergeable_ranks=ranks,
        special_tokens={},
    )
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    code_points = np.frombuffer(
        probe.decode(probe.encode_ordinary(all_chars)).encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
