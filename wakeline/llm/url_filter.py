"""Allow or block pages by URL, applying explicit rules first and then a domain blocklist.

The blocklist is compiled into a Bloom filter cascade over every host and parent domain in the input. Pages are then
classified map-side, exactly and without a join, so even a host with a third of all pages causes no skew.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from wakeline.llm.arrays import count_by_segment
from wakeline.llm.bloom_cascade import BloomCascade, build_cascade
from wakeline.llm.tables import (
    materialise,
    sanitise_text,
    unwrap_rows,
    with_batch_results,
    wrap_rows,
)
from wakeline.operators.joins import lookup_join
from wakeline.settings import BROADCAST_BYTES

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = _ascii_lower(lit(self.host))
        return (
            (host == rule_host) | host.endswith(concat(lit("."), rule_host))
        ) & path.startswith(self.path)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    domain_column: str = "domain",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the winning rule, or null), ``verdict`` and ``is_listed`` columns.

    The host follows the first ``://`` and has A-Z lower-cased; the path runs from there to ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``, and such pages are allowed. The longest matching rule wins, with ties
    going to ``block``. If no rule matches, a page is blocked if its host or a parent domain is in ``blocklist``. That
    lookup ignores user info, ports and a trailing dot. Null, empty and duplicate blocklist entries have no effect.
    """
    url = sanitise_text(url_column)
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    blocked_domains = (
        blocklist.select(
            _normalise_host(_ascii_lower(sanitise_text(domain_column))).alias("key")
        )
        .where(col("key") != "")
        .distinct()
    )
    flagged_pages = _with_blocklist_flag(
        wrap_rows(pages, host=_ascii_lower(host), path=path),
        materialise(blocked_domains),
    )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    rule_conditions = [
        (rule.fits(col("host"), col("path")), rule) for rule in rules_by_priority
    ]
    blocklist_verdict = when(col("is_listed"), BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        flagged_pages,
        host=col("host"),
        path=col("path"),
        rule=coalesce(
            *[when(condition, str(rule)) for condition, rule in rule_conditions],
            lit(None).cast("string"),
        ),
        verdict=coalesce(
            *[when(condition, rule.verdict) for condition, rule in rule_conditions],
            blocklist_verdict,
        ),
        is_listed=col("is_listed"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_blocklist_flag(pages: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    """Add ``is_listed``, falling back to a join on host if the cascade is too large to broadcast."""
    # A domain with more labels than any blocklist entry cannot match.
    max_labels = blocked_domains.agg(F.max(size(split("key", r"\.")))).first()[0] or 1
    label_counts = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    suffixes = transform(
        label_counts,
        lambda n: call_function(
            "substring_index", _normalise_host(col("host")), lit("."), -n
        ),
    )
    domains = (
        pages.select("host").distinct().select("host", explode(suffixes).alias("key"))
    )
    cascade = build_cascade(
        blocked_domains,
        domains.select("key").distinct(),
        BROADCAST_BYTES.of(pages.sparkSession),
    )
    if cascade is not None:
        return with_batch_results(
            pages,
            suffixes,
            lambda: lambda chunk: [_any_blocklisted(cascade, chunk)],
            "is_listed boolean",
        )
    blocked_hosts = materialise(
        domains.join(blocked_domains, "key")
        .select("host", lit(True).alias("is_listed"))
        .distinct()
    )
    return lookup_join(pages, blocked_hosts, ["host"]).fillna({"is_listed": False})


def _any_blocklisted(cascade: BloomCascade, key_lists: pa.Array) -> Sequence[bool]:
    keys = key_lists.flatten().dictionary_encode()
    is_listed = cascade.holds(keys.dictionary.to_pylist())[keys.indices.to_numpy()]
    return count_by_segment(is_listed, key_lists.value_lengths().to_numpy()) > 0
