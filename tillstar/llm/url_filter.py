"""URL filtering by host and path rules and a blocklist, using column expressions.

The blocklist may have billions of entries, and very few pages match any of them. A blocked Bloom
filter of bounded size therefore rules out most pages without a shuffle. Only candidate matches
are shuffled, into an exact hash join that removes the false positives.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tillstar.llm.frames import nest_rows, unnest_rows
from tillstar.operators.joins import lookup_join
from tillstar.operators.reshape import computed_once
from tillstar.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# A block is four 64-bit words. Each URL hashes to one block and sets two bits in each word.
_WORDS, _BITS_PER_WORD = 4, 2
_ADDRESSES_PER_BLOCK = 16
# Caps the filter's bitset at 32 MB. A longer blocklist only sends more pages to the exact join.
MAX_BLOCKS = 1 << 20

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that record where a visitor came from and do not change the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host is the text after the first ``://``, up to ``/``, ``?`` or ``#``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(regexp_replace(extract_path(url), "/+", "/"), r"/\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns for each page's ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a
    page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.

    A null URL, or one without ``://``, has an empty host and path and is allowed; such blocklist
    entries are ignored. Each input row yields one output row, including duplicates. Existing
    columns of ``pages`` with the same name as an output column are replaced.
    """
    blocked_urls = materialize(
        blocklist.select(canonical_url(col("url")).alias("address")).distinct()
    ).dropna()
    num_blocks = min(
        max_blocks, max(1, math.ceil(blocked_urls.count() / _ADDRESSES_PER_BLOCK))
    )

    canonical_df = computed_once(
        nest_rows(pages, "url"), "address", canonical_url(col("url"))
    )
    probed_df = probe_bloom_filter(
        canonical_df, build_bloom_filter(blocked_urls, num_blocks), num_blocks
    )
    candidates_df = lookup_join(
        probed_df.filter("possible"),
        blocked_urls.withColumn("listed", lit(True)),
        "address",
        hint="shuffle_hash",
    )
    combined_df = candidates_df.unionByName(
        probed_df.filter(~col("possible")), allowMissingColumns=True
    )
    combined_df = combined_df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )

    rule = _match_rule(rules, col("host"), col("path"))
    is_listed = col("listed").isNotNull()
    return unnest_rows(
        combined_df.withColumn("rule", rule),
        {
            "host": col("host"),
            "path": col("path"),
            "rule": col("rule.name"),
            "verdict": coalesce(
                "rule.verdict", when(is_listed, BLOCK).otherwise(ALLOW)
            ),
            "listed": is_listed,
        },
    )


def build_bloom_filter(df: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter on ``address``, as at most ``num_blocks`` rows of 64-bit words."""
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    return df.groupBy(_block_index(num_blocks).alias("block")).agg(*words)


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``possible``, which is false only if the row's ``address`` is not in the filter."""
    masks = _bit_masks()
    mask_matches = [
        col(word).bitwiseAND(mask).eqNullSafe(mask) for word, mask in masks.items()
    ]
    return (
        df.join(
            broadcast(bloom_filter), _block_index(num_blocks) == col("block"), "left"
        )
        .withColumn(
            "possible", reduce(operator.and_, mask_matches, col("address").isNotNull())
        )
        .drop("block", *masks)
    )


def _block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("address"), lit(num_blocks))


def _bit_masks() -> dict[str, Column]:
    """Return per-word bit masks for ``address``, using six bits of a second hash per position."""
    second_hash = xxhash64(lit(_WORDS), "address")

    def single_bit_mask(index: int) -> Column:
        position = shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        f"word_{word}": reduce(
            lambda acc, mask: acc.bitwiseOR(mask),
            [
                single_bit_mask(word * _BITS_PER_WORD + index)
                for index in range(_BITS_PER_WORD)
            ],
        )
        for word in range(_WORDS)
    }


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    rules_by_priority = sorted(
        rules, key=lambda r: (-len(str(r)), r.verdict == ALLOW, str(r))
    )
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in rules_by_priority
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
