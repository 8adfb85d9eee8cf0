"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, sha2, substring

# 128 bits: among a trillion keys, the chance of any collision is about one in 10^15.
_HEX_DIGITS = 32


def surrogate_key(*natural_key: str) -> Column:
    """Hash the given string columns into a deterministic surrogate key.

    Facts and dimensions compute it independently, so building a star schema needs no key lookup,
    and keys are stable across runs. Each part is length-prefixed before hashing, which
    distinguishes null from an empty string and ("ab", "c") from ("a", "bc").
    """
    parts = [
        coalesce(concat(length(name).cast("string"), lit(":"), name), lit("-"))
        for name in natural_key
    ]
    return substring(sha2(concat(*parts), 256), 1, _HEX_DIGITS)
