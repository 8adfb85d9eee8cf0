"""Detect suspected duplicate customers with different source ids."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    left,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tillstar.functions.money import coalesce_zero, sum_or_zero
from tillstar.operators.components import connected_components_by_value
from tillstar.operators.joins import lookup_join
from tillstar.operators.reshape import computed_once, union_all
from tillstar.plans.customers.identity import union_customer_versions, source_id
from tillstar.schema import CUSTOMER_SIGNUPS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import empty_dataframe

# Legal suffixes are ignored because they are written inconsistently and do not identify a company.
LEGAL_SUFFIXES = ("co", "corp", "gmbh", "inc", "limited", "llc", "ltd", "plc")
# Minimum fraction of a name that must be unchanged to treat a difference as a likely typo.
SIMILARITY_THRESHOLD = 0.85

_ACCOUNT_COLUMNS = ("customer_key", "customer_id", "customer_name", "segment")
_OUTPUT_COLUMNS = (
    "customer_id",
    "customer_name",
    "segment",
    "first_order_date",
    "home_location",
    "revenue",
)


def find_suspected_duplicates(
    customers: DataFrame,
    updates: DataFrame,
    fact: DataFrame,
    signups: DataFrame | None = None,
) -> DataFrame:
    """Return groups of suspected duplicate customer keys, one row per member.

    Name matching ignores case, accents, punctuation, word order and legal suffixes. Different
    customers often share a name, so ``confidence`` reflects the supporting evidence:

    - 'likely': current or historical names are within one edit, and the customers share either
      their most frequent shipping location or their segment and first order date. These matches
      are transitive.
    - 'doubtful': matched by the same rule, but the name is so short that one edit may well
      indicate a different name.
    - 'possible': otherwise unmatched customers with the same current name and segment. There is
      no further evidence, so these need manual review and must not be merged automatically.

    ``keep_key`` is the member with the highest revenue, and ``name_distance`` is the Levenshtein
    distance to its name. Groups within a single source id are handled by ``resolve_identities``.

    ``signups`` are accounts with no orders yet. They are matched against customers and each other
    on their stated location, and only become ``keep_key`` in a group with no existing customer.
    """
    if signups is None:
        signups = empty_dataframe(customers.sparkSession, CUSTOMER_SIGNUPS.schema)
    profiles = materialize(
        _build_profiles(_union_accounts(customers, updates, signups), fact)
    )
    members = materialize(_assign_match_groups(profiles))
    revenue_desc = (-col("revenue")).alias("rank")
    survivor = F.min(struct("is_signup", revenue_desc, "customer_key", "sorted_name"))
    # Treat each key without a source id as a separate account.
    account = struct("source_id", when(isnull("source_id"), col("customer_key")))
    groups = (
        members.groupBy("group")
        .agg(
            survivor.alias("kept"),
            count("*").alias("group_size"),
            (F.min(account) != F.max(account)).alias("several_accounts"),
            (F.min("sorted_name") != F.max("sorted_name")).alias("several_names"),
        )
        .filter("several_accounts")
    )
    similarity = 1 - 1 / greatest(F.length("sorted_name"), F.length("kept.sorted_name"))
    doubtful_label = when(
        col("several_names") & (similarity < SIMILARITY_THRESHOLD), "doubtful"
    )
    return lookup_join(members, groups, "group", "inner").select(
        "customer_key",
        *_OUTPUT_COLUMNS,
        doubtful_label.otherwise(col("group.confidence")).alias("confidence"),
        col("kept.customer_key").alias("keep_key"),
        "group_size",
        levenshtein("sorted_name", "kept.sorted_name")
        .cast("long")
        .alias("name_distance"),
    )


def _assign_match_groups(profiles: DataFrame) -> DataFrame:
    """Return the latest profile per key with its match ``group``, which may be a singleton."""
    components = connected_components_by_value(
        _match_keys(profiles), "customer_key", "signature", "root"
    )
    roots = components.select(col("root").alias("customer_key"), "root").distinct()
    latest_profile = F.max(
        struct("update_id", *_OUTPUT_COLUMNS, "source_id", "sorted_name", "is_signup")
    )

    def build_group_key(confidence: str, *key_cols: str) -> Column:
        return struct(
            lit(confidence).alias("confidence"), array(*key_cols).alias("shared")
        )

    likely_group = when(isnotnull("root"), build_group_key("likely", "root"))
    return (
        profiles.groupBy("customer_key")
        .agg(latest_profile.alias("newest"))
        .select("customer_key", "newest.*")
        .join(union_all([components, roots]), "customer_key", "left")
        .withColumn(
            "group",
            likely_group.otherwise(
                build_group_key("possible", "sorted_name", "segment")
            ),
        )
    )


def _union_accounts(
    customers: DataFrame, updates: DataFrame, signups: DataFrame
) -> DataFrame:
    """Union all customer versions with sign-ups, whose stated location is ``given_place``."""
    signup_location = when(trim("location_key") != "", col("location_key"))
    existing_accounts = union_customer_versions(customers, updates).withColumn(
        "is_signup", lit(False)
    )
    new_accounts = signups.select(
        *_ACCOUNT_COLUMNS, signup_location.alias("given_place")
    )
    return union_all(
        [existing_accounts, new_accounts.withColumn("is_signup", lit(True))]
    )


def _build_profiles(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Return distinct versions of named customers with their main shipping location and revenue."""
    location_totals = fact.groupBy("customer_key", "location_key").agg(
        count("*").alias("lines"), sum_or_zero("sales_amount").alias("revenue")
    )
    location_candidate = when(
        trim("location_key") != "", struct("lines", "location_key")
    )
    buyers = location_totals.groupBy("customer_key").agg(
        F.max(location_candidate)["location_key"].alias("home_location"),
        sum_or_zero("revenue").alias("revenue"),
    )
    versions = (
        accounts.groupBy(
            *_ACCOUNT_COLUMNS, "first_order_date", "is_signup", "given_place"
        )
        .agg(F.max("update_id").alias("update_id"))
        .transform(computed_once, "words", _tokenize_name(col("customer_name")))
        .filter(F.size("words") > 0)
        .withColumns(
            {
                "source_id": source_id(),
                "name": array_join("words", " "),
                "sorted_name": array_join(sort_array("words"), " "),
            }
        )
        .drop("words")
    )
    return lookup_join(versions, buyers, "customer_key").withColumns(
        {
            "revenue": coalesce_zero("revenue"),
            "home_location": coalesce("home_location", "given_place"),
        }
    )


def _tokenize_name(name: Column) -> Column:
    """Split a name into lowercase tokens without Latin accents, punctuation or legal suffixes."""
    latin_chars = "".join(map(chr, range(ord("À"), ord("ɏ") + 1)))
    unaccented_chars = "".join(
        unicodedata.normalize("NFD", char)[0] for char in latin_chars
    )
    normalized = translate(
        regexp_replace(lower(name), r"[\u0300-\u036f]", ""),
        latin_chars,
        unaccented_chars,
    )
    tokens = regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.filter(tokens, lambda token: ~token.isin(*LEGAL_SUFFIXES))


def _match_keys(profiles: DataFrame) -> DataFrame:
    """Build signatures that two customer keys share if and only if they are a likely match."""
    evidence = array(
        concat(lit("ships to "), "home_location"),
        concat(lit("since "), col("first_order_date").cast("string"), "segment"),
    )
    blocking_keys = (
        profiles.withColumn("evidence", explode(array_compact(evidence)))
        .withColumn("spelling", explode(array_distinct(array("name", "sorted_name"))))
        .select("customer_key", "evidence", "spelling")
        .withColumn("half", explode(_half_name_hashes("spelling")))
        .withColumn("half", xxhash64("evidence", "half"))
    )
    customer_hash = xxhash64("customer_key")
    shared_keys = blocking_keys.groupBy("half").agg(
        (F.min(customer_hash) != F.max(customer_hash)).alias("shared")
    )
    shared_keys = shared_keys.filter("shared").select("half")
    candidates = (
        lookup_join(blocking_keys, materialize(shared_keys), "half", "left_semi")
        .drop("half")
        .distinct()
    )
    return candidates.withColumn(
        "pattern", explode(_wildcard_hashes("spelling"))
    ).select("customer_key", struct("evidence", "pattern").alias("signature"))


def _half_name_hashes(name_col: str) -> Column:
    """Hash both halves of a name, splitting for its own length and for one character less.

    A single edit leaves one half unchanged, so these hashes work as blocking keys: a name that
    shares none with another can be filtered out before generating its many wildcard patterns.
    """
    length = F.length(name_col)
    hashes = []
    for size in (length, length - 1):
        midpoint = floor(size / 2).cast("int")
        hashes.append(xxhash64(size, left(name_col, midpoint)))
        hashes.append(xxhash64(-size, right(name_col, size - midpoint)))
    return array(*hashes)


def _wildcard_hashes(name_col: str) -> Column:
    """Hash each variant of a name with a wildcard substituted or inserted at one position.

    Two names share a pattern if and only if they are within one substitution, insertion or
    deletion, so similar names can be matched on equality without pairwise comparison.
    """
    name, length = col(name_col), F.length(name_col)

    def hash_pattern(prefix_length: Column, replaced_length: int) -> Column:
        suffix = name.substr(prefix_length + replaced_length + 1, length)
        return xxhash64(concat(name.substr(lit(1), prefix_length), lit("?"), suffix))

    substitutions = transform(
        sequence(lit(0), length - 1), lambda pos: hash_pattern(pos, 1)
    )
    insertions = transform(sequence(lit(0), length), lambda pos: hash_pattern(pos, 0))
    return concat(substitutions, insertions)
