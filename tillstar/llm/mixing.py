"""Weighted mixing of data sources, where a document may belong to several sources.

Word counts are aggregated by pattern: the set of sources a document belongs to. A min-cost flow
over these few patterns allocates words to each source's quota, with each additional pass over a
pattern costing more than the last. Seeded document sampling then fills each pattern's allocation.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    when,
    xxhash64,
)

from tillstar.llm.frames import (
    nest_rows,
    nested_column,
    build_text_updates,
    unnest_rows,
)
from tillstar.operators.ordering import Ordering, integer_divide
from tillstar.sources.scratch import materialize

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Limit the number of patterns, since the flow is solved on the driver and its result is broadcast.
MAX_PATTERNS = 100_000

_WORD_REGEX = r"[^\x20\x09-\x0D]+"
_WORD_END_REGEX = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a weighted mix of sources.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target``. ``routes`` maps each
    (pattern, source) pair to its allocated word count. ``documents`` has one row per input row:
    ``doc_id``, ``sources``, ``size`` in words, and ``taken``, the words sampled including repeats.
    """

    sources: DataFrame
    routes: Mapping[tuple[Pattern, Source], int]
    documents: DataFrame


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` to the sources round-robin, in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Plan a sample of ``share`` times the total word count, split across sources by ``weights``.

    ``sources`` is an array column of each document's sources, defaulting to its single ``source``.
    No document is sampled more than ``max_repeats`` times; a source's shortfall under that limit is
    redistributed to the others by weight. Documents are sampled whole, except for the one at each
    pattern's quota boundary. Overlapping sources fall short only if no allocation can fill them all.

    Null is treated as a regular source, and sources without a weight get no quota. A null text has
    no words, and a null array has no sources. Every row counts as a document, including duplicates.
    """
    sources = array(col("source")) if sources is None else sources
    pattern = array_sort(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    doc_sizes = materialize(
        docs.select("doc_id", pattern.alias("sources"), _size().alias("size"))
    )

    totals = (
        doc_sizes.groupBy("sources")
        .agg(F.sum("size"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"Over {max_patterns} combinations of sources; use coarser sources"
        )
    supply = {
        tuple(pattern_sources): size
        for pattern_sources, size in sorted(totals, key=repr)
    }
    source_sizes = Counter()
    for pattern_sources, size in supply.items():
        source_sizes.update(dict.fromkeys(pattern_sources, size))

    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(source_names) if callable(weights) else weights
    caps = {source: max_repeats * source_sizes[source] for source in source_names}
    targets = allocate_capped_shares(
        Fraction(share) * sum(supply.values()), weights, caps
    )
    flow = solve_min_cost_flow(
        supply, {source: round(targets[source]) for source in source_names}, max_repeats
    )

    summary = {
        "source": pa.array(source_names, pa.string()),
        "source_size": pa.array(
            [source_sizes[source] for source in source_names], pa.int64()
        ),
        "target": pa.array(
            [float(targets[source]) for source in source_names], pa.float64()
        ),
    }
    summary = docs.sparkSession.createDataFrame(pa.table(summary))
    return MixPlan(summary, flow, _sample_documents(doc_sizes, supply, flow, seed))


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled, with a 1-based ``copy`` number.

    If a quota ends inside a document, its last copy is truncated and ``n_chars``, if present, is
    updated. Rows that share an id split its allocation evenly; rows with a null id are dropped.
    """
    allocations = mix.documents.groupBy("doc_id").agg(
        integer_divide(F.sum("taken"), count("*")).alias("taken"),
        F.max("size").alias("size"),
    )
    taken, size = col("taken"), col("size")
    copies = (
        nest_rows(docs, "doc_id")
        .join(allocations.filter(taken > 0), "doc_id")
        .withColumn(
            "copy", explode(sequence(lit(1), integer_divide(taken + size - 1, size)))
        )
    )
    word_limit = taken - (col("copy") - 1) * size
    truncated = array_join(
        F.slice(
            split(nested_column("text"), _WORD_END_REGEX), 1, word_limit.cast("int")
        ),
        "",
    )
    text = when(word_limit < size, truncated).otherwise(nested_column("text"))
    return unnest_rows(
        copies,
        {**build_text_updates(docs, text, word_limit < size), "copy": col("copy")},
    )


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any amount that exceeds a source's cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), total * active_weights[source] / remaining_weight
        )
        total -= shares[source]
        remaining_weight -= active_weights[source]
    return shares


def solve_min_cost_flow(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[tuple[Pattern, Source], int]:
    """Compute the min-cost flow of words from patterns to their sources' quotas.

    Uses successive shortest paths. Only passes over a pattern have a cost, so for any convex pass
    cost the shortest paths start from the earliest pass with remaining supply.
    """
    flow = Counter()
    unmet_demand = dict(quotas)
    residual_supply = Counter()
    patterns_by_source = defaultdict(list)
    for pattern in supply:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    def augment(target: Source) -> int:
        """Find an augmenting path to ``target`` by BFS, push flow along it and return the amount."""
        parents = {target: None}
        queue = deque([target])
        while queue:
            source = queue.popleft()
            for pattern in patterns_by_source[source]:
                if residual_supply[pattern]:
                    return push_flow(pattern, source, parents, unmet_demand[target])
                for neighbor in pattern:
                    if neighbor not in parents and flow[pattern, neighbor]:
                        parents[neighbor] = (pattern, source)
                        queue.append(neighbor)
        return 0

    def push_flow(
        origin: Pattern, source: Source, parents: Mapping, demand: int
    ) -> int:
        forward_edges = [(origin, source)]
        reverse_edges = []
        while parent_edge := parents[source]:
            reverse_edges.append((parent_edge[0], source))
            forward_edges.append(parent_edge)
            source = parent_edge[1]
        amount = min(
            demand, residual_supply[origin], *(flow[edge] for edge in reverse_edges)
        )
        residual_supply[origin] -= amount
        flow.update(dict.fromkeys(forward_edges, amount))
        flow.subtract(dict.fromkeys(reverse_edges, amount))
        return amount

    for _ in range(max_repeats):
        residual_supply.update(supply)
        for source in quotas:
            while unmet_demand[source] and (amount := augment(source)):
                unmet_demand[source] -= amount
    return dict(+flow)


def _size() -> Column:
    return coalesce(regexp_count("text", lit(_WORD_REGEX)), lit(0)).cast("long")


def _sample_documents(
    doc_sizes: DataFrame,
    supply: Mapping[Pattern, int],
    flow: Mapping[tuple[Pattern, Source], int],
    seed: int,
) -> DataFrame:
    """Sample all of a pattern's documents once per full pass, then the remainder in seeded order."""
    allocated_words = Counter()
    for (pattern, _), num_words in flow.items():
        allocated_words[pattern] += num_words
    pass_splits = [
        divmod(allocated_words[pattern], size or 1) for pattern, size in supply.items()
    ]
    allocations = {
        "sources": pa.array(list(supply), pa.list_(pa.string())),
        "passes": pa.array([passes for passes, _ in pass_splits], pa.int64()),
        "rest": pa.array([remainder for _, remainder in pass_splits], pa.int64()),
    }
    allocations = broadcast(
        doc_sizes.sparkSession.createDataFrame(pa.table(allocations))
    )

    size = col("size")
    ordering = Ordering.of(
        doc_sizes, "sources", xxhash64(lit(seed), "doc_id"), "doc_id", "size"
    )
    running_totals = ordering.with_running({"reached": size}, within=["sources"]).rows()
    remainder_words = least(size, greatest(col("rest") - col("reached") + size, lit(0)))
    taken = col("passes") * size + remainder_words
    return running_totals.join(allocations, "sources").select(
        "doc_id", "sources", size, taken.alias("taken")
    )
