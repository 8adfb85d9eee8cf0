"""Prefix signatures of token sets, and the filters that pair them up inside a task.

Two sets that reach a Jaccard threshold share a signature made of their rarest tokens. For the
first one that they share, the length, positional and bitmap filters here are sure to pass. See
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), Wang et al., "Local
Similarity Search for Unstructured Text" (2016), and Sandes et al., "Bitmap Filter" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import (
    expand_ranges,
    is_run_start,
    slice_by_weight,
    run_starts,
    mix64,
)
from tillstar.llm.token_sets import TokenRarity, TokenSets

# Equally long arrays by name: the columns of a table of entries.
Entries = dict[str, np.ndarray]

_PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class JaccardThreshold:
    """A least Jaccard similarity of ``shared / total``, which all bounds use in whole numbers."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """The threshold that a decimal such as 0.85 stands for."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"A similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def smallest_partner(self, size):
        """The fewest tokens that a similar set has, and shares."""
        return -(-size * self.shared // self.total)

    def largest_partner(self, size, skipped):
        """The most tokens that a similar set has, if it lacks ``skipped`` of these."""
        return (size - skipped) * (self.shared + self.total) // self.shared - size

    def mismatches_allowed(self, both_sizes):
        """The most tokens that only one of two similar sets has."""
        return both_sizes * (self.total - self.shared) // (self.total + self.shared)

    def is_met(self, overlap, both_sizes):
        """Whether sets that share ``overlap`` tokens are similar; for arrays and columns alike."""
        return overlap * (self.shared + self.total) >= both_sizes * self.shared


class Signatures(NamedTuple):
    """Per signature: its set, its value, the place of its last token and its rarest token's level.

    A set for which this is the first shared signature lacks ``skipped`` tokens before that place.
    """

    owners: np.ndarray
    values: np.ndarray
    places: np.ndarray
    levels: np.ndarray
    skipped: np.ndarray


def single_tokens(
    sets: TokenSets, chosen: np.ndarray, threshold: JaccardThreshold
) -> Signatures:
    """The plain prefix of the ``chosen`` sets: one token more than a similar set can lack."""
    sizes = sets.sizes[chosen]
    lengths = np.minimum(sizes, sizes - threshold.smallest_partner(sizes) + 1)
    rows, places = expand_ranges(sets.offsets[chosen], lengths)
    owners = chosen[rows]
    skipped = places - sets.offsets[owners]
    return Signatures(owners, sets.tokens[places], places, sets.levels[places], skipped)


def token_combinations(
    class_bounds: Sequence[float],
    sets: TokenSets,
    chosen: np.ndarray,
    threshold: JaccardThreshold,
) -> Signatures:
    """Single tokens for the rare class, and combinations of k tokens for the k-th class.

    ``class_bounds`` are the frequencies from which on the second, third, ... class begins. To
    keep combinations few, each class is hashed into groups and only tokens of one group combine.
    The number of groups follows the size of the smaller set of a pair, rounded down to a power of
    two, so a set signs once for each such band that it or a smaller partner can be in.
    """
    classes = (
        np.searchsorted(class_bounds, TokenRarity.frequency(np.arange(128)), "right")
        + 1
    )
    plain = single_tokens(sets, chosen, threshold)
    is_rare = classes[plain.levels] == 1
    found = [Signatures(*(column[is_rare] for column in plain))]

    extended = np.unique(plain.owners[~is_rare])
    bands = 1 << np.log2(sets.sizes[extended]).astype(np.int64)
    while len(extended):
        found.extend(
            _generate_combination_signatures(sets, extended, bands, classes, threshold)
        )
        has_smaller = threshold.smallest_partner(sets.sizes[extended]) < bands
        extended = extended[has_smaller]
        bands = bands[has_smaller] // 2
    return Signatures(*map(np.concatenate, zip(*found)))


def _generate_combination_signatures(
    sets: TokenSets,
    chosen: np.ndarray,
    bands: np.ndarray,
    classes: np.ndarray,
    threshold: JaccardThreshold,
) -> Iterator[Signatures]:
    """The signatures that frequent tokens give the ``chosen`` sets, each in one size band.

    A partner can hold k - 1 tokens of a group without sharing a combination, so only a group's
    further tokens count, and the prefix extends until one more counts than a partner can lack.
    Groups are few enough for every set to get that far. Sets too small for any use single tokens.
    """
    widest = classes.max()
    uncounted = widest * (widest - 1) // 2
    surely_shared = threshold.smallest_partner(bands)
    groups = np.minimum(bands - surely_shared + 1, (surely_shared - 1) // uncounted)
    sizes = sets.sizes[chosen]
    may_lack = sizes - threshold.smallest_partner(sizes)
    rows, places = expand_ranges(
        sets.offsets[chosen], np.minimum(sizes, may_lack + 1 + uncounted * groups)
    )

    token_class = classes[sets.levels[places]]
    width = np.where(groups[rows] > 0, token_class, 1)
    group = (sets.tokens[places] >> 1).view(np.int64) % np.maximum(groups, 1)[rows]
    labels = (rows * (widest + 1) + token_class) * (groups.max() + 1) + group
    by_group = np.argsort(labels, kind="stable")
    group_start = np.empty_like(by_group)
    earlier = np.empty_like(by_group)
    group_start[by_group] = run_starts(is_run_start(labels[by_group]))
    earlier[by_group] = np.arange(len(by_group)) - group_start[by_group]

    counts = earlier >= width - 1
    skipped = np.cumsum(counts) - counts
    skipped -= skipped[run_starts(is_run_start(rows))]
    ends = counts & (skipped <= may_lack[rows]) & (token_class > 1)
    for k in range(1, widest + 1):
        first = last = np.flatnonzero(ends & (width == k))
        values = sets.tokens[places[last]]
        for _ in range(k - 1):
            grown, member = expand_ranges(group_start[first], earlier[first])
            first, last = by_group[member], last[grown]
            values = mix64(values[grown]) + sets.tokens[places[first]]
        levels = sets.levels[places[first]]
        yield Signatures(
            chosen[rows[last]], values, places[last], levels, skipped[last]
        )


def build_entries(sets: TokenSets, signatures: Signatures) -> Entries:
    """All that the filters need to know of a set, once for each of its signatures.

    Each token after the signature flips one bit of ``rest_0`` or ``rest_1``, so every bit in which
    two entries differ proves a token that only one of the sets has.
    """
    owners = signatures.owners
    entries = {
        "signature": signatures.values.view(np.int64),
        "doc_id": sets.docs[owners],
        "unit": sets.units[owners],
        "size": sets.sizes[owners],
        "skipped": signatures.skipped,
    }
    lasts = sets.offsets[owners + 1] - 1
    bits = sets.tokens & 127
    # A shift by 64 or more gives 0, which leaves each token in exactly one of the halves.
    for half, shifts in enumerate((bits, bits ^ 64)):
        flipped = np.bitwise_xor.accumulate(np.uint64(1) << shifts).view(np.int64)
        entries[f"rest_{half}"] = flipped[lasts] ^ flipped[signatures.places]
    return entries


def sort_by_tile_and_size(entries: Entries, rows: np.ndarray | None = None) -> Entries:
    """The entries, or some ``rows`` of them, with tiles numbered and ordered for pairing."""
    rows = np.arange(len(entries["tile"])) if rows is None else rows
    rows = rows[np.argsort(entries["tile"][rows])]
    tiles = np.cumsum(is_run_start(entries["tile"][rows]))
    rows = rows[np.argsort(tiles << 32 | entries["size"][rows])]
    return {
        name: tiles if name == "tile" else column[rows]
        for name, column in entries.items()
    }


def generate_candidate_pairs(
    entries: Entries,
    askers: np.ndarray,
    members: np.ndarray,
    threshold: JaccardThreshold,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The askers and members of one tile that pass all filters, and their proven mismatches.

    They come in bounded portions, with all pairs of an asker in the same one.
    """
    size = entries["size"]
    skipped = entries["skipped"]
    rest = [entries[name].view(np.uint64) for name in ("rest_0", "rest_1")]
    largest = threshold.largest_partner(size, skipped)
    tiles = entries["tile"] << 32
    slots = (tiles | size)[members]
    first = np.searchsorted(slots, (tiles + threshold.smallest_partner(size))[askers])
    last = np.searchsorted(slots, (tiles + largest.clip(0, 2**32 - 1))[askers], "right")
    counts = np.maximum(last - first, 0)
    slack = (
        (threshold.mismatches_allowed(size + largest) - skipped)
        .clip(0, 64)
        .astype(np.uint8)
    )

    member_rest = rest[0][members]
    for part in slice_by_weight(counts, _PAIRS_PER_BATCH):
        rows, places = expand_ranges(first[part], counts[part])
        asking = askers[part]
        differing = np.bitwise_count(
            np.repeat(rest[0][asking], counts[part]) ^ member_rest[places]
        )
        close = np.flatnonzero(differing <= np.repeat(slack[asking], counts[part]))
        ours = asking[rows[close]]
        theirs = members[places[close]]
        mismatches = skipped[ours] + skipped[theirs] + differing[close]
        mismatches += np.bitwise_count(rest[1][ours] ^ rest[1][theirs])
        passing = mismatches <= threshold.mismatches_allowed(size[ours] + size[theirs])
        passing &= size[ours] <= largest[theirs]
        yield ours[passing], theirs[passing], mismatches[passing]
