"""Tests for duplicate customer detection. All names are fictional."""

import random
from itertools import combinations

import pytest

from tests.support import create_df, line, collect_tuples
from tillstar.plans.customers.duplicates import find_suspected_duplicates
from tillstar.plans.customers.jobs import match_duplicate_customers
from tillstar.schema import (
    CUSTOMER_SIGNUPS,
    CUSTOMER_UPDATES,
    DIM_CUSTOMERS,
    FACT_SALES,
)


def get_survivor_keys(spark, records, updates=(), confidence="likely", signups=None):
    """Map each customer key matched at the given confidence level to its survivor key.

    Each record is a (key, name, location, revenue, extra columns) tuple.
    """
    customers = [
        {"customer_key": key, "customer_id": key, "customer_name": name, **overrides}
        for key, name, _, _, overrides in records
    ]
    lines = [
        line("2024-01-01", revenue, customer_key=key, location_key=location)
        for key, _, location, revenue, _ in records
        if location
    ]
    duplicates_df = find_suspected_duplicates(
        create_df(spark, DIM_CUSTOMERS, customers),
        create_df(spark, CUSTOMER_UPDATES, updates),
        create_df(spark, FACT_SALES, lines),
        signups and create_df(spark, CUSTOMER_SIGNUPS, signups),
    )
    return dict(
        collect_tuples(
            duplicates_df.filter(duplicates_df.confidence == confidence),
            "customer_key",
            "keep_key",
        )
    )


def test_similar_names_match_only_with_supporting_attributes(spark):
    account_attrs = {"segment": "Trade", "first_order_date": "2023-05-05"}
    records = [
        ("a1", "Orla Vennick, Ltd.", "north", 10, {}),
        ("a2", "  VENNICK órla", "north", 50, {}),
        ("a3", "Orla Venick", "north", 5, {}),
        ("namesake", "Orla Vennick", "south", 99, {}),
        ("neighbour", "Orla Fenwicks", "north", 99, {}),
        ("b1", "Quill and Daughters", None, 0, account_attrs),
        ("b2", "Quill and Daugthers", None, 0, {**account_attrs, "segment": "Retail"}),
        ("b3", "Quill and Daughter", "east", 1, account_attrs),
        ("same_id1", "Tamsin Rook", "west", 1, {"customer_id": "X"}),
        ("same_id2", "Tamsin Rook", "west", 1, {"customer_id": " x"}),
        ("nameless1", None, "north", 1, {}),
        ("nameless2", " - ", "north", 1, {}),
        ("c1", "Ines Marlow", "west", 2, {}),
        ("c2", "Ines Marlow-Thake", "west", 1, {}),
    ]
    name_update = {
        "update_id": 1,
        "customer_key": "c1",
        "customer_name": "Ines Marlow Thake",
    }
    assert get_survivor_keys(spark, records, [name_update]) == {
        **dict.fromkeys(["a1", "a2", "a3"], "a2"),
        **dict.fromkeys(["b1", "b3"], "b3"),
        **dict.fromkeys(["c1", "c2"], "c1"),
    }


def test_signups_match_on_location_and_existing_customer_is_survivor(spark):
    records = [("refunded", "Orla Vennick", "north", -5, {})]
    signups = [
        ("again", "ORLA VENICK", "north"),
        ("again", "ORLA VENICK", "north"),
        ("namesake", "Orla Vennick", "south"),
        ("relative", "Piet Vennick", "north"),
        ("new1", "Tamsin Rook", "west"),
        ("new2", "Rook, Tamsin", "west"),
        ("nowhere1", "Ines Marlow", " "),
        ("nowhere2", "Ines Marlow", " "),
    ]
    signups = [
        dict(zip(("customer_key", "customer_name", "location_key"), s)) for s in signups
    ]
    assert get_survivor_keys(spark, records, signups=signups) == {
        **dict.fromkeys(["again", "refunded"], "refunded"),
        **dict.fromkeys(["new1", "new2"], "new1"),
    }


def test_typo_in_short_name_is_a_doubtful_match(spark):
    records = [
        ("a", "Al Bo", "north", 2, {}),
        ("b", "Al Ba", "north", 1, {}),
        ("c", "Al Be", "east", 1, {}),
    ]
    assert get_survivor_keys(spark, records, confidence="doubtful") == {
        "a": "a",
        "b": "a",
    }


def test_same_name_and_segment_is_only_a_possible_match(spark):
    records = [
        ("a1", "Orla Vennick", "north", 10, {"segment": "Trade"}),
        ("a2", "Vennick, Orla", "south", 50, {"segment": "Trade"}),
        ("other_segment", "Orla Vennick", "east", 1, {"segment": "Retail"}),
        ("typo", "Orla Venick", "west", 1, {"segment": "Trade"}),
    ]
    assert get_survivor_keys(spark, records, confidence="possible") == {
        "a1": "a2",
        "a2": "a2",
    }


def test_groups_match_brute_force_pairwise_comparison(spark):
    def is_within_one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(4)
    records = [
        (
            f"k{n:03}",
            "".join(rng.choices("xy", k=rng.randint(8, 10))),
            rng.choice("NS"),
            1,
            {},
        )
        for n in range(150)
    ]
    groups = {record[0]: {record[0]} for record in records}
    for left, right in combinations(records, 2):
        if left[2] == right[2] and is_within_one_edit(left[1], right[1]):
            merged_group = groups[left[0]] | groups[right[0]]
            groups.update(dict.fromkeys(merged_group, merged_group))
    expected = {key: min(group) for key, group in groups.items() if len(group) > 1}
    assert 20 < len(expected) < 150
    assert get_survivor_keys(spark, records) == expected


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_each_survivor_belongs_to_its_own_group(spark, request, folder):
    rows = match_duplicate_customers(spark, request.getfixturevalue(folder)).collect()
    survivor_keys = {row.customer_key: row.keep_key for row in rows}
    assert len(survivor_keys) == len(rows)
    assert all(survivor_keys[key] == key for key in survivor_keys.values())
