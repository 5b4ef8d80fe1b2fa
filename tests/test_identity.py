"""Tests for listing deduplication and identity resolution. All businesses are fictional."""

import itertools
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import frame, collect_rows
from tiermap.plans.identity import queries
from tiermap.plans.identity.duplicates import duplicate_groups
from tiermap.plans.identity.resolution import candidate_pairs, resolve_identities
from tiermap.plans.inputs import current_providers
from tiermap.schemas import PROVIDER_FILE, string_columns
from tiermap.sources.tables import read_table


def listing(provider_id, name, lat=None, **fields):
    """Build a row that can be used as a provider's listing, rating and location record."""
    location = {"lat": str(lat), "lon": "-93", "postal_code": "55401"} if lat else {}
    return {
        "provider_id": provider_id,
        "display_name": name,
        "run_date": "2025-01-06",
        **location,
        **fields,
    }


def resolve(spark, listings):
    tables = (
        frame(spark, name, listings)
        for name in ("provider_snapshots", "rating_history", "location_snapshots")
    )
    return {row.provider_id: row for row in resolve_identities(*tables).collect()}


def test_merges_duplicates_but_not_branches(spark):
    chain = {
        "website": "chain.example",
        "places_id": "one place for all",
        "street": "9 Chain St",
    }
    listings = [
        listing(
            "typo1",
            "Larkspur Meadow Massage LLC",
            45,
            places_id="a",
            category="Massage",
            city="Edina",
        ),
        listing(
            "typo2",
            "The Larkpsur Meadow Massage",
            45,
            places_id="a",
            phone="612-555-0101",
        ),
        listing("wrong match", "Quartz Ridge Podiatry", 45, places_id="a"),
        listing("pad", "Heron Bay Yoga"),
        listing(" PAD", "Heron Bay Yoga"),
        *(
            listing(f"chain{i}", "Big Chain", 44, phone=f"612-555-020{i}", **chain)
            for i in range(4)
        ),
        listing("chain0 again", "Big Chain", 44, phone="(612) 555-0200", **chain),
        listing(
            "north",
            "Twin Pines Clinic",
            46,
            phone="612-555-0300",
            website="pines.example",
        ),
        listing("south", "Twin Pines Clinic", 43, phone="612-555-0300"),
        listing(
            "somewhere",
            "Twin Pines Clinic",
            phone="612-555-0300",
            website="pines.example",
        ),
        *(
            listing(f"suite{i}", f"{i:04d} Care", 47, street="1 Tower Rd")
            for i in range(30)
        ),
        listing("suite7 again", "0007 care", 47, street="1 TOWER RD."),
        listing("unnamed1", None, phone="612-555-0400"),
        listing("unnamed2", "", phone="612-555-0400"),
        listing(None, "Heron Bay Yoga"),
    ]
    resolved = resolve(spark, listings + listings[:2])

    merged = {
        provider_id: row.master_id
        for provider_id, row in resolved.items()
        if not row.is_master
    }
    expected = {
        "typo2": "typo1",
        "pad": " PAD",
        "chain0 again": "chain0",
        "somewhere": "north",
    }
    assert merged == expected | {"suite7 again": "suite7"}
    assert len(resolved) == len(listings) - 1
    master = resolved["typo2"]
    assert (master.listing_count, master.city, master.phone_e164) == (
        2,
        "Edina",
        "+16125550101",
    )


def test_merges_any_number_of_identical_listings_but_not_branches(spark):
    def make_duplicates(name, count, **fields):
        return [
            listing(f"{name} {i}", name, 45, places_id=name, street=name, **fields)
            for i in range(count)
        ]

    chain = {"phone": "800-555-0100", "website": "chain.example"}
    resolved = resolve(
        spark,
        make_duplicates("Birch Hollow Spa", 4)
        + make_duplicates(
            "Cedar Point Gym", 26, phone="612-555-0126", website="cedar.example"
        )
        + make_duplicates(
            "Maple Run Yoga", 5000, phone="612-555-0150", website="maple.example"
        )
        + [
            listing(f"branch {i}", "Big Chain", 45, street=f"{i} Elm St", **chain)
            for i in range(40)
        ],
    )
    master_counts = Counter(
        (row.display_name, row.listing_count)
        for row in resolved.values()
        if row.is_master
    )
    merged = [
        ("Birch Hollow Spa", 4),
        ("Cedar Point Gym", 26),
        ("Maple Run Yoga", 5000),
    ]
    assert master_counts == dict.fromkeys(merged, 1) | {("Big Chain", 1): 40}


def test_merges_large_block_of_near_duplicates(spark):
    listings = [
        listing(f"p{i}", f"Heron Bay Yoga Loft {i}", 45, places_id="a")
        for i in range(60)
    ]
    assert {row.listing_count for row in resolve(spark, listings).values()} == {60}


@pytest.mark.parametrize("crowd", [1, 25, 1000])
def test_candidate_pairs_include_all_possible_matches_within_a_block(spark, crowd):
    rng = random.Random(5)
    words = ["oak", "elm", "yoga", "yoag", "big", "chain", "spa", "studio"]
    rows = [
        (f"p{i:03d}", " ".join(rng.sample(words, rng.randint(0, 3))), blocking_key)
        for i in range(200)
        for blocking_key in {"crowded", str(rng.randrange(40))}
    ]

    def could_match(*names):
        a, b = ({name[i : i + 3] for i in range(len(name) - 2)} for name in names)
        return len(a & b) >= 0.75 * min(len(a), len(b)) > 0

    same_block_pairs = [
        (a, b) for a, b in itertools.combinations(rows, 2) if a[2] == b[2]
    ]
    pairs = set(
        collect_rows(
            candidate_pairs(
                frame(spark, string_columns("provider_id", "name", "mark"), rows), crowd
            )
        )
    )
    assert {
        (a[0], b[0]) for a, b in same_block_pairs if could_match(a[1], b[1])
    } <= pairs
    assert len(pairs) < len(same_block_pairs) / 3 or crowd == 1000


def test_detects_injected_duplicates_in_sample_data(spark, sample_dir):
    providers_df = current_providers(spark, sample_dir)
    history_df, locations_df = (
        read_table(spark, sample_dir, name)
        for name in ("rating_history", "location_snapshots")
    )
    new_id = {"provider_id": F.expr("'zz' || provider_id")}
    # Each duplicate has no contact details and one character missing from its name, but keeps the same place IDs.
    misspelled_name = {
        "display_name": F.expr("overlay(display_name, '', 4, 1) || ' LLC'")
    }
    duplicates_df = providers_df.withColumns(new_id | misspelled_name).drop(
        "phone", "website"
    )
    resolved_df = resolve_identities(
        providers_df.unionByName(duplicates_df, allowMissingColumns=True),
        history_df.union(history_df.withColumns(new_id)),
        locations_df,
    )
    master_ids = dict(resolved_df.select("provider_id", "master_id").collect())
    original_ids = [
        provider_id for provider_id in master_ids if not provider_id.startswith("zz")
    ]
    assert len({master_ids[provider_id] for provider_id in original_ids}) >= 0.9 * len(
        original_ids
    )

    # These duplicates can match only on name and place ID, which is insufficient evidence for a chain.
    name_key = F.expr("regexp_replace(lower(display_name), '[^a-z]', '')")
    same_name_count = F.size(
        F.collect_set("provider_id").over(Window.partitionBy(name_key))
    )
    rare_names_df = providers_df.withColumn("namesakes", same_name_count).filter(
        (name_key != "") & (F.col("namesakes") < 4)
    )
    ids_with_place = {
        row.provider_id
        for row in history_df.dropna(subset=["provider_id", "places_id"]).collect()
    }
    detectable_ids = ids_with_place & {
        row.provider_id for row in rare_names_df.collect()
    }
    detected_ids = {
        provider_id
        for provider_id in original_ids
        if master_ids[provider_id] == master_ids[f"zz{provider_id}"]
    }
    assert (
        len(detected_ids & detectable_ids)
        >= 0.99 * len(detectable_ids)
        > 0.8 * len(original_ids)
    )
    assert detected_ids <= ids_with_place


def test_shared_contact_links_providers_only_up_to_frequency_limit(spark):
    rows = [{"provider_id": f"a{i}", "phone": "612-555-0100"} for i in range(25)]
    rows += [{"provider_id": f"b{i}", "website": "book.example"} for i in range(26)]
    groups_df = duplicate_groups(frame(spark, PROVIDER_FILE, rows * 2))
    assert {(row.provider_id[0], row.group_size) for row in groups_df.collect()} == {
        ("a", 25),
        ("b", 1),
    }


def test_finds_similar_names_in_sample_data(spark, sample_dir):
    raw_names = [
        row.display_name or "" for row in current_providers(spark, sample_dir).collect()
    ]
    names = {
        " ".join(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", name).lower()))
        for name in raw_names
    }
    ngrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) > 2
    }
    scored = (
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a in ngrams
        for b in ngrams
        if a < b
    )
    expected = {pair for pair in scored if pair[2] >= 0.75}
    actual = set(collect_rows(queries.similar_name_pairs(spark, sample_dir)))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 0
