"""Tests for entity resolution of owner names. All companies are fictional."""

import random

import pytest

from flightlake.analytics import identity
from flightlake.queries import inputs, registry
from tests.comparison import assert_rows_equal
from tests.made_up import HOUR, create_df, state, write_tables

# Maps each canonical company name to its variants and their match types.
COMPANY_NAME_VARIANTS = {
    "Northwind Aviation Ltd": {
        "NORTHWIND AVIATION LTD.": "formatting",
        "  Northwind   Aviation, Limited ": "formatting",
        "Northwind Aviation Ltd\nHangar 4": "formatting",
        "Northwind Aviation Ltd c/o A. Clerk": "formatting",
        "Northwind\nAviation Ltd": "formatting",
        "Northwind Aviation": "legal_form",
        "Northwind Aviatiom Ltd": "typo",
        "orthwind Aviation Ltd": "typo",
        "Northwind Avation Ltd": "typo",
        "Nortwhind Aviation Ltd": "typo",
        "Nortwhind Avation Ltd": "typo",
    },
    "Sørli & Béla Leasing": {"SØRLI AND BELA LEASING": "formatting"},
    "Alder Trust; Birch Bank": {"Birch Bank;Alder Trust": "formatting"},
    "Авиа Север": {"АВИА СЕВЕР": "formatting"},
    "Northwind Aviation Inc": {},
    "Northwind\nLeasing GmbH": {},
    "Northwind": {},
    "Zephyr": {"Zehpyr": "typo"},
    "Southwind Aviation Ltd": {},
    "Kaldor Air": {},
    "Baldor Air": {},
    "Charter 12 Ltd": {},
    "Charter 21 Ltd": {},
    "Charter 1 Ltd": {},
    "Ava": {},
    "Avia": {},
    "???": {},
    "": {},
}


@pytest.fixture
def aircraft(any_spark):
    owner_names = [
        owner
        for canonical, variants in COMPANY_NAME_VARIANTS.items()
        for owner in (canonical, canonical, *variants)
    ]
    owners = [None, *owner_names]
    return create_df(any_spark, "icao24 int, owner string", enumerate(owners))


def test_merges_name_variants_but_not_similar_companies(aircraft):
    expected = [
        (
            owner,
            canonical,
            match_type,
            2 if owner == canonical else 1,
            2 + len(variants),
        )
        for canonical, variants in COMPANY_NAME_VARIANTS.items()
        for owner, match_type in ({canonical: "canonical"} | variants).items()
    ]
    assert_rows_equal(identity.match_owners(aircraft), expected)


def test_assigns_every_aircraft_to_its_canonical_owner(aircraft):
    fleets = identity.with_canonical_owners(aircraft).groupBy("owner").count()
    expected_sizes = {
        name: 2 + len(variants) for name, variants in COMPANY_NAME_VARIANTS.items()
    }
    assert_rows_equal(fleets, [(None, 1), *expected_sizes.items()])


def test_breaks_frequency_ties_by_best_formatted_name(spark):
    owners = [
        "HERON AIRWAYS",
        "heron airways",
        " Heron Airways",
        "Heron Airway",
        "Heron Airways",
    ]
    matched = identity.match_owners(create_df(spark, "owner string", zip(owners)))
    assert_rows_equal(
        matched.select("canonical_owner").distinct(), [("Heron Airways",)]
    )


def test_injected_typos_match_only_their_original_company(spark, sample_dir):
    matched = registry.owner_name_matching(spark, sample_dir).collect()
    rng, injected_typos = random.Random(0), {}
    for name in sorted({row.canonical_owner for row in matched if row.n_aircraft > 2}):
        pos = rng.choice([n for n in range(len(name) - 1) if name[n : n + 2].isalpha()])
        replacement = rng.choice(
            [name[pos + 1], f"q{name[pos + 1]}", name[pos + 1] + name[pos]]
        )
        injected_typos[name[:pos] + replacement + name[pos + 2 :]] = name
    owners = inputs.read_aircraft(spark, sample_dir).select("owner")
    rematched = identity.match_owners(
        owners.union(create_df(spark, "owner string", zip(injected_typos)))
    )
    canonical_by_owner = {row.owner: row.canonical_owner for row in rematched.collect()}

    assert all(canonical_by_owner[row.owner] == row.canonical_owner for row in matched)
    assert all(
        canonical_by_owner[typo] in (name, typo)
        for typo, name in injected_typos.items()
    )
    assert (
        sum(canonical_by_owner[typo] == name for typo, name in injected_typos.items())
        >= 0.95 * len(injected_typos)
        > 0
    )


def test_aggregates_company_activity_across_name_variants(spark, tmp_path):
    entries = [("a", "Heron Airways", "Swift"), ("b", "Heron Airways", "Kite")]
    entries += [
        ("c", "HERON AIRWAYS", "Kite"),
        ("d", "Heron Airwyas", None),
        ("e", "Acme", "Tern"),
    ]
    rows = [
        dict(zip(("icao24", "owner", "model"), entry)) | {"row_no": 1}
        for entry in entries
    ]
    states = [state("a", on_ground=False), state("a", HOUR, on_ground=False)]
    states += [state("d", on_ground=False), state("c", on_ground=True)]
    data_dir = write_tables(tmp_path, aircraft_registry=rows, state_vectors=states)
    expected = [("Heron Airways", 4, 3, 3, "Kite"), ("Acme", 1, 0, 0, "Tern")]
    assert_rows_equal(registry.company_fleet_activity(spark, data_dir), expected)
