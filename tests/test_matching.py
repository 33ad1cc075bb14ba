"""Test connected components and fuzzy person matching against brute force. Names are fictional."""

from collections import defaultdict
from itertools import combinations
from random import Random
from statistics import mean

from pyspark.sql import functions as F

from dealtrail.functions.frames import create_literal_df
from dealtrail.operators.graph import find_linked_groups
from dealtrail.operators.matching import MIN_SIMILARITY, match_similar_persons
from dealtrail.plans.models import Models
from dealtrail.queries.identity import fuzzy_person_match
from dealtrail.sources.raw import parquet_source
from tests.rows import source, values


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def matches(raw_source) -> set[frozenset]:
    models = Models(raw_source)
    clusters = defaultdict(set)
    matches_df = match_similar_persons(
        models.merged_persons, models.leads, models.accounts
    )
    for row in matches_df.collect():
        clusters[row.match_id].add(row.person_id)
    return set(map(frozenset, clusters.values()))


def lead(lead_id, first_name, last_name, company="Northwind", **overrides):
    name_fields = {"first_name": first_name, "last_name": last_name, "company": company}
    return {
        "id": lead_id,
        "email": f"{lead_id}@mail.example",
        **name_fields,
        **overrides,
    }


def test_find_linked_groups_handles_long_chains_and_high_degree_nodes(spark):
    rng = Random(5)
    chain = rng.sample(range(300), 300)
    links = [
        (member, f"chain{n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(member, "hub") for member in range(300, 500)]
    links += [(rng.randrange(500, 700), f"any{rng.randrange(200)}") for _ in range(220)]
    edges = ((a, b) for (a, x), (b, y) in combinations(links, 2) if x == y and a != b)
    expected = {
        m: min(group)
        for group in find_connected_components(edges)
        for m in group - {min(group)}
    }
    result_df = find_linked_groups(
        create_literal_df(spark, links, "member int, via string"), "member", "via"
    )
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_matches_only_close_unambiguous_name_variants(spark):
    leads = [
        lead("plain", "Renée", "Okafor", "Northwind Freight, Ltd."),
        lead("unaccented", "RENEE", "O'Kafor", "northwind"),
        lead("swapped_letters", "Renee", "Okafro"),
        lead("swapped_names", "Okafor", "Renee"),
        lead("other_firm", "Renee", "Okafor", "Southgate Freight"),
        lead("no_firm", "Renee", "Okafor", None),
        lead("two_slips", "Renee", "Ikafur"),
        lead("full", "Marta", "Lindqvist"),
        lead("last_name_only", None, "Lindqvist"),
        lead("sibling_1", "Jonas", "Brandt"),
        lead("sibling_2", "Petra", "Brandt"),
        lead("either_sibling", "", "Brandt"),
        lead("short_1", "Al", "Wu"),
        lead("short_2", "Al", "Xu"),
        lead("same_email_1", "Ines", "Duarte", email="ines@mail.example"),
        lead("same_email_2", "Ines", "Duarte", email=" INES@mail.example"),
        lead("nameless_1", None, None),
        lead("nameless_2", None, None),
    ]
    assert matches(source(spark, crm_lead=leads)) == {
        frozenset({"plain", "unaccented", "swapped_letters", "swapped_names"}),
        frozenset({"full", "last_name_only"}),
    }


def test_matching_compares_full_company_names_and_account_ids(spark):
    leads = [
        lead("electric", "Maria", "Gonzalez", "General Electric"),
        lead("motors", "Mario", "Gonzalez", "General Motors"),
        lead("america", "Sean", "Murphy", "Bank of America"),
        lead("ireland", "Sean", "Murphy", "Bank of Ireland"),
        lead("either_bank", "Sean", "Murphy", "Bank"),
        lead("spelt", "Al", "Wu", "Northwind"),
        lead("misspelt", "Al", "Wu", "Nortwhind"),
        lead("depot_1", "Eva", "Lang", "Freight Depot 1"),
        lead("depot_2", "Eva", "Lang", "Freight Depot 2"),
        lead("in_full", "Omar", "Haddad", "General Motors"),
        lead("in_short", "Omar", "Haddad", "General"),
    ]
    accounts = [
        {"id": "a", "account_name": "Eastgate"},
        {"id": "b", "account_name": "Eastgato"},
    ]
    contacts = [
        {
            "id": f"contact_{i}",
            "account_id": account_id,
            "first_name": "Li",
            "last_name": "Chen",
        }
        for i, account_id in enumerate(["a", "b", "unnamed", "unnamed"])
    ]
    models = Models(
        source(spark, crm_lead=leads, crm_account=accounts, crm_contact=contacts)
    )
    matches_df = match_similar_persons(
        models.merged_persons, models.leads, models.accounts
    )
    duplicates_df = matches_df.filter("person_id <> match_id")
    assert values(duplicates_df, "match_id", "person_id", "firm_similarity") == [
        ("contact_2", "contact_3", 1.0),
        ("in_full", "in_short", 1.0),
        ("misspelt", "spelt", 1 - 2 / 9),
    ]


def is_within_one_edit(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] in (b, b[1:]) or a == b[1:] or a[1::-1] + a[2:] == b


def test_signature_blocking_matches_pairwise_comparison(spark):
    rng = Random(9)

    def make_name(min_length):
        return "".join(rng.choices("abc", k=min_length + rng.randrange(2)))

    leads = [
        lead(f"p{n}", make_name(2), make_name(4), rng.choice(["Alpha", "Beta"]))
        for n in range(500)
    ]

    def is_match(left, right):
        names = [(row["first_name"], row["last_name"]) for row in (left, right)]
        long_enough = (
            1 - 1 / max(len("".join(parts)) for parts in names) >= MIN_SIMILARITY
        )
        within_one_edit = any(
            a[0] == b[0] and is_within_one_edit(a[1], b[1])
            for a in (names[0], names[0][::-1])
            for b in (names[1], names[1][::-1])
        )
        same_name = sorted(names[0]) == sorted(names[1])
        return left["company"] == right["company"] and (
            same_name or long_enough and within_one_edit
        )

    expected = find_connected_components(
        (a["id"], b["id"]) for a, b in combinations(leads, 2) if is_match(a, b)
    )
    assert len(expected) > 20
    assert matches(source(spark, crm_lead=leads)) == expected


def test_matches_injected_duplicates_but_not_same_name_at_other_company(
    spark, medium_tables
):
    raw_source = parquet_source(spark, medium_tables)
    originals_df = raw_source("crm_lead").filter(
        "NOT is_deleted AND NOT is_converted AND concat(first_name, last_name, company) IS NOT NULL"
    )
    # (last_name, company) SQL expressions for synthetic lead variants with personal emails.
    variants = {
        "copy": (
            "overlay(last_name PLACING '' FROM 3 FOR 1)",
            "upper(company) || ' Inc.'",
        ),
        "slip": ("last_name", "overlay(company PLACING 'q' FROM 3 FOR 0)"),
        "namesake": ("last_name", "'United ' || company"),
    }
    leads_df = raw_source("crm_lead")
    for variant, (last_name, company) in variants.items():
        overrides = {
            "last_name": last_name,
            "company": company,
            "id": f"id || '_{variant}'",
        }
        overrides["email"] = f"id || '@{variant}.example'"
        variant_df = originals_df.withColumns(
            {col: F.expr(sql) for col, sql in overrides.items()}
        )
        leads_df = leads_df.union(variant_df)
    clusters = matches(
        lambda table: leads_df if table == "crm_lead" else raw_source(table)
    )
    keys = values(originals_df, "id")
    match_rates = {
        variant: mean(
            any({key, f"{key}_{variant}"} <= ids for ids in clusters) for key in keys
        )
        for variant in variants
    }
    assert (
        match_rates["copy"] == 1
        and match_rates["slip"] > 0.95
        and match_rates["namesake"] == 0
    )


def test_realistic_data_has_low_match_rate_and_high_name_similarity(
    spark, medium_tables
):
    candidates = fuzzy_person_match(spark, medium_tables).collect()
    person_count = Models.from_parquet(spark, medium_tables).persons.count()
    assert (
        0
        < len({row.person_id for row in candidates})
        == len(candidates)
        < person_count / 10
    )
    assert min(row.name_similarity for row in candidates if row.first_name) > 0.5
