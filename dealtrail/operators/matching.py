"""Fuzzy matching of CRM records that are likely duplicates despite having different emails.

Two records match when their names and full company names differ by at most one edit: a
substitution, deletion, insertion or transposition of adjacent letters. The similarity, defined as
``1 - 1 / length`` of the longer spelling, must also meet a threshold. Case, accents, punctuation,
legal suffixes and the order of first and last name are ignored, and a company name may be shortened
to its leading words if they are unambiguous. Accounts with different names are always treated as
different companies.

Matching uses no pairwise comparisons. Each name is expanded into signatures such that two names
share one if and only if they meet these criteria, and records are grouped by shared signatures.
The cost is linear in the number of records, even when a third of them belong to one company.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.operators.graph import find_linked_groups
from dealtrail.sources.scratch import materialize

# Legal suffixes and filler words, which don't distinguish companies.
COMPANY_STOPWORDS = (
    "ag and bv co company corp corporation gmbh group inc incorporated limited llc llp ltd of plc "
    "sa the"
).split()

MIN_SIMILARITY = 0.85

# Maps accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {"ø": "o", "đ": "d", "ł": "l"} | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def _tokenize(col_name: str) -> Column:
    """Split a string column into lowercase, accent-folded tokens."""
    normalized = F.translate(
        F.lower(col_name),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.regexp_extract_all(
        F.coalesce(normalized, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _has_at_most_one_account_name() -> Column:
    """Return an aggregate that checks whether a group has at most one distinct account name."""
    return F.min("official").eqNullSafe(F.max("official"))


def _resolve_full_names(records: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the company ``full_name`` for each group in which it is unambiguous.

    Every company name in the group must equal the full name or be a whole-word prefix of it, and
    at most one may come from an account.
    """
    companies = records.select(*group_cols, "firm_name", "official").distinct()
    full_names = companies.groupBy(*group_cols).agg(
        F.max("firm_name").alias("full_name")
    )
    is_unambiguous = (
        F.expr("every(startswith(full_name || ' ', firm_name || ' '))")
        & _has_at_most_one_account_name()
    )
    grouped = skew_join(companies, full_names, group_cols, "inner").groupBy(
        *group_cols, "full_name"
    )
    return grouped.agg(is_unambiguous.alias("nested")).filter("nested").drop("nested")


def _generate_typo_variants(spellings: DataFrame, min_similarity: float) -> DataFrame:
    """Generate single-edit signatures for each ``spelling``, prefixed by blocking key ``intact``.

    Each variant contains either a wildcard or a sorted pair of adjacent letters. Only blocks with
    more than one spelling are expanded. Differences in digits are never treated as typos.
    """
    distinct_spellings = spellings.groupBy("intact", "intact_letters", "spelling").agg(
        F.min("person_id").alias("person_id"), F.max("official").alias("official")
    )
    candidate_blocks = distinct_spellings.groupBy("intact").count().filter("count > 1")
    char = "substr(spelling, at, 1)"
    next_char = "substr(spelling, at + 1, 1)"
    edit_exprs = (
        f"'?' || substr(spelling, at + 1), {char}, 0",
        "'?' || substr(spelling, at), '?', 1",
        f"concat('~', least({char}, {next_char}), greatest({char}, {next_char}), substr(spelling, at + 2)), "
        f"{next_char}, 0",
    )
    return (
        skew_join(distinct_spellings, candidate_blocks, "intact", "left_semi")
        .selectExpr("*", "explode(sequence(1, length(spelling) + 1)) AS at")
        .selectExpr(
            "*", f"stack(3, {', '.join(edit_exprs)}) AS (ending, slipped, added)"
        )
        .filter("slipped RLIKE '[^0-9]'")
        .filter(
            F.expr("1 - 1 / (intact_letters + length(spelling) + added)")
            >= min_similarity
        )
        .selectExpr(
            "*", "concat(intact, '|', left(spelling, at - 1), ending) AS signature"
        )
    )


def _same_company_signatures(
    records: DataFrame, min_similarity: float
) -> list[DataFrame]:
    """Build signatures that match records with the same company and a similar person name."""
    named_records = records.filter("given <> ''")
    name_parts = named_records.selectExpr(
        "*", "stack(2, given, family, family, given) AS (other, spelling)"
    ).selectExpr(
        "*", "firm_key || '|' || other AS intact", "length(other) AS intact_letters"
    )
    # A record without a first name matches a fully named one only if its last name occurs with a
    # single first name at that company.
    unambiguous_last_names = (
        named_records.groupBy("firm_key", "family")
        .agg(
            F.min("person_id").alias("person_id"),
            F.expr("min(given) = max(given) AS is_alone"),
        )
        .filter("is_alone")
    )
    last_name_candidates = union_by_name(
        [unambiguous_last_names, records.filter("given = ''")]
    )
    return [
        named_records.selectExpr(
            "person_id", "firm_key || '|' || either_order AS signature"
        ),
        last_name_candidates.selectExpr(
            "person_id", "firm_key || '|*' || family AS signature"
        ),
        _generate_typo_variants(name_parts, min_similarity),
    ]


def _similar_company_signatures(
    records: DataFrame, min_similarity: float
) -> list[DataFrame]:
    """Build signatures that match records with the same person name and a similar company."""
    named_records = records.filter("given <> '' AND opening IS NOT NULL")
    group_cols = ["either_order", "opening"]
    prefix_matches = skew_join(
        named_records,
        _resolve_full_names(named_records, group_cols),
        group_cols,
        "left_semi",
    )
    spellings = named_records.selectExpr(
        "*",
        "either_order AS intact",
        "0 AS intact_letters",
        "replace(firm_name, ' ') AS spelling",
    )
    typo_variants = _generate_typo_variants(spellings, min_similarity)
    valid_signatures = (
        typo_variants.groupBy("signature")
        .agg(_has_at_most_one_account_name().alias("sound"))
        .filter("sound")
    )
    return [
        prefix_matches.selectExpr(
            "person_id", "either_order || '@' || opening AS signature"
        ),
        skew_join(typo_variants, valid_signatures, "signature", "left_semi"),
    ]


def _levenshtein_similarity(left: str, right: str) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(F.length(left), F.length(right))


def match_similar_persons(
    merged_persons: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per person in each match group whose records don't all share one email.

    A contact's company is its account name, falling back to the company name on its lead.
    ``match_id`` is the group's minimum person id. ``name_similarity`` and ``firm_similarity`` score
    each record against that person from 0 to 1; the latter is 1 for the same account or a shortened
    form of the same company name.
    """
    lead_companies = leads.selectExpr("lead_id AS original_lead_id", "company_name")
    persons = skew_join(
        merged_persons, accounts.select("account_id", "account_name"), "account_id"
    )
    persons = skew_join(persons, lead_companies, "original_lead_id").select(
        "person_id",
        F.expr("if(original_lead_id <=> person_id, 'lead', 'contact') AS record_type"),
        "first_name",
        "last_name",
        "email",
        "account_id",
        "account_name",
        F.coalesce("account_name", "company_name").alias("firm"),
        F.array_join(_tokenize("first_name"), "").alias("given"),
        F.array_join(_tokenize("last_name"), "").alias("family"),
    )
    normalized_company = F.array_join(
        F.array_except(_tokenize("firm"), F.lit(COMPANY_STOPWORDS)), " "
    )
    persons = materialize(
        persons.withColumn("firm_name", normalized_company), "people"
    ).selectExpr(
        "*",
        "nullif(substring_index(firm_name, ' ', 1), '') AS opening",
        "if(account_name IS NULL, NULL, firm_name) AS official",
        "least(given, family) || '&' || greatest(given, family) AS either_order",
    )
    company_key = F.expr(
        "coalesce(full_name, nullif(firm_name, ''), '#' || account_id)"
    )
    keyed_persons = skew_join(
        persons, _resolve_full_names(persons, ["opening"]), "opening"
    ).withColumn("firm_key", F.replace(company_key, F.lit(" ")))
    records = materialize(
        keyed_persons.filter("family <> '' AND firm_key IS NOT NULL"), "records"
    )
    signature_dfs = _same_company_signatures(
        records, min_similarity
    ) + _similar_company_signatures(records, min_similarity)
    signatures = materialize(
        union_by_name(df.select("person_id", "signature") for df in signature_dfs),
        "forms",
    )
    groups = find_linked_groups(signatures, "person_id", "signature")
    grouped_records = records.join(groups, "person_id", "left").selectExpr(
        "*",
        "coalesce(group_id, person_id) AS match_id",
        "concat(given, ' ', family) AS name",
    )
    group_summaries = grouped_records.groupBy("match_id").agg(
        F.count("*").alias("record_count"),
        F.min_by(F.struct("name", "firm_name", "firm_key"), "person_id").alias("first"),
        F.expr(
            "every(coalesce(email, '') <> '') AND min(email) = max(email) AS share_email"
        ),
    )
    duplicate_groups = group_summaries.filter("record_count > 1 AND NOT share_email")
    is_same_company = F.expr(
        """firm_key = first.firm_key OR startswith(
               greatest(firm_name, first.firm_name), least(firm_name, first.firm_name) || ' ')"""
    )
    company_similarity = F.when(is_same_company, 1.0).otherwise(
        _levenshtein_similarity("firm_name", "first.firm_name")
    )
    return skew_join(grouped_records, duplicate_groups, "match_id", "inner").select(
        "match_id",
        "person_id",
        "record_type",
        "first_name",
        "last_name",
        "firm",
        "email",
        "record_count",
        _levenshtein_similarity("name", "first.name").alias("name_similarity"),
        company_similarity.alias("firm_similarity"),
    )
