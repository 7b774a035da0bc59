"""Entity resolution: map spelling variants of winner names to a canonical firm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    reverse,
    split,
    transform,
)

from bidlake.functions.json_text import text_array
from bidlake.network.ties import MIN_ADDRESS_LENGTH
from bidlake.operators.graphs import connected_components
from bidlake.operators.joins import lookup_join
from bidlake.operators.near_names import one_slip_pairs
from bidlake.operators.reuse import shared
from bidlake.plans.records import Records, Source
from bidlake.sources.scratch import materialize

# In shorter names, a single edit too often matches a different firm.
MIN_FUZZY_MATCH_LENGTH = 8

# Common prefixes, suffixes and abbreviations in firm names, in normalized form.
TITLES = ("M S", "MS", "MESSRS", "MR", "MRS", "SHRI", "SRI", "SMT", "THE")
LEGAL_FORMS = (
    "PRIVATE",
    "PVT",
    "P LTD",
    "LIMITED",
    "LTD",
    "LLP",
    "INC",
    "COMPANY",
    "CO",
    "SONS",
)
ABBREVIATIONS = {
    "ASSOC": "ASSOCIATES",
    "BLDRS": "BUILDERS",
    "BROS": "BROTHERS",
    "CONST": "CONSTRUCTIONS",
    "CONSTN": "CONSTRUCTIONS",
    "CONSTRUCTION": "CONSTRUCTIONS",
    "CONTR": "CONTRACTORS",
    "CONTRACTOR": "CONTRACTORS",
    "CORP": "CORPORATION",
    "CORPN": "CORPORATION",
    "ELEC": "ELECTRICALS",
    "ENGG": "ENGINEERING",
    "ENT": "ENTERPRISES",
    "ENTERPRISE": "ENTERPRISES",
    "INDS": "INDUSTRIES",
    "INFRA": "INFRASTRUCTURE",
    "INTL": "INTERNATIONAL",
    "SVCS": "SERVICES",
}


def core_name(winner: Column | str) -> Column:
    """Strip titles, legal forms, 'AND' and spaces from a normalized name and expand abbreviations.

    'M S K R ENGG PVT LTD' and 'KR ENGINEERING' both give 'KRENGINEERING'.
    """
    stripped = regexp_replace(winner, " AND(?= )", "")
    stripped = regexp_replace(stripped, rf"^(?:(?:{'|'.join(TITLES)}) )++", "")
    # Match suffixes on the reversed string, so the regex is tried once rather than at every word.
    reversed_forms = "|".join(form[::-1] for form in LEGAL_FORMS)
    stripped = reverse(
        regexp_replace(reverse(stripped), f"^(?:(?:{reversed_forms}) )++", "")
    )
    expansions = map_from_arrays(
        text_array(list(ABBREVIATIONS)), text_array(list(ABBREVIATIONS.values()))
    )
    words = transform(
        split(stripped, " "), lambda word: coalesce(expansions[word], word)
    )
    return array_join(words, "")


def _find_typo_pairs(df: DataFrame, attribute_col: str) -> DataFrame:
    """Find name pairs one edit apart, with counts of awards and shared `attribute_col` values.

    `df` has one row per `name` and attribute value, with its `awards`. The join fans out on the
    name with fewer values and only probes the other, so a high-cardinality firm adds no extra cost.
    """
    long_names = df.filter(length("name") >= MIN_FUZZY_MATCH_LENGTH)
    name_stats = long_names.groupBy("name").agg(
        F.sum("awards").alias("awards"), count(attribute_col).alias("ties")
    )
    name_stats = shared(name_stats, "name")
    left, right = (
        name_stats.toDF(f"name_{side}", f"awards_{side}", f"ties_{side}")
        for side in "ab"
    )
    pairs = one_slip_pairs(left, "name_a", right, "name_b").filter("name_a < name_b")

    attributes = long_names.select("name", attribute_col).dropna()
    smaller_side = "IF(ties_a <= ties_b, name_a, name_b)"
    larger_side = "IF(ties_a <= ties_b, name_b, name_a)"
    expanded = lookup_join(
        pairs.withColumn("name", expr(smaller_side)), attributes, ["name"]
    )
    probed = lookup_join(
        expanded.withColumn("name", expr(larger_side)),
        attributes.withColumn("hit", lit(1)),
        ["name", attribute_col],
    )
    return probed.groupBy(
        "name_a", "name_b", "awards_a", "awards_b", "ties_a", "ties_b"
    ).agg(count("hit").alias("shared_ties"))


def similar_bidder_names(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Return pairs of winner names one edit apart, with the number of buyers they share."""
    wins = Records(spark, source_dir).wins("buyer")
    name_buyers = wins.groupBy(col("winner").alias("name"), "buyer").agg(
        count("*").alias("awards")
    )
    return _find_typo_pairs(
        materialize(name_buyers, "buyers-of-names"), "buyer"
    ).selectExpr(
        "name_a", "name_b", "awards_a", "awards_b", "shared_ties AS shared_buyers"
    )


def _match_firm_names(name_addresses: DataFrame) -> DataFrame:
    """Return edges between core names that are one edit apart and have compatible addresses.

    Names with addresses must share one. A name with no address is linked only to its candidate
    with the most awards, so it cannot transitively merge two firms that are known to be different.
    """
    typo_pairs = materialize(_find_typo_pairs(name_addresses, "address"), "slips")
    confirmed = typo_pairs.filter("shared_ties > 0").select("name_a", "name_b")
    symmetric_pairs = typo_pairs.selectExpr(
        "stack(2, name_a, ties_a, name_b, awards_b, name_b, ties_b, name_a, awards_a)"
        " AS (name, addresses, neighbour, awards)"
    )
    missing_address = symmetric_pairs.filter("addresses = 0").groupBy("name")
    return confirmed.union(
        missing_address.agg(expr("min_by(neighbour, struct(-awards, neighbour))"))
    )


def resolve_bidder_identities(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Map each winner name variant to its canonical `firm` and add firm-level totals.

    Variants are merged if their core names are equal, or are one edit apart with compatible
    addresses. A shared address alone is not a match: such firms are related, not identical. The
    canonical name is the variant with the most awards.
    """
    wins = Records(spark, source_dir).wins("value", "winner_address")
    has_valid_address = (
        f"winner_count = 1 AND length(winner_address) >= {MIN_ADDRESS_LENGTH}"
    )
    winner_addresses = wins.groupBy(
        "winner", expr(f"IF({has_valid_address}, winner_address, NULL) AS address")
    ).agg(count("*").alias("awards"), expr("sum(value / winner_count) AS value"))
    winner_addresses = materialize(
        winner_addresses.withColumn("name", core_name("winner")), "spellings"
    )

    name_addresses = winner_addresses.groupBy("name", "address").agg(
        F.sum("awards").alias("awards")
    )
    components = connected_components(_match_firm_names(name_addresses)).toDF(
        "name", "identity"
    )
    variants = winner_addresses.groupBy("winner", "name").agg(
        F.sum("awards").alias("awards"), F.sum("value").alias("total_value")
    )
    variants = lookup_join(variants, components, ["name"])
    variants = shared(
        variants.withColumn("identity", coalesce("identity", "name")), "winner"
    )
    firms = variants.groupBy("identity").agg(
        expr("min_by(winner, struct(-awards, winner)) AS firm"),
        count("*").alias("firm_spellings"),
        F.sum("awards").alias("firm_awards"),
        F.sum("total_value").alias("firm_value"),
    )
    return lookup_join(variants, firms, ["identity"]).select(
        "winner",
        "firm",
        "awards",
        "total_value",
        "firm_spellings",
        "firm_awards",
        "firm_value",
    )
