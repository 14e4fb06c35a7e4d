"""Entity resolution for airframes and owners in the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_extract,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    upper,
    when,
    xxhash64,
)

from flightlake.functions.company_names import company_key, strip_legal_form
from flightlake.functions.text import is_blank
from flightlake.operators.graph import connected_components
from flightlake.operators.joins import lookup
from flightlake.operators.ranking import mode_from_counts
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize

UNKNOWN_REGISTRATION = "UNKNOWN"
# Typo evidence score = target name length * target aircraft count / source aircraft count.
# Substitutions need a higher score because distinct companies can also differ by one letter.
TYPO_EVIDENCE_THRESHOLD = 8
SUBSTITUTION_EVIDENCE_THRESHOLD = 40


def airframe_groups(registry: DataFrame) -> DataFrame:
    """Map each Bronze registry address to the minimum address and size of its airframe group.

    A resold airframe keeps either its registration or its address, so matches are transitive. Each
    address is linked only to the minimum address for its registration. This avoids a pairwise
    explosion for common registrations, and most registrations produce no edges.
    """
    valid_rows = registry.filter(~is_blank(ADDRESS))
    registrations = valid_rows.filter(
        ~is_blank("registration") & (col("registration") != UNKNOWN_REGISTRATION)
    ).select("registration", col(ADDRESS).alias("src"))
    shared_registrations = (
        registrations.groupBy("registration")
        .agg(F.min("src").alias("dst"), F.max("src").alias("highest"))
        .filter("dst < highest")
        .drop("highest")
    )
    edges = lookup(
        registrations, materialize(shared_registrations), "registration", "inner"
    )
    members = _with_component(
        valid_rows.select(col(ADDRESS).alias("node")).distinct(), edges
    )
    members = members.withColumnRenamed("node", ADDRESS)
    groups = members.groupBy("component").agg(
        F.min(ADDRESS).alias("group_icao24"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").select(
        ADDRESS, "group_icao24", "group_size"
    )


def match_owners(aircraft: DataFrame) -> DataFrame:
    """Map each ``owner`` spelling to its company's most common spelling, ``canonical_owner``.

    ``match_kind`` is ``canonical`` (exact match), ``formatting`` (same ``company_key``, ignoring
    postal address lines), ``legal_form`` (missing legal form) or ``typo``. ``n_aircraft`` counts
    the aircraft for that spelling, and ``company_aircraft`` counts them across all of the
    company's spellings.
    """
    spellings = materialize(
        aircraft.filter(col("owner").isNotNull())
        .groupBy("owner")
        .agg(count("*").alias("n_aircraft"))
        .withColumn("node", company_key("owner"))
    )
    spellings = _strip_postal_lines(spellings)
    names = materialize(
        spellings.groupBy("node").agg(F.sum("n_aircraft").alias("n_aircraft"))
    )
    # Keep one outgoing edge per name so that an ambiguous name cannot merge two companies.
    edges = _typo_links(names).union(_legal_form_links(names))
    members = _with_component(
        spellings, edges.groupBy("src").agg(F.max("meant").node.alias("dst"))
    )
    companies = members.groupBy("component").agg(
        mode_from_counts(_spelling_sort_key(), "n_aircraft").alias("best"),
        F.sum("n_aircraft").alias("company_aircraft"),
    )
    kind = (
        when(col("owner") == col("best.owner"), "canonical")
        .when(col("node") == col("best.node"), "formatting")
        .when(strip_legal_form("node") == strip_legal_form("best.node"), "legal_form")
        .otherwise("typo")
    )
    return lookup(members, companies, "component").select(
        "owner",
        col("best.owner").alias("canonical_owner"),
        kind.alias("match_kind"),
        "n_aircraft",
        "company_aircraft",
    )


def with_canonical_owners(aircraft: DataFrame) -> DataFrame:
    """Replace each registry owner with its canonical spelling for use in fleet reports."""
    canonical = materialize(match_owners(aircraft).select("owner", "canonical_owner"))
    matched = lookup(aircraft, canonical, "owner").withColumn(
        "owner", col("canonical_owner")
    )
    return matched.select(*aircraft.columns)


def _strip_postal_lines(spellings: DataFrame) -> DataFrame:
    """Strip trailing lines from the key if they have a digit and line one is a known owner."""
    first_line = regexp_extract("owner", r"(?sU)\A\s*+(\V++)\R[^;\d]*+\d[^;]*+\z", 1)
    candidates = spellings.withColumn(
        "head", when(first_line != "", company_key(first_line))
    )
    known_keys = spellings.selectExpr("node AS head", "node AS known").distinct()
    matched = lookup(candidates, known_keys, "head").withColumn(
        "node", coalesce("known", "node")
    )
    return matched.select(*spellings.columns)


def _typo_links(names: DataFrame) -> DataFrame:
    """Link each name (``src``) to likely corrections (``meant``) one edit or transposition away.

    Uses symmetric-delete blocking: such names become equal after deleting at most one letter from
    each. A name is compared only with the most common name in each block, never pairwise. Changes
    to digits are not treated as typos.
    """
    name, position = col("node"), col("at")
    # Long names produce many long deletion variants, so hash them to reduce shuffle size.
    variants = (
        names.withColumn("at", explode(sequence(lit(1), length(name) + 1)))
        .filter(substring(name, position, 1).rlike(r"\A[\p{L} ]?\z"))
        .select(
            xxhash64(overlay(name, lit(""), position, 1)).alias("shortening"),
            struct("n_aircraft", length(name), xxhash64(name).alias("id")).alias(
                "name"
            ),
        )
    )
    top_names = variants.groupBy("shortening").agg(
        F.max("name").alias("leader"), F.min("name")
    )
    top_names = top_names.filter(top_names["leader"] != top_names[2]).select(
        "shortening", "leader"
    )
    candidate_pairs = variants.join(top_names, "shortening").filter("name != leader")
    source_names = names.select(
        xxhash64(name).alias("id"), name.alias("src"), "n_aircraft"
    )
    target_names = names.select(
        xxhash64(name).alias("leader"), _name_sort_key().alias("meant")
    )

    def sort_chars(column: str) -> Column:
        return sort_array(split(column, ""))

    edit_distance = levenshtein("src", "meant.node", 2)
    is_transposition = (edit_distance == 2) & (
        sort_chars("src") == sort_chars("meant.node")
    )
    is_likely_typo = is_transposition | (length("src") != col("meant.length"))
    threshold = when(is_likely_typo, TYPO_EVIDENCE_THRESHOLD).when(
        edit_distance == 1, SUBSTITUTION_EVIDENCE_THRESHOLD
    )
    return (
        candidate_pairs.selectExpr("name.id", "leader.id AS leader")
        .distinct()
        .join(source_names, "id")
        .join(target_names, "leader")
        .filter(expr("meant.length * meant.n_aircraft / n_aircraft") >= threshold)
        .select("src", "meant")
    )


def _legal_form_links(names: DataFrame) -> DataFrame:
    """Link names without a legal form (``src``) to the most common variant with one (``meant``)."""
    full_names = names.withColumn("src", strip_legal_form("node")).filter("src != node")
    target_names = full_names.groupBy("src").agg(F.max(_name_sort_key()).alias("meant"))
    return target_names.join(names.selectExpr("node AS src"), "src", "left_semi")


def _name_sort_key() -> Column:
    """Rank names by aircraft count, then by length to prefer those with no missing letters."""
    return struct("n_aircraft", length("node").alias("length"), "node")


def _spelling_sort_key() -> Column:
    """Break frequency ties by mixed case, then longest normalised key, then shortest spelling."""
    owner = col("owner")
    return struct(
        ((owner == upper(owner)) | (owner == lower(owner))).alias("single_case"),
        (-length("node")).alias("letters"),
        length(owner).alias("length"),
        "owner",
        "node",
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(edges), "node", "left")
    return materialize(joined.withColumn("component", coalesce("component", "node")))
