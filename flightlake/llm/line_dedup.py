"""Corpus-wide exact and near-duplicate line removal. Runs entirely in the JVM.

A line is identified by its document ``key`` and its ``line_no``. Exact duplicates are reduced to
their first occurrence before any comparison, and text is materialised only for lines that have a
candidate match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from flightlake.llm.documents import wrap_with_key, settled, unwrap_rows
from flightlake.llm.edit_similarity import is_edit_similar, is_edit_similar_prefiltered
from flightlake.llm.line_groups import connected_lines
from flightlake.llm.minhash import band_buckets, bit_plane, ngram_width, minhash
from flightlake.llm.simhash import (
    SHORT_TEXT_BYTES,
    WORD_CHARACTERS,
    joined_words,
    simhash,
    table_masks,
)
from flightlake.session import default_settings

# A bucket with several lines in a sample this small has thousands overall. These hot buckets skip
# the self-join, where each would cause a skewed task. This affects the plan, never the result.
_CROWD_SAMPLE = 0.002
_HOT_BUCKET_SAMPLED_LINES = 3
_MAX_HOT_BUCKETS = 4096
# Process bands in batches so that only one batch's shuffle files are on disk at a time.
_BANDS_PER_BATCH = 8
# A sketch holds two bits (``low`` and ``high``) of each of 64 MinHashes. Sketches differ in about
# 48 positions for unrelated lines, and in about 24 for lines that share half of their n-grams.
_MAX_SKETCH_DISTANCE = 34
# Up to this size, computing the edit distance directly is cheaper than trying the fast paths.
_PLAIN_EDIT_BYTES = 128
# The fast paths mostly confirm matches. When matches are rare, they only pay off above this size.
_PLAIN_STRAY_BYTES = 2048
# Signatures quickly fill Spark's first-level aggregation hash map, after which every n-gram has to
# probe both levels.
_SINGLE_LEVEL_AGG_CONF = {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}


def dedupe_lines(
    docs: DataFrame,
    percent: int = 85,
    radius: int = 3,
    blocks: int = 5,
    max_distance: int = 12,
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each cluster of near-duplicates.

    Lines are normalised to lower-case words and numbers. Two lines match if their edit similarity
    (1 - edit distance / longer length) is at least ``percent`` per cent. Clusters are the connected
    components of the match graph, and occurrences are ordered by document, then by line.

    Candidate pairs come from two searches. The first finds SimHashes that agree in all but
    ``radius`` of ``blocks`` blocks (true of every pair within that Hamming radius) and differ in at
    most ``max_distance`` bits. A few changed words can exceed that distance, so the second uses
    MinHash LSH on character n-grams. It can miss pairs, mainly when single-character edits are
    spread across a long line. Above a few hundred million distinct lines, increase ``blocks`` to
    keep random bucket collisions rare.

    Returns every row with all its columns, the updated ``text``, and ``n_lines`` and ``n_removed``.
    Lines without a letter or digit are always kept. Null text stays null and counts as zero lines.
    A duplicate row is treated as a later document, so its lines are removed.
    """
    documents = wrap_with_key(docs)
    masks = table_masks(radius, blocks)
    lines = settled(_distinct_lines(documents))
    with default_settings(docs.sparkSession, _SINGLE_LEVEL_AGG_CONF):
        signatures = settled(_with_signatures(documents, lines, percent))
    entries = _bucket_entries(lines, signatures, masks, max_distance)
    features = settled(_line_features(documents, lines, signatures, entries))
    match_condition = _linked(max_distance, percent, _PLAIN_EDIT_BYTES)
    rare_match_condition = _linked(max_distance, percent, _PLAIN_STRAY_BYTES)
    components = connected_lines(
        entries, features, match_condition, rare_match_condition
    )
    canonical_lines = components.groupBy("component").agg(F.min("node").alias("node"))
    near_duplicates = components.join(
        canonical_lines.hint("merge"), "node", "left_anti"
    ).select("node.*")
    return _rewrite_documents(
        documents, lines.select("key", "line_no"), near_duplicates
    )


def _split_lines() -> Column:
    return split("row.text", "\n")


def _has_words(line: Column) -> Column:
    return line.rlike(f"[{WORD_CHARACTERS}]")


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return the first occurrence and SimHash ``fingerprint`` of each normalised line."""

    def is_short(col_name: str) -> Column:
        return octet_length(col_name) < SHORT_TEXT_BYTES

    def fingerprint_lines(df: DataFrame, short: bool) -> DataFrame:
        return (
            df.select("key", posexplode(_split_lines()).alias("line_no", "line"))
            .filter((is_short("line") == short) & _has_words(col("line")))
            .select("key", "line_no", joined_words("line").alias("text"))
            .selectExpr(
                "key",
                "line_no",
                "split(text, ' ') AS words",
                "xxhash64(text) AS digest",
            )
            .transform(simhash, short)
        )

    return (
        fingerprint_lines(documents, short=True)
        .union(fingerprint_lines(documents.filter(~is_short("row.text")), short=False))
        .groupBy("digest", "fingerprint")
        .agg(F.min(struct("key", "line_no")).alias("first"))
        .select("first.*", "fingerprint")
    )


def _with_normalised_text(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each line's normalised ``text``, co-locating a document's lines in one partition."""
    line_cols = [name for name in lines.columns if name != "key"]
    lines_by_doc = lines.groupBy("key").agg(
        collect_list(struct(*line_cols)).alias("wanted")
    )

    def with_text(line: Column) -> Column:
        return line.withField("text", get("lines", line.line_no))

    return (
        documents.join(lines_by_doc.hint("merge"), "key")
        # Wrap the split in a generator so it is evaluated once per document, not once per line.
        .withColumn("lines", explode(array(_split_lines())))
        .select("key", inline(transform("wanted", with_text)))
        .withColumn("text", joined_words("text"))
    )


def _with_signatures(documents: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Compute the MinHash signatures and sketches of each line.

    Covers the line's own n-gram ``width`` and the width of any longer line it could match.
    """
    max_match_length = f"size * 100L div {max(percent, 1)}"
    widths = f"explode(sequence({ngram_width('size')}, {ngram_width(max_match_length)})) AS width"
    sized_lines = _with_normalised_text(
        documents, lines.drop("fingerprint")
    ).withColumn("size", length("text"))
    signatures = minhash(
        sized_lines.selectExpr("key", "line_no", "text", widths), "line_no"
    )
    return signatures.withColumns({"low": bit_plane(0), "high": bit_plane(1)})


def _sketches_are_close(left: str, right: str) -> str:
    diff_bits = f"({left}.low ^ {right}.low) | ({left}.high ^ {right}.high)"
    return f"bit_count({diff_bits}) <= {_MAX_SKETCH_DISTANCE}"


def _bucket_entries(
    lines: DataFrame, signatures: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Return the SimHash and MinHash (``bucket``, ``line``) entries that may have a candidate."""
    simhash_buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    simhash_condition = (
        f"bit_count(one.fingerprint ^ other.fingerprint) <= {max_distance}"
    )
    searches = [(lines, simhash_buckets, simhash_condition)]
    bands = band_buckets()
    for start in range(0, len(bands), _BANDS_PER_BATCH):
        searches.append(
            (
                signatures,
                bands[start : start + _BANDS_PER_BATCH],
                _sketches_are_close("one", "other"),
            )
        )
    candidates = (
        _filter_candidate_entries(*search, hot_buckets)
        for search, hot_buckets in zip(searches, _find_hot_buckets(searches))
    )
    return reduce(DataFrame.union, map(settled, candidates))


def _explode_buckets(buckets: list[Column]) -> Column:
    return explode(array(*buckets)).alias("bucket")


def _find_hot_buckets(
    searches: list[tuple[DataFrame, list[Column], str]],
) -> list[list[int]]:
    """Find the largest buckets of each search by sampling, using a single job."""
    samples = (
        lines.sample(_CROWD_SAMPLE, seed=0).select(
            lit(i).alias("search"), _explode_buckets(buckets)
        )
        for i, (lines, buckets, _) in enumerate(searches)
    )
    bucket_sizes = reduce(DataFrame.union, samples).groupBy("search", "bucket").count()
    largest_buckets = bucket_sizes.filter(
        col("count") >= _HOT_BUCKET_SAMPLED_LINES
    ).orderBy(desc("count"))
    hot_buckets = largest_buckets.take(_MAX_HOT_BUCKETS * len(searches))
    return [
        [row.bucket for row in hot_buckets if row.search == i]
        for i in range(len(searches))
    ]


def _filter_candidate_entries(
    lines: DataFrame,
    buckets: list[Column],
    distance_condition: str,
    hot_buckets: list[int],
) -> DataFrame:
    """Keep entries whose ``bucket`` has another line satisfying ``distance_condition``.

    Uses a semi join to avoid materialising pairs. Entries in hot buckets are always kept.
    """
    entries = lines.select("*", _explode_buckets(buckets))
    is_hot = col("bucket").isin(hot_buckets)
    left, right = (entries.filter(~is_hot).alias(name) for name in ("one", "other"))
    same_bucket = "one.bucket = other.bucket AND (one.key != other.key OR one.line_no != other.line_no)"
    return (
        left.join(
            right.hint("merge"),
            expr(f"{same_bucket} AND {distance_condition}"),
            "left_semi",
        )
        .union(entries.filter(is_hot))
        .select("bucket", struct("key", "line_no").alias("line"))
    )


def _line_features(
    documents: DataFrame, lines: DataFrame, signatures: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return ``line``, ``fingerprint``, ``sketches`` and ``text`` for each line in ``entries``."""
    candidate_keys = entries.select("line.*").distinct()
    candidates = (
        signatures.join(candidate_keys.hint("merge"), ["key", "line_no"], "left_semi")
        .groupBy("key", "line_no")
        .agg(collect_list(struct("low", "high")).alias("sketches"))
        .join(lines.hint("merge"), ["key", "line_no"])
    )
    line = struct("key", "line_no").alias("line")
    return _with_normalised_text(documents, candidates).select(
        line, "fingerprint", "sketches", "text"
    )


def _linked(max_distance: int, percent: int, plain_bytes: int) -> str:
    """Build the SQL predicate that tests whether a line matches the ``other`` line.

    ``plain_bytes`` selects the evaluation strategy and never affects the result.
    """
    distance_condition = (
        f"bit_count(fingerprint ^ other_fingerprint) <= {max_distance} OR "
        f"exists(sketches, a -> exists(other_sketches, b -> {_sketches_are_close('a', 'b')}))"
    )
    max_edits = (
        f"int(greatest(length(text), length(other_text)) * {100 - percent}L div 100)"
    )
    size = "greatest(octet_length(text), octet_length(other_text))"
    return f"""CASE
        WHEN {size} <= {_PLAIN_EDIT_BYTES} THEN levenshtein(text, other_text, {max_edits}) >= 0
        WHEN NOT ({distance_condition}) THEN false
        WHEN {size} <= {plain_bytes} THEN {is_edit_similar_prefiltered("text", "other_text", percent)}
        ELSE {is_edit_similar("text", "other_text", percent)}
    END"""


def _rewrite_documents(
    documents: DataFrame, first_occurrences: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Rebuild each document from the first occurrences that are not near-duplicates.

    Lines without words are always kept.
    """
    collect_template = "collect_list(line_no) FILTER (WHERE {})"
    canonical_lines = (
        first_occurrences.withColumn("lost", lit(False))
        .union(near_duplicates.withColumn("lost", lit(True)))
        .groupBy("key")
        .agg(
            expr(
                f"array_except({collect_template.format('NOT lost')}, {collect_template.format('lost')}) AS won"
            )
        )
    )
    canonical_indices = coalesce("won", array())
    other_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), canonical_indices
    )
    retained_indices = sort_array(
        concat(
            canonical_indices,
            F.filter(other_indices, lambda i: ~_has_words(get("lines", i))),
        )
    )
    all_canonical = array_size("won") == array_size("lines")
    deduped_text = array_join(transform("kept", lambda i: get("lines", i)), "\n")
    joined = documents.join(canonical_lines, "key", "left").withColumn(
        "lines", _split_lines()
    )
    return unwrap_rows(
        joined.withColumn(
            "kept", when(all_canonical, canonical_indices).otherwise(retained_indices)
        ),
        text=when(all_canonical, col("row.text")).otherwise(deduped_text),
        n_lines=zeroifnull(array_size("lines")).cast("long"),
        n_removed=zeroifnull(array_size("lines") - array_size("kept")).cast("long"),
    )
