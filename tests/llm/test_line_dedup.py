"""Tests for line deduplication against a brute-force all-pairs comparison."""

import random
import re
from functools import cache
from itertools import combinations

import numpy as np

from flightlake.llm import line_dedup
from flightlake.llm.edit_similarity import is_edit_similar, is_edit_similar_prefiltered
from flightlake.llm.line_dedup import dedupe_lines
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.llm.test_simhash import extract_normalized_words
from tests.made_up import create_df


@cache
def edit_distance(one: str, other: str) -> int:
    other_chars = np.array(list(other))
    row = np.arange(len(other) + 1)
    for i, char in enumerate(one, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (other_chars != char)))
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return row[-1]


def brute_force_line_dedup(texts: list[str]) -> list[str]:
    def normalize(line: str) -> str:
        return " ".join(extract_normalized_words(line))

    def is_similar(one: int, other: int) -> bool:
        max_length = max(len(lines[one]), len(lines[other]))
        return 100 * edit_distance(lines[one], lines[other]) <= 15 * max_length

    lines = list(
        dict.fromkeys(filter(None, map(normalize, "\n".join(texts).split("\n"))))
    )
    edges = [pair for pair in combinations(range(len(lines)), 2) if is_similar(*pair)]
    lines_to_keep = {
        lines[root]: True for root in find_connected_components(len(lines), edges)
    }
    assert len(lines_to_keep) < len(lines)
    return [
        "\n".join(
            x
            for x in text.split("\n")
            if not normalize(x) or lines_to_keep.pop(normalize(x), False)
        )
        for text in texts
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate chains of edits, plus word reorderings that only edit distance can distinguish."""
    rng, lines = random.Random(0), ["", "---"] * 3
    for seed in range(8):
        tokens = words(seed, 40)
        for step in range(18):
            if step % 6 == 5:
                rng.shuffle(tokens)
            tokens[rng.randrange(40)] += rng.choice(["", "s", "!", " 12"])
            lines.append(" ".join(tokens))
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 4)]


def test_keeps_one_line_per_connected_component(large_spark):
    texts = make_near_duplicate_texts()
    result_df = dedupe_lines(
        create_documents_df(large_spark, enumerate(texts)).repartition(3)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), enumerate(brute_force_line_dedup(texts))
    )


def test_isolating_skewed_buckets_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CROWD_SAMPLE", 0.5)
    texts = make_near_duplicate_texts()
    result_df = dedupe_lines(create_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        result_df.select("doc_id", "text"), enumerate(brute_force_line_dedup(texts))
    )


def test_removes_near_duplicates_despite_large_simhash_distance(spark):
    def make_variant(seed: int, num_words: int) -> str:
        return " ".join(
            "other" if n % 10 == 4 else w for n, w in enumerate(words(seed, num_words))
        )

    # The misspellings and the line without spaces are synthetic test data.
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E28)))
    pairs = [("subscribe", "subscrybe"), ("unsubscribed", "unsubscribbed")]
    pairs += [(cjk_line, cjk_line[:20] + cjk_line[22:])]
    pairs += [
        (generate_text(*args), make_variant(*args))
        for args in enumerate([10, 20, 30, 60, 120, 300] * 2)
    ]
    assert all(100 * edit_distance(*pair) <= 15 * max(map(len, pair)) for pair in pairs)
    originals, variants = map("\n".join, zip(*pairs))
    result_df = dedupe_lines(
        create_documents_df(spark, [(1, originals), (2, variants)])
    )
    assert_rows_equal(result_df.select("doc_id", "text"), [(1, originals), (2, "")])


def test_removes_lines_differing_only_by_case_punctuation_dates_or_typos(spark):
    notice = "Copyright {} Example Publishing House. All rights reserved, including translation."
    long_line = generate_text("long", 20_000)
    content_line = generate_text("own", 10)
    rows = [
        (3, f"{notice.format(2024).upper()}\n\n{content_line}\n{content_line}!\n* * *"),
        (1, f"{notice.format(2023)}\n{long_line}"),
        (2, f"{long_line[:70_000]}x{long_line[70_000:]}\n{notice.format(2025)}"),
    ]
    result_df = dedupe_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert_rows_equal(
        result_df,
        [(*rows[1], 2, 0), (2, "", 2, 2), (3, f"\n{content_line}\n* * *", 5, 2)],
    )


def test_keeps_all_edge_case_rows_and_removes_only_later_duplicate_lines(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    expected = make_edge_case_rows()
    expected[8], expected[10] = (8, ""), (None, "")
    result_df = dedupe_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines"]
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(dedupe_lines(create_documents_df(spark)), [])


def test_edit_similarity_fast_paths_match_reference(spark):
    rng = random.Random(1)

    def apply_random_edits(tokens: list[str]) -> str:
        tokens = tokens.copy()
        for _ in range(rng.randrange(5)):
            index = rng.randrange(len(tokens))
            new_tokens = rng.choices(["a", "ab", "é😀"], k=2)
            tokens[index : index + rng.randrange(2)] = new_tokens[: rng.randrange(3)]
        return " ".join(tokens)

    lines = [rng.choices(["a", "ab", "bab"], k=rng.randint(5, 14)) for _ in range(400)]
    pairs = [
        (apply_random_edits(line), apply_random_edits(line))
        for line in [*lines, *[words("long", 500)] * 4]
    ]
    expected = [
        (*pair, 100 * edit_distance(*pair) <= 15 * max(map(len, pair)))
        for pair in pairs
    ]
    pairs_df = create_df(spark, "x string, y string", pairs)
    assert_rows_equal(pairs_df.selectExpr("*", is_edit_similar("x", "y", 85)), expected)


def test_near_duplicate_cluster_needs_few_comparisons_per_line(spark, monkeypatch):
    # Synthetic variants: all are similar to the original, but few are similar to each other.
    rng = random.Random(2)
    base_words = words("family", 60)
    lines = [" ".join(base_words)]
    for _ in range(300):
        edit_positions = rng.sample(range(60), 6)
        lines.append(
            " ".join(
                "q" * len(w) if n in edit_positions else w
                for n, w in enumerate(base_words)
            )
        )
    comparisons = spark.sparkContext.accumulator(0)
    original_linked = line_dedup._linked
    spark.udf.register(
        "counted", lambda one, other: comparisons.add(1) or True, "boolean"
    )
    counting_sql = "counted(text, other_text) = ({})"
    monkeypatch.setattr(
        line_dedup,
        "_linked",
        lambda *limits: counting_sql.format(original_linked(*limits)),
    )
    result_df = dedupe_lines(create_documents_df(spark, enumerate(lines)))
    assert_rows_equal(
        result_df.filter("text != ''").select("doc_id", "text"), [(0, lines[0])]
    )
    assert 300 <= comparisons.value < 5 * 300


def test_broadcast_tables_have_bigint_keys_and_no_string_columns(spark, broadcasts):
    line = generate_text("kept", 40)
    result_df = dedupe_lines(
        create_documents_df(spark, enumerate([line, f"{line} too", f"and {line}"]))
    )
    assert_rows_equal(result_df.select("doc_id", "text"), [(0, line), (1, ""), (2, "")])
    assert {key_type for key_type, *_ in broadcasts} == {"bigint"}
    assert not any("string" in column_types for column_types in broadcasts)


def test_candidate_generation_avoids_auto_broadcast(spark, monkeypatch):
    plans, original_settled = [], line_dedup.settled

    def record_plan(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_settled(df)

    monkeypatch.setattr(line_dedup, "settled", record_plan)
    line = generate_text("kept", 40)
    result_df = dedupe_lines(
        create_documents_df(spark, enumerate([line, f"{line} too"]))
    )
    assert_rows_equal(result_df.select("doc_id", "text"), [(0, line), (1, "")])
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_prefix_and_suffix_prefilter_does_not_change_results(spark):
    # Synthetic pairs: a shared passage with random prefixes and suffixes that put the
    # edit distance near the threshold.
    rng = random.Random(3)

    def add_random_padding(passage: str, prefix_len: int, suffix_len: int) -> str:
        prefix, suffix = (
            rng.choices("abcdé😀 ", k=n + rng.randrange(8))
            for n in (prefix_len, suffix_len)
        )
        return "".join([*prefix, passage, *suffix])

    specs = [(size, rng.randrange(size // 3 + 1)) for size in [0, 20, 90, 250] * 100]
    specs = [
        (generate_text(n, 80)[:size], n, rng.choice([0, n // 2, n]))
        for size, n in specs
    ]
    pairs = [
        (
            add_random_padding(text, split, n - split),
            add_random_padding(text, split, n - split),
        )
        for text, n, split in specs
    ]
    expected = [
        (
            x,
            y,
            x == y or bool(y) and 100 * edit_distance(x, y) <= 15 * max(len(x), len(y)),
        )
        for x, y in pairs
    ]
    assert 50 < sum(is_similar for *_, is_similar in expected) < 350
    pairs_df = create_df(spark, "x string, y string", pairs)
    assert_rows_equal(
        pairs_df.selectExpr("*", is_edit_similar_prefiltered("x", "y", 85)), expected
    )


def test_plan_avoids_per_word_regex_and_groups_ngrams_by_two_keys(spark, monkeypatch):
    plans, original_settled = [], line_dedup.settled

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_settled(df)

    monkeypatch.setattr(line_dedup, "settled", record_plan)
    line = generate_text("kept", 40)
    result_df = dedupe_lines(
        create_documents_df(spark, enumerate([line, f"{line} too"]))
    )
    assert_rows_equal(result_df.select("doc_id", "text"), [(0, line), (1, "")])
    grouping_keys = re.findall(
        r"keys=\[([^]]*)], functions=\[partial_min\(+hash", "".join(plans)
    )
    assert [len(keys.split(",")) for keys in grouping_keys] == [2]
    assert not any("regexp_extract_all" in plan for plan in plans)
