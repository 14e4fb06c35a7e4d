"""SQL predicates that check whether two texts are within an edit distance threshold.

Levenshtein distance takes quadratic time, so a linear-time upper bound is tried first. If that is
inconclusive, only the parts where the texts differ are compared. The result is exact either way.
"""

# Number of upcoming words in the other text to search for a match.
_LOOKAHEAD = 4
# The prefilter compares prefixes and suffixes of this many characters, plus two per edit of slack.
_END_CHARACTERS = 24


def is_edit_similar(left: str, right: str, percent: int) -> str:
    """Build a SQL predicate that checks for an edit similarity of at least ``percent``.

    It is true if the edit distance is at most ``100 - percent`` percent of the longer text's
    length. ``left`` and ``right`` are SQL expressions for words joined by single spaces.
    """
    pair = f"""named_struct(
        'one', split({left}, ' '), 'other', split({right}, ' '),
        'surplus', abs(length({left}) - length({right})),
        'allowed', int(greatest(length({left}), length({right})) * {100 - percent}L div 100))"""
    prefix_length = _common_prefix_length("pair.one", "pair.other")
    suffix_length = _common_prefix_length("reverse(pair.one)", "reverse(pair.other)")
    suffix_length = (
        f"least({suffix_length}, size(pair.one) - head, size(pair.other) - head)"
    )
    exact_check = f"levenshtein({_middle_text('pair.one')}, {_middle_text('pair.other')}, pair.allowed) >= 0"
    predicate = f"""CASE
        WHEN pair.surplus > pair.allowed THEN false
        WHEN {_greedy_edits("pair.one", "pair.other")} <= pair.allowed THEN true
        ELSE {_bind_once("head", prefix_length, _bind_once("tail", suffix_length, exact_check))}
    END"""
    return _bind_once("pair", pair, predicate)


def is_edit_similar_prefiltered(left: str, right: str, percent: int) -> str:
    """Build an equivalent of ``is_edit_similar`` that is cheaper when most pairs do not match.

    Trimming the same number of characters from both texts never increases their distance, so the
    full comparison can be skipped if the prefixes or suffixes alone exceed the threshold.
    """
    max_edits = (
        f"int(greatest(length({left}), length({right})) * {100 - percent}L div 100)"
    )
    slack = f"allowed - abs(length({left}) - length({right}))"
    trim_length = (
        f"least(length({left}), length({right})) - 2 * spare - {_END_CHARACTERS}"
    )

    def build_distance_check(template: str) -> str:
        return f"levenshtein({template.format(left)}, {template.format(right)}, allowed) >= 0"

    prefix_check = build_distance_check("left({0}, length({0}) - cut)")
    suffix_check = build_distance_check("substr({}, cut + 1)")
    prefilter = _bind_once(
        "cut", trim_length, f"cut <= 0 OR {prefix_check} AND {suffix_check}"
    )
    predicate = f"spare >= 0 AND {prefilter} AND {build_distance_check('{}')}"
    return _bind_once("allowed", max_edits, _bind_once("spare", slack, predicate))


def _bind_once(name: str, value: str, condition: str) -> str:
    """Bind ``value`` to ``name`` within ``condition`` so that it is evaluated only once."""
    return f"exists(array({value}), {name} -> {condition})"


def _greedy_edits(left_words: str, right_words: str) -> str:
    """Build an edit distance upper bound by matching words left to right and replacing the gaps."""

    def build_state(position: str, unmatched: str, edits: str) -> str:
        return f"named_struct('place', {position}, 'unmatched', {unmatched}, 'edits', {edits})"

    def count_edits(num_skipped: int | str) -> str:
        skipped_text = f"array_join(slice({right_words}, done.place + 1, {num_skipped}) || array(''), ' ')"
        return f"done.edits + greatest(done.unmatched, {f'length({skipped_text})' if num_skipped else 0})"

    match_clauses = " ".join(
        f"WHEN word = get({right_words}, done.place + {offset}) "
        f"THEN {build_state(f'done.place + {offset + 1}', '0', count_edits(offset))}"
        for offset in range(_LOOKAHEAD)
    )
    unmatched_state = build_state(
        "done.place", "done.unmatched + length(word) + 1", "done.edits"
    )
    merge_expr = f"(done, word) -> CASE {match_clauses} ELSE {unmatched_state} END"
    return f"aggregate({left_words}, {build_state('0', '0', '0')}, {merge_expr}, done -> {count_edits(f'size({right_words})')})"


def _common_prefix_length(left_words: str, right_words: str) -> str:
    """Build SQL for the common prefix length of two word arrays, which must not be equal."""
    return f"int(array_position(zip_with({left_words}, {right_words}, (a, b) -> a <=> b), false) - 1)"


def _middle_text(words: str) -> str:
    """Build SQL that joins the words between ``head`` and ``tail``, each with a trailing space."""
    return f"array_join(slice({words}, head + 1, size({words}) - head - tail) || array(''), ' ')"
