"""Normalization of company names into canonical match keys."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
)

from flightlake.functions import ColumnOrName, as_column

# Maps words in company names to their standard abbreviations.
ABBREVIATIONS = {
    "company": "co",
    "corporation": "corp",
    "incorporated": "inc",
    "limited": "ltd",
}

# Legal-form suffixes as they appear in a normalized key.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "corp",
    "gmbh",
    "inc",
    "llc",
    "ltd",
    "plc",
    "sa",
    "sarl",
    "srl",
)

# Maps each accented lowercase Latin letter to its base letter.
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}

# A care-of (c/o) clause, which gives a mailing address rather than the owner.
_CARE_OF_PATTERN = r"(?U)\bc[/\\]o\b[^;]*+"
# The suffix of a company's numbered investment vehicle, e.g. "fund 2".
_FUND_SUFFIX_PATTERN = r" (?:fund|series) \d+\z"


def company_key(name: ColumnOrName) -> Column:
    """Normalize a company name so that formatting variants share the same key.

    Ignores case, accents, punctuation, whitespace, care-of clauses and numbered fund suffixes, and
    applies ``ABBREVIATIONS``. Semicolon-separated co-owners are deduplicated and sorted. Falls back
    to the original name if the key would be empty.
    """
    name = as_column(name)
    text = translate(
        lower(name), "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    rules = [
        (r"(?U)\A\s+|[\p{InCombiningDiacriticalMarks}.'’]", ""),
        (_CARE_OF_PATTERN, ""),
        ("&", " and "),
        (r"[^\p{L}\p{M}\p{N};]+", " "),
        *[
            (rf"\b{word}\b", abbreviation)
            for word, abbreviation in ABBREVIATIONS.items()
        ],
    ]
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    owners = split(text, ";")
    owner_keys = transform(
        owners, lambda owner: regexp_replace(trim(owner), _FUND_SUFFIX_PATTERN, "")
    )
    key = array_join(array_sort(array_distinct(array_remove(owner_keys, ""))), ";")
    return coalesce(nullif(key, lit("")), name)


def strip_legal_form(key: ColumnOrName) -> Column:
    """Remove trailing ``LEGAL_FORMS`` from a ``company_key``."""
    return regexp_replace(key, rf"(?: (?:{'|'.join(LEGAL_FORMS)}))+\z", "")
