"""A hidden Markov language model over the full vocabulary of a corpus.

Each text is tokenised into words, with A-Z lowercased, followed by an end token. States emit
symbols, and symbols emit tokens. The end token and the most frequent words have dedicated symbols.
Other words share one symbol per suffix class, within which a word's probability is proportional to
its count plus 0.5 (unseen words have count 0). This keeps the HMM at a fixed size, while the counts
for the full vocabulary stay in a table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    octet_length,
    zeroifnull,
)

from flightlake.llm.arrays import (
    chunk_batches,
    from_binary,
    mixed,
    list_offsets,
    segment_sums,
    to_binary,
    to_lists,
    append_to_lists,
)
from flightlake.llm.documents import (
    wrap_with_key,
    select_keyed_texts,
    or_empty,
    settled,
)
from flightlake.llm.hidden_markov import SYMBOL_TYPE, HiddenMarkovModel, baum_welch
from flightlake.llm.words import Words, split_words
from flightlake.operators.joins import salted_join

SMOOTHING = 0.5

# Symbol ids are assigned in order: suffix classes, the end token, then dedicated word symbols.
_SUFFIX_CLASSES = 2048
_END_SYMBOL = _SUFFIX_CLASSES
_SUFFIX_BYTES = 3
# Longer words are excluded from the lexicon to bound its size.
_LEXICON_WORD_BYTES = 64
# Word counts are pre-aggregated over chunks of this size before the shuffle.
_WORD_COUNT_CHUNK_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Lexicon:
    """Top words and their counts, most frequent first. The first ``own`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int

    def with_symbols(self) -> "Lexicon":
        """Return a lexicon containing only the words with dedicated symbols."""
        return Lexicon(
            self.words.take(np.arange(self.own)), self.counts[: self.own], self.own
        )

    def ranks(self, words: Words) -> np.ndarray:
        """Return each distinct word's lexicon index, or the lexicon size if it is missing."""
        return (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )

    def symbols(self, words: Words, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ids of all tokens and the sequence length of each text."""
        symbols = np.where(
            ranks < self.own, _END_SYMBOL + 1 + ranks, _suffix_classes(words.distinct)
        )
        return append_to_lists(
            symbols.astype(SYMBOL_TYPE)[words.codes], words.lengths, _END_SYMBOL
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM and its corpus statistics.

    ``vocabulary`` holds every ``word`` and its ``count``; ``masses`` holds smoothed symbol totals.
    """

    chain: HiddenMarkovModel
    lexicon: Lexicon
    masses: np.ndarray
    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    own_symbols: int = 4096,
    lexicon_words: int = 2**19,
    seed: int = 0,
) -> LanguageModel:
    """Count words, then run ``iterations`` rounds of Baum-Welch over the full corpus.

    Up to ``lexicon_words`` counts are sent to every task and the rest are joined, which affects the
    cost of scoring but not the scores. Null text is treated as empty, and duplicate rows are
    counted each time they occur. Empty input produces an untrained model.
    """
    if own_symbols > min(lexicon_words, np.iinfo(SYMBOL_TYPE).max - _END_SYMBOL):
        raise ValueError(f"{own_symbols} symbols do not fit the lexicon and 16 bits")
    texts = docs.select(or_empty("text").alias("text"))
    vocabulary = settled(
        texts.mapInArrow(_count_words, "word string, ending int, count long")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(vocabulary, lexicon_words, own_symbols)
    tokens_per_class = np.zeros(_SUFFIX_CLASSES, int)
    words_per_class = np.zeros(_SUFFIX_CLASSES, int)
    num_texts = texts.count()
    for row in vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).collect():
        tokens_per_class[row.ending], words_per_class[row.ending] = row[1:]

    symbol_lexicon = lexicon.with_symbols()
    dedicated_mass = np.bincount(
        _suffix_classes(symbol_lexicon.words),
        symbol_lexicon.counts + SMOOTHING,
        _SUFFIX_CLASSES,
    )
    masses = (
        np.hstack(
            [
                tokens_per_class + SMOOTHING * words_per_class - dedicated_mass,
                num_texts,
                symbol_lexicon.counts,
            ]
        )
        + SMOOTHING
    )
    sequences = settled(
        texts.mapInArrow(partial(_symbol_sequences, symbol_lexicon), "symbols binary")
    )
    chain = baum_welch(sequences, masses / masses.sum(), states, iterations, seed)
    num_tokens = int(tokens_per_class.sum()) + num_texts
    num_distinct_tokens = int(words_per_class.sum()) + min(num_texts, 1)
    return LanguageModel(
        chain, lexicon, masses, vocabulary, num_texts, num_tokens, num_distinct_tokens
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 likelihoods for each input row.

    ``score`` is the HMM likelihood from the scaled forward algorithm over the full text.
    ``base_score`` is the smoothed unigram baseline. Null or empty text has only the end token.
    Null and duplicate ids are preserved. Other columns are dropped.
    """
    schema = (
        "key long, doc_id long, n_tokens long, n_known long, "
        "log_counts double, log_chain double, rare array<string>"
    )
    score_partition = partial(
        _score_texts, model.chain, model.lexicon, model.masses, model.texts
    )
    scored_docs = settled(
        select_keyed_texts(wrap_with_key(docs.select("doc_id", "text"))).mapInArrow(
            score_partition, schema
        )
    )
    rare_words = scored_docs.select("key", explode("rare").alias("word"))
    rare_word_counts = salted_join(
        rare_words, model.vocabulary.select("word", "count"), "word", "inner"
    )
    rare_word_totals = rare_word_counts.groupBy("key").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_log_counts"),
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1)))
    return scored_docs.join(rare_word_totals, "key", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_chain")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, limit=_WORD_COUNT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        columns = [
            words.distinct,
            _suffix_classes(words.distinct),
            np.bincount(words.codes),
        ]
        yield pa.record_batch(columns, ["word", "ending", "count"])


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Assign each word a suffix class by hashing its last bytes."""
    data, sizes = from_binary(words, np.uint8)
    end_offsets = list_offsets(sizes)[1:]
    suffixes = np.zeros(len(sizes), np.int64)
    for offset in range(1, _SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | data[end_offsets - np.minimum(offset, sizes)]
    return (mixed(suffixes) % _SUFFIX_CLASSES).astype(np.int32)


def _build_lexicon(
    vocabulary: DataFrame, max_words: int, max_dedicated_symbols: int
) -> Lexicon:
    """Build a lexicon of up to ``max_words`` top words. Ties are included or excluded together."""
    short_words = vocabulary.filter(octet_length("word") <= _LEXICON_WORD_BYTES).select(
        "word", "count"
    )
    count_histogram = short_words.groupBy("count").agg(count("*").alias("words"))
    top_counts = count_histogram.orderBy(desc("count")).limit(max_words + 1).toArrow()
    cumulative_words = np.cumsum(top_counts["words"].to_numpy())
    count_cutoff = int(
        top_counts["count"].to_numpy()[cumulative_words > max_words].max(initial=0)
    )
    frequent_words = short_words.filter(col("count") > count_cutoff).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    num_dedicated_symbols = int(
        cumulative_words[cumulative_words <= max_dedicated_symbols].max(initial=0)
    )
    return Lexicon(
        frequent_words["word"].combine_chunks(),
        frequent_words["count"].to_numpy(),
        num_dedicated_symbols,
    )


def _symbol_sequences(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = split_words(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch(
            {"symbols": to_binary(*lexicon.symbols(words, lexicon.ranks(words)))}
        )


def _score_texts(
    chain: HiddenMarkovModel,
    lexicon: Lexicon,
    masses: np.ndarray,
    ends: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score texts, treating out-of-lexicon words as unseen and listing them in ``rare``."""
    log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)
    log_masses = np.log10(masses)
    for chunk in chunk_batches(batches, limit=_WORD_COUNT_CHUNK_BYTES // 2):
        words = split_words(pc.ascii_lower(chunk["text"]))
        ranks = lexicon.ranks(words)
        symbols, lengths = lexicon.symbols(words, ranks)
        is_rare = (ranks == len(lexicon.words))[words.codes]
        num_rare = segment_sums(is_rare, words.lengths)
        log_count_sums = segment_sums(log_counts[ranks][words.codes], words.lengths)
        symbol_log_likelihoods = chain.log10_likelihood(symbols, lengths)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "n_known": words.lengths - num_rare + min(ends, 1),
                "log_counts": log_count_sums + np.log10(ends + SMOOTHING),
                "log_chain": symbol_log_likelihoods
                - segment_sums(log_masses[symbols], lengths),
                "rare": to_lists(words.distinct.take(words.codes[is_rare]), num_rare),
            }
        )
