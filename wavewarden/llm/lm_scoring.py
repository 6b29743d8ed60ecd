"""Document scoring with a hidden Markov language model trained on the corpus itself.

States emit *symbols*. Each frequent word has a dedicated symbol. Every other word is hashed into a
class by its last two bytes, and its probability within that class comes from its exact corpus count
with add-one smoothing:

    P(word | state) = P(symbol | state) * P(word | symbol)

This models the full vocabulary, which grows with the corpus, while keeping the broadcast size
bounded. Counts of common words are broadcast; the rest are looked up with a join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from wavewarden.llm import hmm
from wavewarden.llm.batches import (
    lengths_to_offsets,
    broadcast_model,
    get_bytes_and_offsets,
    map_batches,
)
from wavewarden.llm.corpus import stage_to_scratch, text_or_empty

_N_WORD_CLASSES = 1021
_MIN_SYMBOL_COUNT = 5
_MAX_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters. `symbol_words` caps word symbols; `common_words` caps broadcast counts."""

    n_states: int = 8
    iterations: int = 5
    symbol_words: int = 16_384
    common_words: int = 262_144
    seed: int = 0

    def __post_init__(self):
        if self.symbol_words + _N_WORD_CLASSES > np.iinfo(hmm.SYMBOL_DTYPE).max:
            raise ValueError("too many symbol_words for two-byte symbols")


@dataclass(frozen=True)
class Lexicon:
    """The bounded part of a vocabulary. Symbol ids cover the classes first, then the top `words`.

    `words` holds the common words by descending count. Per symbol, `symbol_counts` is the token
    count and `symbol_shares` is the smoothing denominator: the sum of count + 1 over its words,
    including one unknown word per class.
    """

    words: pa.Array
    counts: np.ndarray
    symbol_counts: np.ndarray
    symbol_shares: np.ndarray
    n_distinct: int

    @classmethod
    def of(cls, vocabulary: DataFrame, settings: ModelSettings) -> "Lexicon":
        common = _common_words(vocabulary, settings.common_words)
        words = common["word"].combine_chunks()
        counts = common["count"].to_numpy()
        top_counts = counts[counts >= _MIN_SYMBOL_COUNT][: settings.symbol_words]
        class_totals = (
            vocabulary.groupBy("class").agg(F.sum("count"), count("*")).toArrow()
        )
        classes, n_tokens, n_words = (
            column.to_numpy() for column in class_totals.columns
        )
        top_classes = common["class"].to_numpy()[: len(top_counts)]
        n_tokens = np.bincount(classes, n_tokens, _N_WORD_CLASSES) - np.bincount(
            top_classes, top_counts, _N_WORD_CLASSES
        )
        class_sizes = np.bincount(classes, n_words, _N_WORD_CLASSES) - np.bincount(
            top_classes, None, _N_WORD_CLASSES
        )
        denominators = np.concatenate([n_tokens + class_sizes + 1, top_counts + 1])
        return cls(
            words,
            counts,
            np.concatenate([n_tokens, top_counts]),
            denominators,
            int(n_words.sum()),
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol id and count. The count is zero for words not in the lexicon."""
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        has_symbol = _N_WORD_CLASSES + rank < len(self.symbol_counts)
        symbols = np.where(has_symbol, _N_WORD_CLASSES + rank, _word_classes(words))
        return symbols, np.append(self.counts, 0)[rank]


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on rows where `held_out` is false or null, then score the full text of every row.

    Tokens are the words, with A-Z lowercased, plus one end token. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10 probabilities:
    `base_score` from a unigram model with add-one smoothing, and `score` from the HMM.

    Each row is a separate sequence regardless of its id; other columns are ignored. Null or empty
    text yields only the end token. If there are no training rows, every token is unknown.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty("text").alias("text"),
    )
    vocabulary = stage_to_scratch(count_words(texts.filter("NOT held_out")))
    lexicon = Lexicon.of(vocabulary, settings)
    encoded = stage_to_scratch(
        _encode(texts, lexicon).withColumn("row", monotonically_increasing_id())
    )
    initial_model = hmm.Hmm.seeded(
        lexicon.symbol_counts, settings.n_states, settings.seed
    )
    model = hmm.fit(encoded.filter("NOT held_out"), initial_model, settings.iterations)

    # Common words never reach this join, which avoids skew from hot keys.
    rare_stats = stage_to_scratch(
        encoded.select("row", explode("rare_words").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(expr("count(*) AS n_rare"), expr("sum(log10(count + 1)) AS rare_weight"))
    )
    train_tokens = int(lexicon.symbol_counts.sum())
    weight_sql = "common_weight + coalesce(rare_weight, 0)"
    scored = _with_likelihood(encoded.drop("rare_words"), model).join(
        rare_stats, "row", "left"
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_common + coalesce(n_rare, 0) AS n_known",
        f"{train_tokens}L AS train_tokens",
        f"{weight_sql} - n_tokens * log10({train_tokens + lexicon.n_distinct + 1}D) AS base_score",
        f"likelihood + {weight_sql} - share_weight AS score",
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return `word`, `class` and `count` per distinct token. The end token is the empty string."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, counts = _tokenize(batch["text"]).flatten().value_counts().flatten()
        return {"word": words, "class": _word_classes(words), "count": counts}

    partial_counts = map_batches(
        docs.select("text"), count_batch, "word string, class int, count long"
    )
    return partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, appending a space to produce the empty end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.binary_join_element_wise(trimmed, "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _word_classes(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    lengths = np.diff(offsets)
    last_byte = padded[offsets[1:] + 1] * (lengths > 0)
    prev_byte = padded[offsets[1:]] * (lengths > 1)
    return (prev_byte.astype(np.int32) * 131 + last_byte) % _N_WORD_CLASSES


def _common_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short words, without sorting the vocabulary."""
    short_words = vocabulary.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    banded = short_words.withColumn("band", floor(8 * log2("count")))
    histogram = (
        banded.groupBy("band").count().toArrow().sort_by([("band", "descending")])
    )
    top_bands = histogram["band"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    common = banded.filter(col("band").isin(top_bands.tolist())).toArrow()
    return common.sort_by([("count", "descending"), ("word", "ascending")])


def _encode(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as symbols, with its summed log weights and out-of-lexicon words."""
    get_lexicon = broadcast_model(texts.sparkSession, lexicon)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        lexicon = get_lexicon()
        tokens = _tokenize(batch["text"])
        words = tokens.flatten()
        lengths = tokens.value_lengths().to_numpy()
        symbols, counts = lexicon.look_up(words)
        offsets = lengths_to_offsets(lengths)
        is_rare = counts == 0
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[offsets], words.filter(is_rare)
        )
        return {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "symbols": hmm.pack(symbols, lengths),
            "rare_words": rare_words,
            "n_tokens": lengths,
            "n_common": lengths - rare_words.value_lengths().to_numpy(),
            "common_weight": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            "share_weight": np.add.reduceat(
                np.log10(lexicon.symbol_shares)[symbols], offsets[:-1]
            ),
        }

    schema = """doc_id long, held_out boolean, symbols binary, rare_words array<string>,
        n_tokens long, n_common long, common_weight double, share_weight double"""
    return map_batches(texts, encode_batch, schema)


def _with_likelihood(encoded: DataFrame, model: hmm.Hmm) -> DataFrame:
    get_model = broadcast_model(encoded.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        likelihoods = get_model().log10_likelihoods(*hmm.unpack(batch["symbols"]))
        return batch.append_column("likelihood", pa.array(likelihoods))

    schema = f"{encoded.drop('symbols').schema.toDDL()}, likelihood double"
    return map_batches(encoded, score_batch, schema)
