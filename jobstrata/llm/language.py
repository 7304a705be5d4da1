"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Spark counts the character 4-grams of all training texts and estimates every order from them. Each language's
model is then a pair of sorted hash arrays. A text is assigned the language with the lowest cross-entropy per
character, and is rejected if that cross-entropy is unusually high compared with the language's held-out texts.

N-grams are never pruned. Small models are broadcast. Larger ones stay in a table, from which each block of
texts fetches the rows that it needs; both strategies give the same results.

An n-gram is packed into a 64-bit integer of 16-bit symbols, with the last symbol in the lowest bits. No symbol
is 0, so n-grams of different orders never collide.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobstrata.llm.arrays import lengths_to_offsets, find_sorted, mix64, segment_sums
from jobstrata.llm.batches import (
    Columns,
    with_kernel_columns,
    map_batches,
    slice_batches,
)
from jobstrata.llm.draws import uniform
from jobstrata.llm.texts import to_code_points, to_strings
from jobstrata.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
DISCOUNT = 0.75
MAX_LANGUAGES = 1_000
CALIBRATION_SHARE = 0.1
MIN_TEXTS_TO_CALIBRATE = 100
MAX_BROADCAST_NGRAMS = 2_000_000
BLOCK_BYTES = 2**22
_LANGUAGES_PER_BLOCK = 8
_ROW_BYTES = 64
_SYMBOL_BITS = 16
_BOUNDARY_SYMBOL = ord(" ")
_QUANTILE_LEVELS = np.linspace(0, 1, 201)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, typicality double"
)


@dataclass(frozen=True)
class HashedValues:
    """A lookup table from n-gram to numeric value, sorted by n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: pd.Series, values: pd.Series) -> "HashedValues":
        """Build the lookup table from the n-grams with a non-null value."""
        ngrams = ngrams[values.notna()]
        values = values.dropna()
        hashes, first_indices = np.unique(
            mix64(ngrams.to_numpy().view(np.uint64)), return_index=True
        )
        return cls(hashes, values.to_numpy()[first_indices])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or `default` if it is missing."""
        found, indices = find_sorted(self.hashes, hashes)
        values = np.full(len(hashes), default)
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class CharacterModel:
    """P(symbol | context) = shares[context + symbol] + backoffs[context] * P(symbol | shorter context)."""

    shares: HashedValues
    backoffs: HashedValues


@dataclass(frozen=True)
class LanguageIdentifier:
    """In-memory language identifier with a character model and held-out cross-entropy quantiles per language."""

    models: dict[str, CharacterModel]
    held_out_entropies: dict[str, list[float]] = field(default_factory=dict)

    @classmethod
    def of(cls, estimates: pa.Table) -> "LanguageIdentifier":
        """Build one character model per language from a table of probability estimates."""
        return cls(
            {
                lang: CharacterModel(
                    HashedValues.of(rows.gram, rows.share),
                    HashedValues.of(rows.gram, rows.backoff),
                )
                for lang, rows in estimates.to_pandas().groupby("lang")
            }
        )

    def identify(
        self, docs: DataFrame, reject_below: float = 0.01, text: str = "text"
    ) -> DataFrame:
        """Predict each row's language from its full text alone, adding or replacing these columns.

        - `lang_pred`: the language with the lowest cross-entropy; ties go to the first by name.
        - `score`: its posterior probability under a uniform prior over the trained languages.
        - `cross_entropy`: in bits per character.
        - `typicality`: the fraction of that language's held-out texts with higher cross-entropy; null if uncalibrated.
        - `rejected`: whether that fraction is below `reject_below`, as expected for a language unseen in training.

        Null texts, texts without a letter, and all texts if there are no models, are `und` with score 0 and
        rejected. Rows are scored independently, so duplicates get the same result. Empty input gives empty output.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast(self)
        return _flag_rejected(
            with_kernel_columns(
                docs,
                lambda texts: broadcast.value._judge(texts),
                _PREDICTION_SCHEMA,
                text,
            ),
            reject_below,
        )

    def bits(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the negative log2 probability of each n-gram's last symbol given its context."""
        orders = []
        for order in range(NGRAM_ORDER, 0, -1):
            context_indices, contexts = pd.factorize(ngrams >> _SYMBOL_BITS)
            suffix_indices, suffixes = pd.factorize(ngrams & _ngram_mask(order - 1))
            orders.append(
                (mix64(ngrams), mix64(contexts), context_indices, suffix_indices)
            )
            ngrams = suffixes
        for model in self.models.values():
            probabilities = np.full(1, 2.0**-_SYMBOL_BITS)
            for hashes, contexts, context_indices, suffix_indices in reversed(orders):
                backoffs = model.backoffs.get(contexts, 1.0)[context_indices]
                probabilities = (
                    model.shares.get(hashes, 0.0)
                    + backoffs * probabilities[suffix_indices]
                )
            yield -np.log2(probabilities)

    def _judge(self, texts: pa.Array) -> Columns:
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, None)]
        values = to_strings(texts)
        no_letters = np.array([not any(map(str.isalpha, value)) for value in values])
        ngrams, offsets = character_ngrams(values)
        ngram_indices, unique_ngrams = pd.factorize(ngrams)
        total_bits = np.array(
            [
                segment_sums(bits[ngram_indices], offsets)
                for bits in self.bits(unique_ngrams)
            ]
        )
        best_langs = np.array(list(self.models), object)[total_bits.argmin(axis=0)]
        min_bits = total_bits.min(axis=0)
        posterior = 1 / np.exp2(min_bits - total_bits).sum(axis=0)
        entropy = min_bits / np.maximum(np.diff(offsets), 1)
        typicality = np.full(len(texts), np.nan)
        for lang, quantiles in self.held_out_entropies.items():
            typicality[best_langs == lang] = 1 - np.interp(
                entropy[best_langs == lang], quantiles, _QUANTILE_LEVELS
            )
        return [
            np.where(no_letters, UNDETERMINED, best_langs),
            np.where(no_letters, 0.0, posterior),
            pa.array(entropy, mask=no_letters),
            pa.array(typicality, mask=no_letters | np.isnan(typicality)),
        ]


@dataclass(frozen=True)
class StoredLanguageIdentifier:
    """Language identifier for models of any size, backed by a distributed `estimates` table that is never collected."""

    estimates: DataFrame
    languages: int
    held_out_entropies: dict[str, list[float]] = field(default_factory=dict)

    def identify(
        self, docs: DataFrame, reject_below: float = 0.01, text: str = "text"
    ) -> DataFrame:
        """Return the same rows as `LanguageIdentifier.identify`, in no guaranteed order.

        Each block of texts is joined to the estimates for its own n-grams and contexts, which are all that scoring
        needs. `docs` is read three times: materialize it if it is expensive or nondeterministic.
        """
        text_or_empty = F.coalesce(text, F.lit(""))
        entropies = self.held_out_entropies
        schema = StructType.fromDDL(f"_digest binary, {_PREDICTION_SCHEMA}")
        arrow_schema = to_arrow_schema(schema)
        prediction_columns = schema.names[1:]

        def score_block(texts: pa.Table, estimates: pa.Table) -> pa.Table:
            identifier = replace(
                LanguageIdentifier.of(estimates), held_out_entropies=entropies
            )
            parts = (
                [rows["_digest"], *identifier._judge(rows["text"])]
                for rows in slice_batches(texts.to_batches())
            )
            return pa.Table.from_batches(
                [pa.record_batch(columns, schema=arrow_schema) for columns in parts],
                arrow_schema,
            )

        blocks = self._blocks(docs.select(text_or_empty.alias("text")))
        required_ngrams = blocks.groupBy("block").applyInArrow(
            _required_ngrams, "block bigint, gram bigint"
        )
        estimates_by_block = required_ngrams.join(
            self.estimates.hint("merge"), "gram"
        ).groupBy("block")
        texts_by_block = blocks.withColumn("_digest", _digest("text")).groupBy("block")
        predictions = materialize(
            texts_by_block.cogroup(estimates_by_block).applyInArrow(score_block, schema)
        )

        # Both join sides come straight from a shuffle, so AQE can split partitions skewed by a heavily duplicated text.
        predictions = predictions.select(
            "_digest", F.struct(*prediction_columns).alias("_judged")
        )
        joined = docs.withColumn("_digest", _digest(text_or_empty)).join(
            predictions.hint("merge"), "_digest", "left"
        )
        joined = joined.withColumns(
            {name: F.col("_judged")[name] for name in prediction_columns}
        )
        return _flag_rejected(joined.drop("_digest", "_judged"), reject_below)

    def _blocks(self, texts: DataFrame) -> DataFrame:
        """Deduplicate `text` and assign each to a `block` by hash.

        A block fetches estimates for every language, so blocks are smaller when there are many languages.
        """
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        num_blocks = (
            total_bytes
            * max(self.languages, _LANGUAGES_PER_BLOCK)
            // (BLOCK_BYTES * _LANGUAGES_PER_BLOCK)
            + 1
        )
        num_partitions = max(
            num_blocks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        batch_deduped = map_batches(
            texts,
            lambda batches: ([batch["text"].unique()] for batch in batches),
            "text string",
        )
        bucketed = batch_deduped.withColumn(
            "block", F.pmod(F.xxhash64("text"), F.lit(num_blocks))
        )
        return bucketed.repartition(num_partitions, "block").distinct()


def fit_languages(
    docs: DataFrame,
    broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    text: str = "text",
    label: str = "lang",
) -> LanguageIdentifier | StoredLanguageIdentifier:
    """Train a language identifier on every row that has a label and at least one letter.

    Duplicate rows each count, and other columns are ignored. A language with at least `MIN_TEXTS_TO_CALIBRATE`
    distinct texts holds out a tenth of them to calibrate rejection. Models with more than `broadcast_ngrams`
    n-grams in total stay in a table, which affects inference cost but not results. Raises ValueError if there are
    more than `MAX_LANGUAGES` labels.
    """
    labelled = docs.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    ).dropna()
    labelled = labelled.where(F.col("text").rlike(r"\p{L}"))
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} holds more than {MAX_LANGUAGES} languages")
    calibration_langs = [
        lang for lang, num_texts in text_counts if num_texts >= MIN_TEXTS_TO_CALIBRATE
    ]
    is_held_out = F.col("lang").isin(calibration_langs) & (
        uniform("calibration", 0, "text") < CALIBRATION_SHARE
    )

    counts = _adjusted_counts(labelled.where(~is_held_out))
    if counts.count() <= broadcast_ngrams:
        identifier = LanguageIdentifier.of(_estimate_probabilities(counts).toArrow())
    else:
        identifier = StoredLanguageIdentifier(
            materialize(_estimate_probabilities(counts)), len(text_counts)
        )
    predictions = identifier.identify(labelled.where(is_held_out))
    entropy_if_correct = F.when(
        F.col("lang_pred") == F.col("lang"), F.col("cross_entropy")
    )
    quantiles = predictions.groupBy("lang").agg(
        F.percentile_approx(entropy_if_correct, _QUANTILE_LEVELS.tolist()).alias(
            "entropies"
        )
    )
    return replace(identifier, held_out_entropies=dict(quantiles.dropna().collect()))


def character_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and the offsets of each text.

    Symbols are lower-cased letters and marks. Each run of other characters, and each end of a text, becomes a
    single boundary symbol.
    """
    code_points, offsets = to_code_points([f"{text} " for text in texts])
    symbols = _symbol_table().take(code_points)
    keep_mask = symbols != _BOUNDARY_SYMBOL
    keep_mask[1:] |= symbols[:-1] != _BOUNDARY_SYMBOL
    symbols = symbols[keep_mask]
    offsets = lengths_to_offsets(segment_sums(keep_mask, offsets, np.int32))
    window = np.full((len(symbols), NGRAM_ORDER), _BOUNDARY_SYMBOL, "<u2")
    for lag in range(NGRAM_ORDER):
        window[lag:, lag] = symbols[: max(len(symbols) - lag, 0)]
    for position in range(NGRAM_ORDER - 1):
        window[offsets[:-1][np.diff(offsets) > position] + position, position + 1 :] = (
            _BOUNDARY_SYMBOL
        )
    return window.view("<u8").ravel(), offsets


def _adjusted_counts(labelled: DataFrame) -> DataFrame:
    """Compute the Kneser-Ney `count` per `lang` and `gram`, for all orders.

    Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    """
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram bigint, seen bigint"
    )
    counts_by_order = [
        materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("count"))
        )
    ]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        by_suffix = counts_by_order[-1].groupBy(
            "lang", F.col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        )
        counts_by_order.append(by_suffix.agg(F.count("*").alias("count")))
    return materialize(reduce(lambda acc, df: acc.union(df), counts_by_order))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        for lang in pd.unique(languages):
            partial_counts = []
            for rows in slice_batches([batch.filter(languages == lang)]):
                ngrams, counts = np.unique(
                    character_ngrams(to_strings(rows["text"]))[0], return_counts=True
                )
                partial_counts.append(pd.Series(counts, ngrams.view(np.int64)))
            totals = pd.concat(partial_counts).groupby(level=0, sort=False).sum()
            yield [
                pa.repeat(lang, len(totals)),
                totals.index.to_numpy(),
                totals.to_numpy(),
            ]


def _estimate_probabilities(counts: DataFrame) -> DataFrame:
    """Compute, per `lang` and `gram`, its discounted probability (`share`) and its `backoff` weight as a context.

    Either is null where the n-gram was never seen in that role. The empty context is encoded as 0.
    """
    context = F.shiftrightunsigned("gram", _SYMBOL_BITS)
    probability = (F.col("count") - DISCOUNT) / F.sum("count").over(
        Window.partitionBy("lang", context)
    )
    backoff = DISCOUNT * F.count("*") / F.sum("count")
    backoffs = counts.groupBy("lang", context.alias("gram")).agg(
        backoff.alias("backoff")
    )
    return counts.select("lang", "gram", probability.alias("share")).join(
        backoffs, ["lang", "gram"], "full"
    )


def _required_ngrams(block: pa.Table) -> pa.Table:
    """Return the distinct n-grams and contexts, of every order, needed to score a block's texts."""
    parts = [
        pd.unique(character_ngrams(to_strings(rows["text"]))[0])
        for rows in slice_batches(block.to_batches())
    ]
    max_order_ngrams = pd.unique(np.concatenate(parts))
    ngrams = np.concatenate(
        [
            pd.unique(max_order_ngrams & _ngram_mask(order))
            for order in range(1, NGRAM_ORDER + 1)
        ]
    )
    required = pd.unique(np.concatenate([ngrams, ngrams >> _SYMBOL_BITS]))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(required)),
            "gram": required.view(np.int64),
        }
    )


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _flag_rejected(predictions: DataFrame, reject_below: float) -> DataFrame:
    is_rejected = F.coalesce(
        F.col("typicality") < reject_below, F.col("cross_entropy").isNull()
    )
    return predictions.withColumn("rejected", is_rejected)


def _ngram_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


@cache
def _symbol_table() -> np.ndarray:
    """Map each code point to its symbol. Letters beyond 16 bits share the surrogate and private-use codes."""
    table = np.full(sys.maxunicode + 1, _BOUNDARY_SYMBOL, np.uint16)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = lower if lower <= 0xFFFF else 0xD800 + lower % 0x2100
    return table
