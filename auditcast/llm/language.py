"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored on its affixes, character n-grams and frequency level in each language's lexicon. Documents have
a single language label, so training splices spans of their words into synthetic code-switched sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    least,
    length,
    lit,
    log10,
    struct,
    substring,
)

from auditcast.functions.draws import random_index
from auditcast.llm import crf
from auditcast.llm.frames import bounded_sample, checkpoint_to_storage
from auditcast.llm.texts import (
    GOLDEN,
    TokenizedTexts,
    chunks,
    map_texts,
    lengths_to_offsets,
    run_starts,
)
from auditcast.models.descent import init_adam_state, adam_step, split_weights
from auditcast.operators.batches import flat_map_batches, to_vector
from auditcast.runtime import create_small_df

UNDETERMINED = "und"
RESULT_SCHEMA = "struct<lang: string, score: double, segments: array<struct<lang: string, first_word: long, end_word: long>>>"

SLOT_BITS = 16
MAX_NGRAM_LENGTH = 4
# Minimum relative frequency for a word to enter a language's lexicon. Its reciprocal bounds the lexicon size.
MIN_LEXICON_FREQUENCY = 1e-4
# Frequency levels: not in the lexicon, or at least 0.01%, 0.1% or 1% of the language's words.
LEXICON_LEVELS = 4
MAX_LANGUAGES = 256
CHUNK_BYTES_TIMES_LANGUAGES = 24 << 20

EXCERPT_CHARS = 1500
SEQUENCE_WORDS = 32
SEQUENCES_PER_STEP = 48
MEAN_RUN_WORDS = 16
STEPS_PER_LANGUAGE, LEARNING_RATE = 50, 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF: languages, lexicons, one weight per language and feature index, and transition scores."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_levels: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the full text's primary ``lang``, its ``score``, and language ``segments``.

        ``score`` is the expected fraction of words in the primary language. Segments are zero-based, end-exclusive
        ranges of whitespace-delimited words. Returns ``und``, 0 and no segments if the text is null or has no
        letters, or if the model has no languages. Ties go to the language that sorts first.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        chunk_bytes = CHUNK_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
        return map_texts(
            text,
            lambda texts: broadcast_model.value.label(texts),
            RESULT_SCHEMA,
            chunk_bytes,
        )

    def label(self, texts: pa.Array) -> list[tuple]:
        """Compute the :meth:`identify` result for each text in a batch."""
        if not self.languages:
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        tokens = _tokenize_letters(texts)
        words = tokens.without_empty()
        scores = self.scores(words.vocabulary).take(words.codes, axis=0)
        marginals = words.by_text(
            crf.compute_marginals(scores, self.transitions, words.bounds)
        )
        positions = words.by_text(np.flatnonzero(tokens.is_filled()))
        return [
            self._summarise(probs, indices - offset)
            for probs, indices, offset in zip(marginals, positions, tokens.bounds)
        ]

    def scores(self, words: pa.Array) -> np.ndarray:
        """Compute emission scores by summing each word's feature weights per language."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for word_indices, feature_indices in self.features(words):
            for lang_index, weights in enumerate(self.weights):
                scores[:, lang_index] += np.bincount(
                    word_indices, weights.take(feature_indices), len(words)
                )
        return scores

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word indices and feature indices for each feature family."""
        yield from _char_ngram_features(words)
        lexicon_indices = to_vector(pc.index_in(words, self.lexicon).fill_null(-1))
        word_indices = np.flatnonzero(lexicon_indices >= 0)
        for lang_index, levels in enumerate(self.lexicon_levels):
            yield word_indices, (1 << SLOT_BITS) + lang_index * LEXICON_LEVELS + levels[
                lexicon_indices[word_indices]
            ].astype(np.int64)

    def _summarise(self, marginals: np.ndarray, positions: np.ndarray) -> tuple:
        if not len(marginals):
            return UNDETERMINED, 0.0, []
        mean_probs = marginals.mean(axis=0, dtype=float)
        labels = marginals.argmax(axis=1)
        starts = run_starts(labels)
        ends = np.append(positions[starts[1:] - 1], positions[-1]) + 1
        segments = zip(
            [self.languages[label] for label in labels[starts]],
            positions[starts].tolist(),
            ends.tolist(),
        )
        return (
            self.languages[mean_probs.argmax()],
            min(mean_probs.max(), 1.0),
            list(segments),
        )


def fit_language_model(
    docs: DataFrame,
    sample_docs: int = 2000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on labelled documents that contain a letter. If there are none, the model has no languages.

    Lexicons use word counts from all of these documents. Weights are fitted on at most ``sample_docs`` of them,
    stratified evenly by language, using a random excerpt of up to ``EXCERPT_CHARS`` characters from each.
    """
    labelled = docs.select(
        id_column, col(label_column).cast("string"), text_column
    ).toDF("id", "lang", "text")
    labelled = labelled.filter(col("lang").isNotNull())
    doc_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has over {MAX_LANGUAGES} values; it doesn't seem to name languages"
        )

    doc_counts_df = broadcast(
        create_small_df(docs.sparkSession, doc_counts, "lang string, n_docs long")
    )
    start = (
        random_index(
            greatest(length("text") - EXCERPT_CHARS + 1, lit(1)), seed, "excerpt", "id"
        )
        + 1
    )
    excerpts = labelled.join(doc_counts_df, "lang").withColumn(
        "text", substring("text", start.cast("int"), EXCERPT_CHARS)
    )
    sample = bounded_sample(
        excerpts, sample_docs, col("n_docs"), lit(seed), "id"
    ).select("lang", "text")
    streams = _word_streams(sample.toArrow())
    return _train(streams, _build_lexicons(labelled), np.random.default_rng(seed))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose primary language is in ``languages`` (default: the model's) and scores at least ``min_score``."""
    predictions = docs.select(
        struct("*").alias("row"), model.identify(text_column).alias("found")
    )
    is_target_language = col("found.lang").isin(
        model.languages if languages is None else languages
    )
    return predictions.filter(
        is_target_language & (col("found.score") >= min_score)
    ).select("row.*")


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.utf8_lower(texts)).erase(r"\PL+")


def _char_ngram_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed n-gram, prefix and suffix features of 1 to ``MAX_NGRAM_LENGTH`` characters."""
    code_points = np.frombuffer("".join(to_vector(words)).encode("utf-32-le"), "<u4")
    lengths = to_vector(pc.utf8_length(words))
    word_indices = np.repeat(np.arange(len(words)), lengths)
    offsets = lengths_to_offsets(lengths)

    def to_feature_indices(hashes: np.ndarray, family: int) -> np.ndarray:
        return (((hashes + family) * GOLDEN) >> (64 - SLOT_BITS)).view(np.int64)

    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        ngram_hashes = (ngram_hashes[:-1] + code_points[size - 1 :]) * GOLDEN
        is_within_word = word_indices[: len(ngram_hashes)] == word_indices[size - 1 :]
        eligible_words = np.flatnonzero(lengths >= size)
        yield word_indices[size - 1 :][is_within_word], to_feature_indices(
            ngram_hashes[is_within_word], 0
        )
        yield eligible_words, to_feature_indices(
            ngram_hashes[offsets[eligible_words]], 1
        )
        yield eligible_words, to_feature_indices(
            ngram_hashes[offsets[eligible_words + 1] - size], 2
        )


def _words_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, TokenizedTexts]]:
    for language in sorted(batch["lang"].unique().to_pylist()):
        for texts in chunks(batch["text"].filter(pc.equal(batch["lang"], language))):
            yield language, _tokenize_letters(texts).without_empty()


def _word_streams(sample: pa.Table) -> dict[str, pa.Array]:
    """Concatenate each language's sampled words in document order, omitting languages with no words."""
    word_arrays: dict[str, list[pa.Array]] = {}
    for batch in sample.combine_chunks().to_batches():
        for language, words in _words_by_language(batch):
            if len(words.codes):
                word_arrays.setdefault(language, []).append(
                    words.vocabulary.take(words.codes)
                )
    return {
        language: pa.concat_arrays(word_arrays[language])
        for language in sorted(word_arrays)
    }


def _build_lexicons(labelled: DataFrame) -> pa.Table:
    """Return ``lang, word, level`` for words that occur more than once and meet ``MIN_LEXICON_FREQUENCY``."""

    def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language, words in _words_by_language(batch):
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            columns = {
                "lang": pa.repeat(language, len(counts)),
                "word": words.vocabulary,
                "n": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)

    partial_counts = flat_map_batches(
        labelled.select("lang", "text"), count_words, "lang string, word string, n long"
    )
    counts = checkpoint_to_storage(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    totals = broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    level = floor(log10(col("n") / col("total") / MIN_LEXICON_FREQUENCY)) + 1
    frequent_words = counts.filter(col("n") > 1).join(totals, "lang").filter(level > 0)
    return frequent_words.select(
        "lang", "word", least(level, lit(LEXICON_LEVELS - 1)).alias("level")
    ).toArrow()


def _train(
    streams: dict[str, pa.Array], lexicons: pa.Table, rng: np.random.Generator
) -> LanguageModel:
    """Train the CRF with Adam by maximising the likelihood of synthetic code-switched sequences."""
    languages = list(streams)
    n_features = (1 << SLOT_BITS) + len(streams) * LEXICON_LEVELS
    lexicon = lexicons["word"].unique()
    levels = np.zeros((len(languages), len(lexicon)), np.int8)
    for lang_levels, language in zip(levels, languages):
        lang_lexicon = lexicons.filter(pc.equal(lexicons["lang"], language))
        lang_levels[to_vector(pc.index_in(lang_lexicon["word"], lexicon))] = to_vector(
            lang_lexicon["level"]
        )

    shapes = [(len(languages), n_features), (len(languages), len(languages))]
    adam_state = init_adam_state(
        np.zeros(len(languages) * (n_features + len(languages)), np.float32)
    )
    model = LanguageModel(
        languages, lexicon, levels, *split_weights(adam_state[0], shapes)
    )
    n_steps = STEPS_PER_LANGUAGE * len(languages)
    for step, (words, labels) in zip(
        range(1, n_steps + 1),
        _generate_code_switched_batches(list(streams.values()), rng),
    ):
        scores = model.scores(words.vocabulary)[words.codes]
        score_grads, transition_grads = crf.compute_gradients(
            scores, model.transitions, words.bounds, labels
        )
        word_indices, feature_indices = map(
            np.concatenate, zip(*model.features(words.vocabulary))
        )
        weight_grads = [
            np.bincount(
                feature_indices,
                np.bincount(words.codes, lang_grads)[word_indices],
                n_features,
            )
            for lang_grads in score_grads.T
        ]
        gradient = np.concatenate(
            [*weight_grads, transition_grads.ravel()], dtype=np.float32
        )
        adam_step(
            adam_state, gradient, step, LEARNING_RATE * (1 - step / (n_steps + 1))
        )
    return model


def _generate_code_switched_batches(
    streams: list[pa.Array], rng: np.random.Generator
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    """Yield code-switched batches indefinitely, drawing each span of consecutive words from a random language."""
    all_words = pa.concat_arrays(streams)
    offsets = lengths_to_offsets([len(stream) for stream in streams])
    positions = np.arange(SEQUENCES_PER_STEP * SEQUENCE_WORDS)
    while True:
        span_ids = np.cumsum(rng.random(len(positions)) < 1 / MEAN_RUN_WORDS)
        labels = rng.integers(len(streams), size=span_ids[-1] + 1)[span_ids]
        stream_positions = (
            rng.integers(len(all_words), size=span_ids[-1] + 1)[span_ids] + positions
        ) % np.diff(offsets)[labels]
        words = pa.FixedSizeListArray.from_arrays(
            all_words.take(offsets[labels] + stream_positions), SEQUENCE_WORDS
        )
        yield TokenizedTexts.from_lists(words), labels
