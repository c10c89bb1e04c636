"""Word-level language identification for texts that may contain code-switching.

A conditional random field (CRF) labels each word from its affixes, its character n-grams, a learned lexicon and
the labels of neighbouring words. Each document has only one label, so training sequences are built by
interleaving runs of words from different documents, which lets the CRF learn the cost of a language transition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    row_number,
    struct,
)

from gustline.errors import DataError, require
from gustline.llm import arrays
from gustline.llm.crf import LinearChainCrf, SparseFeatures, LabelledSequences, fit_crf
from gustline.llm.frames import (
    DOC_ID,
    LANG,
    TEXT,
    UNDETERMINED_LANG,
    hash_to_unit_interval,
    sampling_threshold,
    unused_column_name,
)

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3

_PASSAGE_CHARS = 200
_MEAN_RUN_WORDS = 20
_SEQUENCE_WORDS = 64
_BATCH_WORDS = 4096
_MIN_STEPS = 40

_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"


@dataclass(frozen=True)
class LanguageSettings:
    """Size limits for the training sample, which is the only data collected to the driver.

    For each language, up to `documents` documents are sampled by hash and split into passages of at most 200
    characters, from which up to `passages` are sampled. More than `max_languages` distinct labels is treated
    as an invalid label column and raises an error.
    """

    documents: int = 1000
    passages: int = 1000
    max_languages: int = 256
    epochs: int = 2

    def __post_init__(self) -> None:
        require(
            min(self.documents, self.passages, self.epochs) > 0,
            "sample sizes and epochs must be positive",
        )


@dataclass(frozen=True)
class Lexicon:
    """Frequent words, each with a hash of the set of languages in which it is frequent."""

    words: pa.Array
    classes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with its lexicon and its languages in label order."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    field: LinearChainCrf

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language, score and segments of each text."""
        forms, form_ids, text_ids, positions = _extract_word_forms(texts)
        potentials = self.field.potentials(_extract_features(forms, self.lexicon)).take(
            form_ids, axis=0
        )
        marginals = self.field.marginals(
            potentials, np.bincount(text_ids, minlength=len(texts))
        )

        word_lengths = pc.utf8_length(forms).to_numpy()[form_ids]
        lang_mass = np.array(
            [
                np.bincount(text_ids, probs * word_lengths, len(texts))
                for probs in marginals.T
            ],
            np.float64,
        )
        lang_names = pa.array([*self.languages, UNDETERMINED_LANG])
        total_mass = lang_mass.sum(axis=0)

        labels = marginals.argmax(axis=1)
        boundaries = arrays.find_run_boundaries(text_ids, labels)
        first, last = boundaries[:-1], boundaries[1:] - 1
        segments = arrays.to_struct_array(
            lang=lang_names.take(labels[first]),
            first_word=positions[first],
            n_words=positions[last] - positions[first] + 1,
        )
        return arrays.to_struct_array(
            lang_pred=lang_names.take(
                np.where(total_mass > 0, lang_mass.argmax(axis=0), len(self.languages))
            ),
            score=lang_mass.max(axis=0) / np.where(total_mass > 0, total_mass, 1),
            segments=arrays.to_list_array(
                np.searchsorted(text_ids[first], np.arange(len(texts) + 1)), segments
            ),
        )


def train_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on a bounded sample of the documents that have a `lang` and contain at least one letter.

    The result is independent of partitioning. If no document qualifies, the model's only language is `und`.
    """
    sample = _sample_passages(labelled_docs, settings)
    encoded_langs = sample[LANG].combine_chunks().dictionary_encode()
    languages = tuple(encoded_langs.dictionary.to_pylist()) or (UNDETERMINED_LANG,)
    forms, form_ids, passage_ids, _ = _extract_word_forms(
        sample["passage"].combine_chunks()
    )
    labels = encoded_langs.indices.to_numpy()[passage_ids]
    lexicon = _build_lexicon(forms, form_ids, labels, len(languages))

    word_order = _interleave_passages(passage_ids)
    batches = []
    for start in range(0, len(word_order), _BATCH_WORDS):
        word_indices = word_order[start : start + _BATCH_WORDS]
        lengths = np.bincount(np.arange(len(word_indices)) // _SEQUENCE_WORDS)
        batches.append(
            LabelledSequences(
                _extract_features(forms.take(form_ids[word_indices]), lexicon),
                labels[word_indices],
                lengths,
            )
        )
    n_steps = max(_MIN_STEPS, settings.epochs * len(batches))
    return LanguageModel(
        languages,
        lexicon,
        fit_crf(batches, len(languages), 1 << _FEATURE_BITS, n_steps),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `segments` columns, computed from each row's full text without a shuffle.

    The score is the expected fraction of the text's letters that are in the predicted language. Ties go to the
    language that sorts first. Segments are single-language runs, measured in whitespace-delimited words.
    Null texts and texts without letters get `und`, a score of 0 and no segments. Duplicate rows are preserved.
    """
    get_model = arrays.cache_per_worker(docs.sparkSession, lambda: model)
    slice_bytes = arrays.SLICE_BYTES // max(4, len(model.languages))
    predict_udf = arrays.sliced_udf(
        docs.sparkSession,
        lambda texts: get_model().judge(texts),
        _PREDICTION_SCHEMA,
        slice_bytes,
    )
    prediction_col = unused_column_name(docs)
    output_cols = {
        name: col(prediction_col)[name] for name in ("lang_pred", "score", "segments")
    }
    return (
        docs.withColumn(prediction_col, predict_udf(arrays.sanitize_text(TEXT)))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents whose language score is at least `min_score`, unchanged. Texts without letters are dropped."""
    require(min_score > 0, "min_score must be positive")
    scored = identify_languages(docs.select(struct("*").alias("row"), TEXT), model)
    return scored.filter(col("score") >= min_score).select("row.*")


def _sample_passages(labelled_docs: DataFrame, settings: LanguageSettings) -> pa.Table:
    valid_docs = labelled_docs.select(DOC_ID, LANG, TEXT).filter(
        col(LANG).isNotNull() & col(TEXT).rlike(r"\p{L}")
    )
    lang_counts = valid_docs.groupBy(LANG).count().take(settings.max_languages + 1)
    if len(lang_counts) > settings.max_languages:
        raise DataError(f"{LANG} has more than {settings.max_languages} values")
    thresholds = map_from_arrays(
        lit([language for language, _ in lang_counts]).cast("array<string>"),
        lit(
            [sampling_threshold(settings.documents, count) for _, count in lang_counts]
        ).cast("array<double>"),
    )

    def limit_per_language(df: DataFrame, text_col: str, limit: int) -> DataFrame:
        rank = row_number().over(Window.partitionBy(LANG).orderBy("lot", text_col))
        return df.withColumn("place", rank).filter(col("place") <= limit)

    sampled_docs = valid_docs.withColumn(
        "lot", hash_to_unit_interval(DOC_ID, TEXT)
    ).filter(col("lot") < thresholds[col(LANG)])
    # Split at the last word end within the length limit, or at the limit itself for scripts without spaces.
    passage_pattern = rf"(?s)\S.{{0,{_PASSAGE_CHARS - 1}}}(?!\S)|\S{{{_PASSAGE_CHARS}}}"
    passages = limit_per_language(sampled_docs, TEXT, settings.documents).select(
        LANG,
        explode(regexp_extract_all(TEXT, lit(passage_pattern), 0)).alias("passage"),
    )
    sampled_passages = limit_per_language(
        passages.distinct().withColumn("lot", hash_to_unit_interval("passage")),
        "passage",
        settings.passages,
    )
    return sampled_passages.toArrow().sort_by(
        [(LANG, "ascending"), ("place", "ascending")]
    )


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word forms, plus each word's form index, text index and position in its text.

    A form is the word lowercased with non-letters removed. Words without letters are omitted.
    """
    words, offsets = arrays.split_words(texts)
    encoded_words = words.dictionary_encode()
    forms = pc.utf8_lower(
        pc.replace_substring_regex(encoded_words.dictionary, r"\PL+", "")
    )
    forms = pc.if_else(pc.equal(forms, ""), None, forms).dictionary_encode()
    form_ids = forms.indices.fill_null(-1).to_numpy()[encoded_words.indices.to_numpy()]
    text_ids, positions = arrays.spread(np.diff(offsets))
    has_letter = form_ids >= 0
    return (
        forms.dictionary,
        form_ids[has_letter],
        text_ids[has_letter],
        positions[has_letter],
    )


def _build_lexicon(
    forms: pa.Array, form_ids: np.ndarray, labels: np.ndarray, n_languages: int
) -> Lexicon:
    pair_keys, counts = np.unique(
        form_ids.astype(np.int64) * n_languages + labels, return_counts=True
    )
    frequent_ids, lang_ids = np.divmod(
        pair_keys[counts >= _MIN_LEXICON_COUNT], n_languages
    )
    starts = arrays.find_run_boundaries(frequent_ids)[:-1]
    return Lexicon(
        forms.take(frequent_ids[starts]),
        np.add.reduceat(arrays.mix64(lang_ids.astype(np.uint64) + 1), starts),
    )


def _extract_features(forms: pa.Array, lexicon: Lexicon) -> SparseFeatures:
    """Hash each form's n-grams, prefixes and suffixes, plus its lexicon index and class if it is in the lexicon."""
    lengths = pc.utf8_length(forms).to_numpy()
    code_points = np.frombuffer(
        arrays.to_byte_buffer(forms)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    (form_ids, positions), offsets = arrays.spread(lengths), arrays.lengths_to_offsets(
        lengths
    )
    chars_remaining = lengths[form_ids] - positions
    item_ids = []
    feature_ids = []

    def add_feature_group(form_indices: np.ndarray, values: np.ndarray) -> None:
        hashed = (values * 31 + len(item_ids)) * 0x9E3779B97F4A7C15
        feature_ids.append((hashed >> (64 - _FEATURE_BITS)).view(np.int64))
        item_ids.append(form_indices)

    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngram_hashes = ngram_hashes[:-1] * 0x100000001B3 + code_points[size - 1 :]
        if size <= _MAX_NGRAM_LENGTH:
            ngram_starts = np.flatnonzero(chars_remaining >= size)
            add_feature_group(form_ids[ngram_starts], ngram_hashes[ngram_starts])
        long_enough = np.flatnonzero(lengths >= size)
        add_feature_group(long_enough, ngram_hashes[offsets[long_enough]])
        add_feature_group(long_enough, ngram_hashes[offsets[long_enough + 1] - size])

    lexicon_ids = pc.index_in(forms, lexicon.words).fill_null(-1).to_numpy()
    known_forms = np.flatnonzero(lexicon_ids >= 0)
    add_feature_group(known_forms, lexicon_ids[known_forms].astype(np.uint64))
    add_feature_group(known_forms, lexicon.classes[lexicon_ids[known_forms]])
    return SparseFeatures(
        len(forms), np.concatenate(item_ids), np.concatenate(feature_ids)
    )


def _interleave_passages(passage_ids: np.ndarray) -> np.ndarray:
    """Return a permutation of the sample's words that shuffles random-length runs from all passages together."""
    rng = np.random.default_rng(0)
    run_ids = passage_ids + np.cumsum(
        rng.random(len(passage_ids)) < 1 / _MEAN_RUN_WORDS
    )
    return np.argsort(
        rng.permutation(run_ids.max(initial=0) + 1)[run_ids], kind="stable"
    )
