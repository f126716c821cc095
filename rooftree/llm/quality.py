"""Quality classifier: ordinal regression from hashed text features to graded ratings.

A single weight vector scores each text, and ordered thresholds convert the score to a probability
for each grade. Filtering uses the probability of reaching a grade, so one model supports any cutoff.

The features are words, word prefixes, symbol runs and word shapes (case, length, and whether a word
repeats the previous one), each weighted by the square root of its relative frequency in the text.
Spark computes the features, the weights are fitted on a bounded sample, and scoring is a single
scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.characters import DIGIT, SYMBOL, CodePointBuffer, iter_chunks, mix64
from rooftree.llm.columns import with_fields
from rooftree.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities
from rooftree.llm.sampling import sample_balanced_by_label
from rooftree.workspace import scratch_tables

_EXAMPLE_COLUMNS = ("id", "label", "label_rows")

# Smoothing term added to each text's token count, so that one word cannot dominate a short text.
_PRIOR_TOKENS = 300
_STEM_LETTERS = 4
_MAX_SHAPE_LENGTH = 15
# Shape code for a word that repeats the previous word.
_ECHO = 1

# A feature is selected if it occurs in at least this many training texts and its association with
# the grade is significant at about p = 0.001.
_MIN_DOCUMENTS = 3
_MIN_CHI_SQUARED = 10


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature `weights`, the sorted training `grades`, and the `thresholds` between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_docs: int = 12_000,
    hash_bits: int = 22,
    ridge: float = 0.02,
    max_steps: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train on the full texts of at most `max_training_docs` rated rows, balanced across grades.

    `ratings` has the id and a numeric `grade` (higher is better). The sample is reweighted to match
    the original grade distribution. Rows with a null id, text or grade are ignored, and duplicate
    rows count once. If there is only one grade, the model predicts it for every text.
    """
    key = F.col(doc_id).alias("id")
    texts = docs.select(key, F.col(text).alias("text"))
    labels = ratings.select(key, F.col("grade").cast("double").alias("label"))
    sample = sample_balanced_by_label(
        labels.join(texts, "id", "left_semi"), texts, max_training_docs
    )

    @F.arrow_udf("array<struct<column: int, value: float>>")
    def featurise(batch: pa.Array) -> pa.Array:
        matrices = (
            extract_text_features(chunk, hash_bits) for chunk in iter_chunks(batch)
        )
        return pa.concat_arrays([_as_lists(matrix) for matrix in matrices])

    weights = np.zeros(2**hash_bits, np.float32)
    with scratch_tables(docs.sparkSession, "quality") as store:
        examples = store(
            sample.select(*_EXAMPLE_COLUMNS, featurise("text").alias("features"))
        )
        label_counts = dict(examples.groupBy("label").count().collect())
        grades = np.array(sorted(label_counts))
        if len(grades) < 2:
            return QualityModel(weights, grades, np.empty(0))
        entries = examples.select(*_EXAMPLE_COLUMNS, F.inline_outer("features"))
        selected = store(_select_features(entries, label_counts))
        scales = selected.toArrow().sort_by("column")
        training_rows = _project_features(entries, selected).toArrow()

    columns = scales["column"].to_numpy()
    fitted_weights, thresholds = _fit(training_rows, columns, ridge, max_steps)
    weights[columns] = fitted_weights * scales["scale"].to_numpy()
    return QualityModel(weights, grades, thresholds)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, text: str = "text"
) -> DataFrame:
    """Add each row's `expected_grade` and its `probability` of `min_grade` or better.

    Existing columns with those names are replaced. Null, empty or blank text gets the lowest grade.
    A model trained without ratings returns null and 1, so it filters nothing out. Duplicate rows
    are preserved, and empty input returns an empty DataFrame.
    """
    return with_fields(docs, _prediction_column(docs, model, min_grade, text))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that reach `min_grade` with at least `min_probability`, unchanged."""
    return docs.where(
        _prediction_column(docs, model, min_grade, text)["probability"]
        >= min_probability
    )


def extract_text_features(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Return a sparse matrix with one row of hashed features per text."""
    characters = CodePointBuffer(texts)
    starts, ends = characters.runs(characters.kinds >= DIGIT)
    words = characters.hashes(starts, ends)
    word_text_ids = characters.owners(starts)
    stems = ~characters.hashes(starts, np.minimum(starts + _STEM_LETTERS, ends))
    shapes = np.minimum(ends - starts, _MAX_SHAPE_LENGTH)
    for char_class in (characters.kinds[starts], characters.kinds[ends - 1]):
        shapes = 8 * shapes + char_class
    shapes[1:][
        (words[1:] == words[:-1]) & (word_text_ids[1:] == word_text_ids[:-1])
    ] = _ECHO
    starts, ends = characters.runs(characters.kinds == SYMBOL)

    tokens = np.concatenate(
        [words, stems, mix64(shapes), characters.hashes(starts, ends)]
    )
    text_ids = np.concatenate([*[word_text_ids] * 3, characters.owners(starts)])
    flat_indices = (text_ids << hash_bits) | (tokens >> (64 - hash_bits)).astype(
        np.int64
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows = flat_indices >> hash_bits
    columns = flat_indices & (2**hash_bits - 1)
    frequencies = counts / (
        np.bincount(text_ids, minlength=len(texts))[rows] + _PRIOR_TOKENS
    )
    return SparseRows(rows, columns, np.sqrt(frequencies), (len(texts), 2**hash_bits))


def _as_lists(features: SparseRows) -> pa.ListArray:
    offsets = np.searchsorted(features.rows, np.arange(features.shape[0] + 1))
    arrays = [features.columns.astype(np.int32), features.values.astype(np.float32)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(arrays, ["column", "value"])
    )


def _select_features(
    entries: DataFrame, label_counts: Mapping[float, int]
) -> DataFrame:
    """Return the `column` and `scale` of features that pass a chi-squared test at any threshold.

    The scale is the squared log ratio of the feature's means on either side of the threshold (after
    Wang and Manning, 2012). Without it, the few words that make a text toxic would be outweighed by
    thousands of uninformative ones.
    """
    value = F.col("value").cast("double")
    total, mean = F.sum(value), F.avg(value)

    def compute_scale(grade: float) -> Column:
        fraction = sum(
            count for label, count in label_counts.items() if label >= grade
        ) / sum(label_counts.values())
        total_above = F.sum(F.when(F.col("label") >= grade, value).otherwise(0))
        chi_squared = (total_above - fraction * total) ** 2 / (
            fraction * (1 - fraction) * F.sum(value * value)
        )
        ratio = (total_above / fraction + mean) / (
            (total - total_above) / (1 - fraction) + mean
        )
        return F.when(chi_squared > _MIN_CHI_SQUARED, F.log(ratio) ** 2)

    scale = F.array_max(F.array(*map(compute_scale, sorted(label_counts)[1:]))).cast(
        "float"
    )
    scale_if_frequent = F.when(F.count("*") >= _MIN_DOCUMENTS, scale)
    return entries.groupBy("column").agg(scale_if_frequent.alias("scale")).dropna()


def _project_features(entries: DataFrame, selected: DataFrame) -> DataFrame:
    """Restrict each example's `features` to the selected ones and apply their scales."""
    scaled = F.struct("column", (F.col("value") * F.col("scale")).alias("value"))
    features = F.sort_array(F.collect_list(F.when(F.isnotnull("scale"), scaled)))
    # Safe to broadcast: there is at most one row per hashed column.
    joined = entries.join(F.broadcast(selected), "column", "left")
    return joined.groupBy(*_EXAMPLE_COLUMNS).agg(features.alias("features"))


def _fit(
    examples: pa.Table, columns: np.ndarray, ridge: float, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    examples = examples.sort_by([(name, "ascending") for name in _EXAMPLE_COLUMNS])
    entries = pc.list_flatten(examples["features"])
    features = SparseRows(
        pc.list_parent_indices(examples["features"]).to_numpy(),
        np.searchsorted(columns, pc.struct_field(entries, "column").to_numpy()),
        pc.struct_field(entries, "value").to_numpy(),
        (len(examples), len(columns)),
    )
    _, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
    sample_weight = examples["label_rows"].to_numpy() / np.bincount(ranks)[ranks]
    return fit_cumulative_link(
        features, ranks, sample_weight / sample_weight.mean(), ridge, max_steps
    )


def _prediction_column(
    docs: DataFrame, model: QualityModel, min_grade: float, text: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("expected_grade double, probability double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        return pa.concat_arrays(
            [
                _predict_batch(chunk, local_model, min_grade)
                for chunk in iter_chunks(texts)
            ]
        )

    return predict(text)


def _predict_batch(
    texts: pa.Array, model: QualityModel, min_grade: float
) -> pa.StructArray:
    expected = pa.nulls(len(texts), pa.float64())
    probability = np.ones(len(texts))
    if len(model.grades):
        features = extract_text_features(texts, len(model.weights).bit_length() - 1)
        scores = features.times(model.weights).astype(float)
        scores[np.bincount(features.rows, minlength=len(texts)) == 0] = -np.inf
        prob_above = tail_probabilities(scores, model.thresholds)
        expected = model.grades[0] + (prob_above * np.diff(model.grades)).sum(axis=1)
        prob_at_least = np.pad(
            prob_above, [(0, 0), (1, 1)], constant_values=[(0, 0), (1, 0)]
        )
        probability = prob_at_least[:, np.searchsorted(model.grades, min_grade)]
    columns = [pa.array(expected), pa.array(probability)]
    return pa.StructArray.from_arrays(columns, ["expected_grade", "probability"])
