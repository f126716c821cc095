"""Word-based language identification with backoff to progressively shorter character n-grams.

For a word in the training vocabulary, the cost in each language is its negative log relative
frequency, or a fixed penalty if that language lacks it. An out-of-vocabulary (OOV) word gets the
mean cost of its known n-grams, at the longest length with a match. The lowest-cost language is
predicted (the HeLI method of Jauhiainen, Lindén and Jauhiainen, 2016).

Terms are counted by Spark and stored as 64-bit hashes. Prediction is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.characters import (
    MARK,
    SMALL_LETTER,
    CodePointBuffer,
    HashIndex,
    concat_ranges,
    iter_chunks,
    run_starts,
    mix64,
)
from rooftree.llm.columns import with_fields
from rooftree.llm.sampling import sample_balanced_by_label
from rooftree.workspace import scratch_tables

UNDETERMINED = "und"

_WHOLE_WORD = 0
_PREDICTION = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A sparse term-by-language cost matrix, with the most common language first.

    `terms` holds sorted hashes. The entries for term `t` are the slice `bounds[t]:bounds[t + 1]` of
    `holders` (language indices) and `costs`. Languages without an entry cost `penalty`.
    """

    languages: tuple[str, ...]
    terms: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    costs: np.ndarray
    penalty: float
    longest_gram: int


def train_language_model(
    docs: DataFrame,
    max_training_docs: int = 20_000,
    max_ngram_length: int = 5,
    penalty: float = 7.0,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on the full texts of a language-balanced sample of at most `max_training_docs` rows.

    The model is broadcast. It keeps every term in the sample but stores costs only for languages
    that contain the term, so the sample bounds its size regardless of the number of languages.
    Costs are base-10 logs capped at `penalty`. Rows with a null id, text or language are ignored.
    """
    spark = docs.sparkSession
    id_col = F.col(doc_id).alias("id")
    labels = docs.select(id_col, F.col(lang).cast("string").alias("label"))
    sample = sample_balanced_by_label(
        labels, docs.select(id_col, F.col(text).alias("text")), max_training_docs
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                counts = _count_terms(texts, max_ngram_length)
                yield from counts.append_column(
                    "label", pa.repeat(label, len(counts))
                ).to_batches()

    with scratch_tables(spark, "languages") as store:
        sample = store(sample.sortWithinPartitions("label"))
        label_counts = sample.select("label_rows", "label").distinct().collect()
        languages = tuple(
            row.label for row in sorted(label_counts, key=lambda row: (-row[0], row[1]))
        )
        partial_counts = sample.select("label", "text").mapInArrow(
            count_terms, "length int, term long, n long, label string"
        )
        counts = store(
            partial_counts.groupBy("label", "length", "term").agg(F.sum("n").alias("n"))
        )
        cost_table = _build_cost_table(counts, languages).toArrow()

    hashes = cost_table["term"].to_numpy().view(np.uint64)
    language_ids = cost_table["language"].to_numpy()
    order = np.lexsort((language_ids, hashes))
    starts = run_starts(hashes[order])
    terms = hashes[order[starts]]
    offsets = np.append(starts, len(order))
    costs = np.minimum(cost_table["cost"].to_numpy()[order], penalty)
    return LanguageModel(
        languages, terms, offsets, language_ids[order], costs, penalty, max_ngram_length
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns, predicted from each row's full text.

    The score, from 0 to 1, is the predicted language's normalized likelihood, temperature-scaled
    because the words of a text are not independent. Ties, such as for a text in an unseen script,
    go to the most common language. Null texts, texts without letters and all texts under an empty
    model get `und` and 0. Duplicate rows are preserved, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        index = HashIndex(local_model.terms)
        for texts in batches:
            yield pa.concat_arrays(
                [_predict(chunk, local_model, index) for chunk in iter_chunks(texts)]
            )

    return with_fields(docs, predict(text))


def _build_cost_table(counts: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    totals = counts.groupBy("label", "length").agg(F.sum("n").alias("total"))
    language_id = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("label"))
        - 1
    )
    # Safe to broadcast: one row per language and term length, and the sample bounds the languages.
    return counts.join(F.broadcast(totals), ["label", "length"]).select(
        "term",
        language_id.cast("int").alias("language"),
        F.log10(F.col("total") / F.col("n")).cast("float").alias("cost"),
    )


class _TokenizedTexts:
    """The distinct words in a batch of texts, with the word and text index of each occurrence."""

    def __init__(self, texts: pa.Array):
        self.characters = CodePointBuffer(texts, least_kind=MARK)
        starts, ends = self.characters.runs(self.characters.kinds >= MARK)
        # Rehash so that a word does not collide with the n-gram of the same characters.
        hashes = mix64(self.characters.hashes(starts, ends))
        self.hashes, self.occurrences = np.unique(hashes, return_inverse=True)
        self.owners = self.characters.owners(starts)
        representatives = np.empty(len(self.hashes), np.intp)
        representatives[self.occurrences] = np.arange(len(starts))
        self._starts = starts[representatives]
        self._ends = ends[representatives]

    def grams(self, word_ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the character n-grams of the given words as (indices into `word_ids`, hashes).

        N-grams may include the space on either side. A lone space is uninformative and is skipped.
        """
        padding = int(length > 1)
        padded_starts = self._starts[word_ids] - padding
        counts = np.maximum(
            self._ends[word_ids] + padding - padded_starts - length + 1, 0
        )
        starts = np.repeat(padded_starts, counts) + concat_ranges(counts)
        indices = np.repeat(np.arange(len(word_ids)), counts)
        return indices, self.characters.hashes(starts, starts + length)


def _count_terms(texts: pa.Array, max_ngram_length: int) -> pa.Table:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["length", "term"], use_threads=False
        )
        return grouped.aggregate([("n", "sum")]).rename_columns(["length", "term", "n"])

    def build_count_table(
        length: int, terms: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        lengths = np.full(len(terms), length, np.int32)
        return pa.table({"length": lengths, "term": terms.view(np.int64), "n": counts})

    def count_chunk_terms(words: _TokenizedTexts) -> pa.Table:
        counts = np.bincount(words.occurrences)
        tables = [build_count_table(_WHOLE_WORD, words.hashes, counts)]
        for length in range(1, max_ngram_length + 1):
            indices, ngrams = words.grams(np.arange(len(counts)), length)
            tables.append(build_count_table(length, ngrams, counts[indices]))
        return merge_counts(tables)

    return merge_counts(
        [count_chunk_terms(_TokenizedTexts(chunk)) for chunk in iter_chunks(texts)]
    )


def _match_terms(
    words: _TokenizedTexts, index: HashIndex, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching word and model term indices, backing off to n-grams for OOV words."""
    matches = index.find(words.hashes)
    word_ids = [np.flatnonzero(matches >= 0)]
    term_ids = [matches[matches >= 0]]
    oov_ids = np.flatnonzero(matches < 0)
    for length in range(max_ngram_length, 0, -1):
        indices, ngrams = words.grams(oov_ids, length)
        matches = index.find(ngrams)
        word_ids.append(oov_ids[indices[matches >= 0]])
        term_ids.append(matches[matches >= 0])
        oov_ids = np.delete(oov_ids, indices[matches >= 0])
    return np.concatenate(word_ids), np.concatenate(term_ids)


def _text_costs(
    words: _TokenizedTexts, model: LanguageModel, index: HashIndex
) -> np.ndarray:
    """Return the `[language, text]` cost matrix.

    Each matched word costs the penalty, minus a discount for its terms that the language contains.
    """
    n_words = len(words.hashes)
    n_texts = words.characters.n_texts
    word_ids, term_ids = _match_terms(words, index, model.longest_gram)
    n_terms = np.bincount(word_ids, minlength=n_words)
    n_entries = model.bounds[term_ids + 1] - model.bounds[term_ids]
    entries = np.repeat(model.bounds[term_ids], n_entries) + concat_ranges(n_entries)
    word_ids, language_ids = np.repeat(word_ids, n_entries), model.holders[entries]
    discounts = (model.penalty - model.costs[entries].astype(float)) / n_terms[word_ids]

    def compute_language_costs(indices: np.ndarray) -> np.ndarray:
        costs = model.penalty * (n_terms > 0) - np.bincount(
            word_ids[indices], discounts[indices], n_words
        )
        return np.bincount(words.owners, costs[words.occurrences], n_texts)

    order = np.argsort(language_ids, kind="stable")
    ends = np.cumsum(np.bincount(language_ids, minlength=len(model.languages)))
    return np.array(
        [compute_language_costs(indices) for indices in np.split(order, ends[:-1])],
        float,
    )


def _predict(texts: pa.Array, model: LanguageModel, index: HashIndex) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        words = _TokenizedTexts(texts)
        costs = _text_costs(words, model, index)
        n_words = np.maximum(np.bincount(words.owners, minlength=len(texts)), 1)
        likelihoods = 10 ** ((costs.min(axis=0) - costs) / np.sqrt(n_words))
        letter_starts, _ = words.characters.runs(words.characters.kinds >= SMALL_LETTER)
        has_letters = (
            np.bincount(words.characters.owners(letter_starts), minlength=len(texts))
            > 0
        )
        labels[has_letters] = np.array(model.languages, object)[
            costs.argmin(axis=0)[has_letters]
        ]
        scores[has_letters] = 1 / likelihoods.sum(axis=0)[has_letters]
    columns = [pa.array(labels, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])
