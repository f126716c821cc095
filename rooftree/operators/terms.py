"""Substring matching of many terms against many texts, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import broadcast_if_small, clear_partitioning
from rooftree.workspace import materialize

_NGRAM_LENGTHS = (8, 4, 2, 1)


def find_contained_terms(
    df: DataFrame, key: str, text_col: str, terms: DataFrame
) -> DataFrame:
    """Return one row per input row and `term` that is a substring of its text, dropping `text_col`.

    Texts are split on spaces into words, and terms into tokens. A token can only occur inside a
    word, so tokens are matched against the vocabulary, which is much smaller than the texts. Each
    term is a candidate for the texts containing its rarest token, and is verified once per text.

    `key` must be unique, and `terms` must be distinct and not blank. Both inputs are scanned more
    than once.
    """
    words = df.select(key, F.explode(_tokenise(text_col)).alias("word"))
    tokens = terms.select("term", F.explode(_tokenise("term")).alias("piece"))
    vocabulary = words.groupBy("word").count()
    token_matches = materialize(
        _match_substrings(vocabulary, tokens.select("piece").distinct())
    )

    frequencies = token_matches.groupBy("piece").agg(F.sum("count").alias("count"))
    rarest_tokens = _select_rarest_part(
        tokens.join(clear_partitioning(frequencies), "piece", "left"), "term", "piece"
    )
    term_index = broadcast_if_small(
        rarest_tokens.join(token_matches, "piece").select("word", "term")
    )
    candidates = (
        words.join(term_index, "word")
        .groupBy(key)
        .agg(F.collect_set("term").alias("_terms"))
    )

    matched_terms = F.filter("_terms", lambda term: F.col(text_col).contains(term))
    return (
        df.join(candidates, key)
        .withColumn("term", F.explode(matched_terms))
        .drop(text_col, "_terms")
    )


def _tokenise(text_col: str) -> Column:
    return F.array_distinct(F.array_remove(F.split(text_col, " "), ""))


def _select_rarest_part(counts: DataFrame, group_col: str, part_col: str) -> DataFrame:
    """Select the `part_col` with the lowest `count` per group. Null counts (no match) rank first."""
    return counts.groupBy(group_col).agg(
        F.min(F.struct("count", part_col))[part_col].alias(part_col)
    )


def _match_substrings(vocabulary: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join each token (`piece`) to every row of `vocabulary` whose `word` contains it.

    The blocking key is the token's character n-gram that is shared by the fewest other tokens.
    """
    ngrams_by_length = [
        F.when(F.length("piece") >= n, _char_ngrams("piece", n)) for n in _NGRAM_LENGTHS
    ]
    token_ngrams = tokens.withColumn("anchor", F.explode(F.coalesce(*ngrams_by_length)))
    ngram_counts = token_ngrams.join(
        clear_partitioning(token_ngrams.groupBy("anchor").count()), "anchor"
    )

    # Words can be arbitrarily long, so shuffle their hashes in the n-gram join and verify against
    # the full word afterwards.
    vocabulary = materialize(vocabulary.withColumn("hash", F.xxhash64("word")))
    word_ngrams = F.concat(*(_char_ngrams("word", n) for n in _NGRAM_LENGTHS))
    candidates = (
        vocabulary.select("hash", F.explode(word_ngrams).alias("anchor"))
        .join(_select_rarest_part(ngram_counts, "piece", "anchor"), "anchor")
        .select("hash", "piece")
    )
    return (
        vocabulary.join(candidates, "hash")
        .where(F.contains("word", "piece"))
        .drop("hash")
    )


def _char_ngrams(text_col: str, n: int) -> Column:
    """Return the distinct character n-grams of length `n`."""
    return F.array_distinct(
        F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
    )
