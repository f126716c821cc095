"""Benchmark decontamination: find test items in training data and remove the spans or documents.

Each benchmark n-gram of `window` words is hashed, and the set of hashes is broadcast. Document
n-grams probe that set during the scan, so only hits are shuffled. Each hit is then verified
against the item's words, so hash collisions cannot cause false positives.

An item shorter than `window` yields one n-gram, and an item with no words yields none. Null text
has no words. Rows are keyed by id and text, so null and duplicate ids are supported and duplicate
rows get the same result. Empty input on either side gives no hits. Uses only built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.binding import bind, pinned
from rooftree.llm.columns import unique_column_name, with_lookup
from rooftree.llm.sieve import bloom_anti_join
from rooftree.llm.words import SEPARATOR, WORD, word_count, tokenize
from rooftree.operators.joins import broadcast_if_small, clear_partitioning
from rooftree.workspace import materialize

NGRAM_SIZE = 10

# Maximum number of 8-byte hashes to broadcast. Larger sets use a shuffle join with the same result.
MAX_BROADCAST_HASHES = 10_000_000


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each row of `docs` with its n-gram overlap with `benchmark` (`item_id`, `text`).

    Adds or replaces these columns: `n_words`, `n_hit` (number of words covered by matching
    n-grams), `spans` (the matching ranges, as zero-based `start` and exclusive `end` word offsets)
    and `items` (the sorted ids of the matching benchmark items).
    """
    key = unique_column_name(docs, "key")
    overlaps = _find_contaminated_spans(docs, benchmark, window, doc_id, text)
    # Compute text-derived columns first, so the join shuffles the text only if the caller uses it.
    counted = docs.withColumns(
        {key: _row_key(doc_id, text), "n_words": word_count(text)}
    )
    joined = with_lookup(counted, F.col(key), overlaps).drop(key)
    return joined.withColumns(
        {
            "n_hit": F.zeroifnull("n_hit"),
            "spans": F.coalesce("spans", F.array()),
            "items": F.coalesce("items", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` that share an n-gram with `benchmark`. Other rows are unchanged."""
    hits = _find_verified_hits(docs, benchmark, window, doc_id, text)
    return bloom_anti_join(
        docs, _row_key(doc_id, text), materialize(hits.select("key").distinct())
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove contaminated words and their trailing punctuation from each text, keeping all rows."""
    spans = unique_column_name(docs, "spans")
    overlaps = _find_contaminated_spans(docs, benchmark, window, doc_id, text)
    span_lookup = broadcast_if_small(
        overlaps.select("key", F.col("spans").alias(spans))
    )
    joined = with_lookup(docs, _row_key(doc_id, text), span_lookup)
    cleaned = F.when(F.col(spans).isNull(), F.col(text)).otherwise(
        _remove_spans(F.col(text), F.col(spans))
    )
    return joined.withColumn(text, cleaned).drop(spans)


def _row_key(doc_id: str, text: str) -> Column:
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def _explode_ngrams(df: DataFrame, length: Column) -> DataFrame:
    """Explode `words` into one row per n-gram (`gram`) of `length` words, with its `start`."""
    last_start = F.size("words") - length
    starts = F.when((length > 0) & (last_start >= 0), F.sequence(F.lit(0), last_start))
    exploded = df.withColumn("start", F.explode(starts))
    return exploded.withColumn(
        "gram", F.slice("words", F.col("start") + 1, length)
    ).drop("words")


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, doc_id: str, text: str
) -> DataFrame:
    """Return one row per benchmark n-gram match: document `key`, `start`, `end` and `items`."""
    items = benchmark.select("item_id", pinned(tokenize("text")).alias("words"))
    item_ngrams = _explode_ngrams(items, F.least(F.size("words"), F.lit(window)))
    item_ngrams = materialize(
        item_ngrams.groupBy("gram").agg(F.collect_set("item_id").alias("items"))
    )
    n_ngrams, lengths = item_ngrams.agg(
        F.count("*"), F.collect_set(F.size("gram"))
    ).first()
    hashes = item_ngrams.select(F.xxhash64("gram").alias("hash"))
    if n_ngrams <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(hashes)

    tokenized = docs.select(
        _row_key(doc_id, text).alias("key"), tokenize(text).alias("words")
    )
    with_lengths = tokenized.withColumn("length", F.explode(F.lit(lengths or [window])))
    candidates = _explode_ngrams(with_lengths, F.col("length")).join(
        hashes, F.xxhash64("gram") == F.col("hash"), "left_semi"
    )
    end = (F.col("start") + F.col("length")).alias("end")
    return candidates.join(clear_partitioning(item_ngrams), "gram").select(
        "key", "start", end, "items"
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, doc_id: str, text: str
) -> DataFrame:
    """Merge overlapping or adjacent hits into spans and return one row per contaminated `key`.

    Hits are deduplicated first, so duplicate rows do not inflate what a task buffers per key.
    """

    def union_arrays(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
            column
        )

    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = prev_max_end.isNull() | (F.col("start") > prev_max_end)
    spans = (
        _find_verified_hits(docs, benchmark, window, doc_id, text)
        .distinct()
        .withColumn("opening", F.when(is_new_span, F.col("start")))
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy("key", F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"), union_arrays("items"))
    )
    return spans.groupBy("key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        union_arrays("items"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(tokens: Column) -> Column:
        def slice_tokens(start: Column, end: Column) -> Column:
            return F.slice(tokens, start + 1, end - start)

        def get_preceding_tokens(span: Column, index: Column) -> Column:
            return slice_tokens(
                F.zeroifnull(F.get(spans, index - 1)["end"]), span["start"]
            )

        before_spans = F.transform(spans, get_preceding_tokens)
        suffix = slice_tokens(F.element_at(spans, -1)["end"], F.size(tokens))
        return F.concat_ws(
            "", F.regexp_extract(text, SEPARATOR, 0), F.flatten(before_spans), suffix
        )

    return bind(F.regexp_extract_all(text, F.lit(WORD + SEPARATOR), 0), rebuild_text)
