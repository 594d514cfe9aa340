"""Look up, filter and update a subset of documents without shuffling the rest of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of ids.
_BLOOM_FILTER_WORDS = 2**19


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `ids` and rows whose id definitely is not.

    Uses a Bloom filter with one hash function. The false positive rate rises as the filter fills up.
    """

    def hash_to_word_and_mask(doc_id: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(doc_id.cast("long"))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(hashed, 6), F.lit(_BLOOM_FILTER_WORDS)), mask

    word_idx, mask = hash_to_word_and_mask(F.col("doc_id"))
    bitmap = F.broadcast(
        ids.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    word_idx, mask = hash_to_word_and_mask(docs["doc_id"])
    is_set = (word_idx == bitmap["word"]) & (mask.bitwiseAND(bitmap["bits"]) != 0)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `text` to a DataFrame that has one row per `doc_id`."""
    return (
        split_by_bloom_filter(texts, df)[0]
        .dropDuplicates(["doc_id"])
        .join(df, "doc_id")
    )


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids`, using a null-safe anti join."""
    candidates, unmatched = split_by_bloom_filter(docs, ids)
    ids = ids.select(F.col("doc_id").alias("listed"))
    return unmatched.union(
        candidates.join(
            ids, candidates["doc_id"].eqNullSafe(ids["listed"]), "left_anti"
        )
    )


def remove_text_ranges(
    docs: DataFrame,
    ranges: DataFrame,
    split: Callable[[Column], Column],
    separator: str,
    count_col: str,
) -> DataFrame:
    """Remove ranges of segments from each text, and store the number of removed segments in `count_col`.

    `split` turns a text into segments, which are rejoined with `separator`. `ranges` has `doc_id`,
    `start` and `end`, and ranges within a document must not overlap. All other texts are unchanged.
    """
    docs = docs.drop(count_col)
    candidates, unmatched = split_by_bloom_filter(docs, ranges)
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"),
        F.expr("sum(end - start) AS lost"),
    )

    def rebuild_text(segments: Column) -> Column:
        starts = F.array_prepend("cuts.end", 0)
        ends = F.concat("cuts.start", F.array(F.size(segments)))
        retained = F.zip_with(
            starts, ends, lambda a, b: F.slice(segments, a + 1, F.greatest(a, b) - a)
        )
        return F.array_join(F.flatten(retained), separator)

    # Wrap in a one-element array so the text is split once rather than once per range.
    cleaned_text = F.transform(F.array(split(F.col("row.text"))), rebuild_text)[0]
    text = F.when(F.isnull("cuts"), F.col("row.text")).otherwise(cleaned_text)
    rewritten = (
        candidates.select("doc_id", F.struct("*").alias("row"))
        .join(ranges_by_doc, "doc_id", "left")
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.expr("nvl(lost, 0) AS lost"),
        )
        .select("row.*", "lost")
    )
    return unmatched.withColumn(count_col, F.lit(0).cast("long")).union(rewritten)
