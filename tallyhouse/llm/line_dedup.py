"""Deduplicate lines across documents, such as licences, menus and cookie notices.

Only hashes and positions are sorted. This yields a small bitmap per document, which is joined to the text at the end.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    bit_count,
    bit_get,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    first,
    flatten,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from tallyhouse.llm.expressions import WHITESPACE, let, split_lines, unique_column_name
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

MIN_KEY_LENGTH = 10
_KEEP_ALL_MASK = -1


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``text_crc`` and a ``keep`` bitmap for each document with duplicate lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_length``
    code points is kept only in the lowest ``doc_id`` containing it, including any repeats in that document. Keys are
    compared by a 128-bit hash. Rows with a null id or text are ignored. Rows that share an id are not deduplicated
    against each other, and ``text_crc`` ties each bitmap to its source text.

    Bit i is set if line i is kept. Bitmaps are run-length encoded in 64-bit words: each entry represents
    ``full_words`` all-ones words followed by the word ``bits``. All lines past the last entry are kept.
    """
    # Compute the checksum first: in the same select as the explode, it would be recomputed for every line.
    texts = filter_not_null(documents, "doc_id", "text").select(
        "doc_id", "text", _checksum("text").alias("text_crc")
    )
    lines = texts.select(
        "doc_id", "text_crc", posexplode(split_lines("text")).alias("position", "line")
    )
    occurrences = (
        lines.withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_length)
        .select(
            unhex(md5(_ascii_lower(col("line")))).alias("key"),
            "doc_id",
            "position",
            "text_crc",
        )
    )
    return _aggregate_bitmaps(_find_duplicate_occurrences(materialize(occurrences)))


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop duplicate lines from ``text`` using ``bitmaps``, preserving all rows and columns. Null text stays null."""
    joined_df, keep_col = _join_bitmaps(documents, bitmaps)
    deduped_text = array_join(_filter_lines_by_bitmap(col("text"), col(keep_col)), "\n")
    return joined_df.withColumn(
        "text", when(col(keep_col).isNull(), col("text")).otherwise(deduped_text)
    ).drop(keep_col)


def describe_kept_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, original ``n_lines``, ``n_dropped``, kept ``text`` (empty if null) and ``keep`` per row."""
    joined_df, keep_col = _join_bitmaps(documents.select("doc_id", "text"), bitmaps)
    bitmap = coalesce(keep_col, array())
    n_dropped = aggregate(
        bitmap, lit(0), lambda acc, entry: acc + bit_count(bitwise_not(entry["bits"]))
    )
    return joined_df.select(
        "doc_id",
        size(split_lines("text")).cast("long").alias("n_lines"),
        n_dropped.cast("long").alias("n_dropped"),
        array_join(_filter_lines_by_bitmap(col("text"), bitmap), "\n").alias("text"),
        bitmap.alias("keep"),
    )


def _checksum(text_col: str) -> Column:
    return crc32(col(text_col).cast("binary"))


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only safe for all-ASCII lines."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(line) == octet_length(line), lower(line)).otherwise(translated)


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each key outside the first document that contains it.

    Range partitioning by key, document and position spreads a hot key over several partitions to avoid skew. Only a
    partition's last key can continue into the next one, so at most one row per partition needs to be broadcast.
    """
    n_partitions = get_shuffle_partitions(occurrences.sparkSession)
    partitioned_df = occurrences.repartitionByRange(
        n_partitions, "key", "doc_id", "position"
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    )

    last_key_first_doc = F.max(struct("key", bitwise_not("doc_id"), "doc_id"))
    boundary_keys = (
        partitioned_df.groupBy("range")
        .agg(last_key_first_doc.alias("last"))
        .groupBy(col("last.key").alias("key"))
        .agg(F.min("last.doc_id").alias("first_overall"))
    )
    window = (
        Window.partitionBy("range", "key")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.repartitionById(n_partitions, "range")
        .withColumn("first_in_range", first("doc_id").over(window))
        .join(broadcast(boundary_keys), "key", "left")
        .filter(col("doc_id") > coalesce("first_overall", "first_in_range"))
    )


def _aggregate_bitmaps(duplicates: DataFrame) -> DataFrame:
    def run_length_encode(words: Column) -> Column:
        def encode_word(word: Column, i: Column) -> Column:
            prev_index = coalesce(get(words, i - 1)["index"], lit(-1))
            return struct(
                (word["index"] - prev_index - 1).alias("full_words"),
                word["bits"].alias("bits"),
            )

        return transform(words, encode_word)

    return (
        duplicates.repartition("doc_id")
        .groupBy("doc_id", "text_crc", shiftright("position", 6).alias("index"))
        .agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy("doc_id", "text_crc")
        .agg(sort_array(collect_list(struct("index", "bits"))).alias("words"))
        .select(
            "doc_id", "text_crc", let(col("words"), run_length_encode).alias("keep")
        )
    )


def _join_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, str]:
    """Left join the documents to their bitmaps. Return the joined DataFrame and the bitmap column's name."""
    id_col, crc_col, keep_col = (
        unique_column_name(documents, name) for name in ("owner", "text_crc", "keep")
    )
    bitmaps = bitmaps.select("doc_id", "text_crc", "keep").toDF(
        id_col, crc_col, keep_col
    )
    join_condition = (col("doc_id") == col(id_col)) & (
        _checksum("text") == col(crc_col)
    )
    return (
        documents.join(bitmaps, join_condition, "left").drop(id_col, crc_col),
        keep_col,
    )


def _filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    ones = lit(_KEEP_ALL_MASK).cast("long")

    def filter_lines(words: Column) -> Column:
        def is_bit_set(_: Column, position: Column) -> Column:
            return (
                bit_get(
                    coalesce(get(words, shiftright(position, 6)), ones), position % 64
                )
                == 1
            )

        return F.filter(split_lines(text), is_bit_set)

    runs = transform(
        bitmap,
        lambda entry: array_append(
            array_repeat(ones, entry["full_words"]), entry["bits"]
        ),
    )
    return let(flatten(runs), filter_lines)
