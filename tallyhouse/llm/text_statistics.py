"""Counts and ratios that describe a text, as built-in expressions over one row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import WORD_PATTERN, let, split_lines, null_to_empty

_WINDOW = 3

# Each ratio's numerator and denominator among the counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def text_counts(text: Column | str) -> Column:
    """A struct of counts over the whole text; all are 0 for a null one. Words are runs without ASCII white space.

    ``word_chars`` are the code points in words, of which ``n_symbols`` are one of ``#*$%&|<>``, ``n_capitals`` upper
    case and ``n_punctuation`` neither letters nor digits. ``n_lines`` have a word, and ``n_dup_lines`` of those equal
    an earlier one. ``n_repeat_words`` lie in a three-word window that occurs more than once, the first time included.
    """
    text = null_to_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_punctuation": _count_characters(
                text, r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]"
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in named.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: counts(words, lines))
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """The ``RATIOS`` of a struct from :func:`text_counts`. They are 0 for a text without words."""
    return {
        name: counts[part] / greatest(counts[whole], lit(1))
        for name, (part, whole) in RATIOS.items()
    }


def _count_characters(text: Column, character_class: str) -> Column:
    return length(
        concat_ws("", regexp_extract_all(text, lit(f"{character_class}+"), 0))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers that hold a window's hash and start finds the suspects cheaply; only they are spelled out."""

    def window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW)]

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW)
    hashed = transform(
        starts, lambda start: shiftleft(xxhash64(*window(start)), 32) + start
    )
    suspects = _find_duplicates_by_key(hashed, lambda packed: shiftright(packed, 32))
    repeated = _find_duplicates_by_key(
        transform(suspects, spelled), lambda found: found["words"]
    )
    covered = transform(
        repeated, lambda found: sequence(found["start"], found["start"] + (_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their ``key`` with another item. They must sort by that key first."""

    def beside_equal(ordered: Column) -> Column:
        def has_equal(item: Column, place: Column) -> Column:
            return (key(item) == key(get(ordered, place - 1))) | (
                key(item) == key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_equal)

    return let(sort_array(items), beside_equal)
