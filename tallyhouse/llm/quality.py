"""Filter low-quality documents using two fixed checks and a decision list learned from labelled documents.

Evaluation is a single pass of built-in expressions with no shuffle, and each rejection reports the rule behind it.
"""

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, struct, xxhash64

from tallyhouse.llm.decision_list import Rule, first_matching_rule, learn_rules
from tallyhouse.llm.expressions import bounded_sample, prevent_inlining, let
from tallyhouse.llm.text_statistics import RATIOS, text_counts, text_ratios
from tallyhouse.operators.frames import filter_not_null

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    min_support_fraction: float = 0.001,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn ordered rules over text ratios that identify documents labelled with ``quality`` 0.

    Training uses at most ``max_labelled`` labelled documents, sampled by ``doc_id`` hash. Each rule must match at least
    ``min_support_fraction`` of them, and no fewer than two, with ``min_precision``. Labels with a null id, a null
    quality or no matching document are ignored, conflicting labels resolve to the highest quality, and duplicate rows
    count once. No rules are returned unless both classes are present.
    """
    doc_labels = (
        filter_not_null(labels, "doc_id", "quality")
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("is_junk"))
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(bounded_sample(doc_labels, "doc_id", max_labelled)), "doc_id")
        .select(
            "doc_id", "is_junk", prevent_inlining(text_counts("text")).alias("counts")
        )
        .distinct()
        .orderBy(xxhash64("doc_id"), "counts")
        .limit(max_labelled)
        .select("is_junk", *text_ratios(col("counts")).values())
        .collect()
    )
    is_junk, *ratios = np.array(examples, float).reshape(-1, 1 + len(RATIOS)).T
    min_support = max(2, math.ceil(min_support_fraction * len(examples)))
    rules = learn_rules(
        dict(zip(RATIOS, ratios, strict=True)), is_junk == 1, min_support, min_precision
    )
    log.info(
        "Learned from %d labelled documents to reject: %s",
        len(examples),
        "; ".join(map(str, rules)) or "nothing",
    )
    return rules


def quality_verdict(text: Column | str, rules: Sequence[Rule]) -> Column:
    """Return a struct of the main text counts, ``base_failed``, ``kept`` and ``matched_rule`` (the first match).

    Text fails the base checks if it has fewer than 50 words, which includes null or empty text, or if over half of its
    words are in repeated trigrams. Text is kept if it passes the base checks and matches no rule.
    """

    def build_verdict(counts: Column) -> Column:
        word_count = counts["n_words"]
        base_failed = (word_count < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
        )
        matched_rule = first_matching_rule(rules, text_ratios(counts))
        passed = ~base_failed & matched_rule.isNull()
        count_cols = [counts[name].alias(name) for name in _REPORTED_COUNTS]
        return struct(
            *count_cols,
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            matched_rule.alias("matched_rule"),
        )

    return let(text_counts(text), build_verdict)


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id`` and the :func:`quality_verdict` fields for every row, including duplicates and null ids."""
    return documents.select("doc_id", inline(array(quality_verdict("text", rules))))


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`quality_verdict`, preserving all columns."""
    return documents.filter(quality_verdict("text", rules)["kept"])
