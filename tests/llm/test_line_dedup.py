"""Tests for line deduplication against the reference SQL, and for the keep-bitmap format."""

import random

from tallyhouse.llm.line_dedup import (
    apply_keep_bitmaps,
    describe_kept_lines,
    build_keep_bitmaps,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

NOTICE = "All rights reserved"


def test_matches_reference_sql_when_frequent_line_spans_multiple_ranges(spark):
    rng = random.Random(0)
    lines = [
        NOTICE,
        NOTICE,
        f" \t{NOTICE.upper()}\x0b\r",
        "ninechars",
        "ten chars!",
        "😀" * 9,
        "😀" * 10,
        "",
    ]
    lines += ["ÉTÉ À PARIS", "ÉtÉ À paris", "été à paris", f" {NOTICE}"]
    texts = [
        "\n".join(rng.choices([*lines, f"line number {n % 90}"], k=rng.randrange(9)))
        for n in range(400)
    ]
    long_text = "\n".join(f"line number {n % 50_000}" for n in range(120_000))
    df = make_documents(spark, [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text])
    deduplicated_df = describe_kept_lines(df, build_keep_bitmaps(df)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256)"
    )
    assert_same_rows(deduplicated_df, run_reference_sql("line_dedup", df))


def test_bitmap_omits_runs_of_kept_lines(spark):
    lines = [NOTICE if n in (1, 63, 200) else f"line number {n}" for n in range(1000)]
    (bitmap,) = build_keep_bitmaps(
        make_documents(spark, [f"{NOTICE}\n{NOTICE}", "\n".join(lines)])
    ).collect()
    assert bitmap.doc_id == 1
    assert bitmap.keep == [(0, (1 << 63) - 1 - (1 << 1)), (2, ~(1 << 8))]


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    notice_twice = f"{NOTICE}\n{NOTICE}"
    notice_first = f"{NOTICE}\na"
    notice_last = f"b\n{NOTICE}"
    rows = [
        (-5, notice_twice),
        (-5, notice_twice),
        (2, notice_first),
        (2, notice_first),
        (2, notice_last),
        (None, NOTICE),
        (3, None),
        (4, NOTICE),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "keep", "text_crc", "line"
    )
    expected = [
        (-5, notice_twice),
        (-5, notice_twice),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, NOTICE),
        (3, None),
        (4, ""),
    ]
    assert_same_rows(
        apply_keep_bitmaps(df, build_keep_bitmaps(df)),
        [(*row, *["theirs"] * 3) for row in expected],
    )
