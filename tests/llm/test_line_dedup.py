from collections import Counter

from martkit.llm.line_dedup import drop_common_lines
from tests.llm.support import CLASHING_COLUMNS, EDGE_CASE_TEXTS, documents
from tests.support import collect_multiset

BOILERPLATE_LINE = "all rights reserved é"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_keeps_common_line_only_in_last_document(spark):
    texts = [
        f"a\n{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\nb\n",
        "\tALL Rights reserved é \r",
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        BOILERPLATE_LINE.upper(),
    ]
    assert collect_multiset(
        drop_common_lines(documents(spark, texts)), *RESULT_COLUMNS
    ) == Counter(
        [(0, "a\n\nb\n", 6, 2), (1, "", 1, 1), (2, texts[2], 2, 0), (3, texts[3], 1, 0)]
    )


def test_thresholds_count_code_points_and_documents(spark):
    short_line = "é" * 19
    long_line = "\N{GRINNING FACE}" * 20
    lines_in_two_docs = f"{BOILERPLATE_LINE}\n" * 3
    texts = [f" {short_line} \n{long_line}\n{lines_in_two_docs}"] * 2 + [
        f"{short_line}\n{long_line}"
    ]
    assert collect_multiset(drop_common_lines(documents(spark, texts)), "text") == {
        (f" {short_line} \n{lines_in_two_docs}",): 2,
        (texts[2],): 1,
    }


def test_handles_edge_case_rows_and_preserves_other_columns(spark, without_broadcast):
    extra_rows = [
        (None, BOILERPLATE_LINE),
        (50, BOILERPLATE_LINE),
        (50, BOILERPLATE_LINE),
        (50, f"x\n{BOILERPLATE_LINE}"),
        (51, BOILERPLATE_LINE),
        (52, BOILERPLATE_LINE),
    ]
    cleaned_df = drop_common_lines(
        documents(spark, EDGE_CASE_TEXTS, extra_rows).selectExpr(
            "*", "'old' AS n_lines"
        )
    )
    expected_unchanged = [
        (i, text, (text or "").count("\n") + 1, 0)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected_extra = [
        (None, BOILERPLATE_LINE, 1, 0),
        (50, "", 1, 1),
        (50, "", 1, 1),
        (50, "x", 2, 1),
        (51, "", 1, 1),
        (52, BOILERPLATE_LINE, 1, 0),
    ]
    assert collect_multiset(cleaned_df, *RESULT_COLUMNS) == Counter(
        expected_unchanged + expected_extra
    )
    assert set(collect_multiset(cleaned_df, *CLASHING_COLUMNS)) == {
        tuple(CLASHING_COLUMNS)
    }


def test_handles_very_long_documents(spark):
    common_lines = [f"{BOILERPLATE_LINE} {i}" for i in range(60_000)]
    texts = ["\n".join(f"{line}\n{i}" for line in common_lines) for i in range(3)]
    assert collect_multiset(
        drop_common_lines(documents(spark, texts)), "text"
    ) == Counter([("\n".join("0" * 60_000),), ("\n".join("1" * 60_000),), (texts[2],)])


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
