"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.builders import documents, random_text
from tickloom.llm import queries
from tickloom.llm.decontamination import drop_contaminated, detect_contamination

QUESTION_TEMPLATE = "{} walks {} {} to the market and {} walks {} {} to the river. How much farther does {} walk than {}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Lena", 5, "miles", "Tom", "Lena"
)


def benchmark(spark, *texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_detects_reparameterised_items_only_when_substitutions_are_consistent(spark):
    cases = {
        BENCHMARK_ITEM: (True, False),
        BENCHMARK_ITEM.upper(): (True, False),
        BENCHMARK_ITEM.lower().replace(" ", " ,\n"): (True, False),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Omar", "seven", "km", "Zoë", "Omar"
        ): (True, True),
        BENCHMARK_ITEM.replace("river.", "river, as usual."): (True, False),
        QUESTION_TEMPLATE.format("Zoë", 3, "km", "Omar", 7, "km", "Ravi", "Ines"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Zoë", 3, "km", "Zoë", 7, "km", "Zoë", "Zoë"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Zoë", 3, "km", "Omar", 7, "hours", "Zoë", "Omar"): (
            False,
            False,
        ),
        " ".join(BENCHMARK_ITEM.split()[:9]): (False, False),
    }
    texts = [
        f"{random_text(n)} {text} {random_text(-n)}" for n, text in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        detect_contamination(documents(spark, texts), benchmark(spark, BENCHMARK_ITEM)),
        "doc_id",
        "contaminated",
        "reparameterised",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_short_items_require_full_match_and_numeric_items_require_exact_values(spark):
    benchmark_df = benchmark(
        spark, "name the capital of the moon", "yes or no", "1 1 2 3 5 8 13 21 34"
    )
    texts = ["now name the capital of the moon", "name the capital of the", "yes or no"]
    texts += ["9 9 8 7 6 5 4 3 2", "1 1 2 3 5 8 13 21 34"]
    actual = collect_sorted_rows(
        detect_contamination(documents(spark, texts), benchmark_df),
        "doc_id",
        "item_ids",
    )
    assert [item_ids for _, item_ids in actual] == [[0], [], [], [], [2]]


def test_handles_edge_case_rows_without_broadcast(spark, no_broadcasts):
    docs_df = documents(
        spark,
        [
            None,
            "",
            BENCHMARK_ITEM,
            BENCHMARK_ITEM,
            "clean",
            f"{random_text(1, 50_000)} {BENCHMARK_ITEM}",
        ],
        [1, None, 3, 3, 3, None],
    )
    benchmark_df = benchmark(spark, BENCHMARK_ITEM, BENCHMARK_ITEM, None, "")
    assert collect_sorted_rows(
        detect_contamination(docs_df, benchmark_df), "doc_id", "item_ids", "coverage"
    ) == [
        (None, [], 0.0),
        (None, [0, 1], 1.0),
        (1, [], 0.0),
        (3, [], 0.0),
        *[(3, [0, 1], 1.0)] * 2,
    ]
    null_id_benchmark_df = benchmark_df.selectExpr("bigint(NULL) AS item_id", "text")
    assert_same_rows(
        drop_contaminated(docs_df, null_id_benchmark_df),
        documents(spark, [None, "", "clean"], [1, None, 3]),
    )


def test_handles_empty_inputs(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEM)
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [BENCHMARK_ITEM]), benchmark(spark)).count()
        == 1
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, data_root
):
    sf_dir = f"{data_root}/sf0.01"
    items = collect_sorted_rows(queries.read_table(spark, sf_dir, "benchmark"))
    expected = [
        (doc_id, [item_id for item_id, item in items if item.lower() in text.lower()])
        for doc_id, text in collect_sorted_rows(
            queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"
        )
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sf_dir), "doc_id", "item_ids"
        )
        == expected
    )
