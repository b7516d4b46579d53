"""Tests for the corpus pipeline. All documents, including insults and email addresses, are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.llm.builders import documents, random_text
from tickloom.llm import pieces
from tickloom.llm.steps import materialize


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    question = random_text("question", 20)
    texts = [f"{random_text(n)} dimwit" if n < 6 else random_text(n) for n in range(40)]
    texts += [
        random_text(10),
        f"{random_text(11)} more",
        f"{random_text(42)} {question}",
        "mail jo@mail.example.com now",
        None,
        "",
    ]
    docs_df = documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 6) AS toxic").filter(
        "doc_id BETWEEN 1 AND 30"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    documents(spark, [question]).selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_chained_stages_drop_expected_documents_and_preserve_schema(spark, corpus):
    docs_df = source_df = spark.read.parquet(f"{corpus}/documents.parquet")
    remaining_ids = set(range(46))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(6), [40, 41], [42], []]
    ):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, corpus)
        ), remaining_ids - set(dropped_ids)
        assert docs_df.schema == source_df.schema and collect_sorted_rows(
            docs_df, "doc_id"
        ) == [(n,) for n in sorted(remaining_ids)]
    assert collect_sorted_rows(docs_df.subtract(source_df), "doc_id") == [(43,)]


def test_output_decodes_to_cleaned_texts(spark, corpus):
    texts = dict(
        collect_sorted_rows(
            pieces.decode_documents(
                corpus_pipeline.run(spark, corpus), pieces.default_model_path()
            )
        )
    )
    assert re.fullmatch(r"mail (?!jo@mail)\S+@\S+ now", texts.pop(43))
    assert texts == {**{n: random_text(n) for n in range(6, 40)}, 44: "", 45: ""}
