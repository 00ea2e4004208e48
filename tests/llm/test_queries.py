"""Test the corpus reports against reference SQL and on empty tables, and the pipeline end to end."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dealmart.llm import queries, sql
from dealmart.llm.vocabularies import vocabulary_path
from dealmart.queries import get_module_queries
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    generate_text,
    write_tables,
)

REFERENCE_SQL_BY_QUERY = {
    queries.license_scan: sql.LICENSE_PHRASES,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.shard_manifest: sql.SHARD_ASSIGNMENTS,
    queries.quality_verdicts: sql.QUALITY_COUNTS,
}
REPORTS = [
    query
    for query in get_module_queries(queries).values()
    if query is not queries.read_table
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "cc by",
        "All rights reserved",
        "#|",
        "😀",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0c",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        [*texts, *EDGE_CASE_TEXTS * 2, "a a a a", f"{generate_text(1, 40_000)} " * 2],
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_corpus"])
@pytest.mark.parametrize("report", REFERENCE_SQL_BY_QUERY)
def test_report_matches_reference_sql(request, spark, report, data):
    data_dir = request.getfixturevalue(data)
    assert_agrees_with_sql(
        report(spark, data_dir), REFERENCE_SQL_BY_QUERY[report], data_dir
    )


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, report):
    assert report(spark, write_tables(tmp_path, [])).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The low-quality text, benchmark item and password are synthetic.
    clean_texts = [generate_text(seed, 80) for seed in range(200)]
    benchmark_item = generate_text(500, 30)
    texts_to_drop = [
        f"{clean_texts[0]} end",
        clean_texts[1],
        f"{generate_text(501, 60)} {benchmark_item}",
        generate_text(502, 80).replace(" ", "$$$ "),
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_tables(
        tmp_path,
        [
            *clean_texts,
            f"{generate_text(503, 60)} password: hunter2222",
            *texts_to_drop,
        ],
        [benchmark_item],
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [*clean_texts, f"{generate_text(503, 60)} password: [SECRET]"],
        add_special_tokens=False,
    )
    assert to_sorted_tuples(corpus_pipeline.run(spark, data_dir)) == [
        (doc_id, encoding.ids, len(encoding.ids))
        for doc_id, encoding in enumerate(encodings)
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_clean_rows_and_schema_with_edge_case_input(
    spark, tmp_path, stage
):
    data_dir = write_tables(tmp_path, [generate_text(1, 80), *EDGE_CASE_TEXTS])
    colliding_columns = dict.fromkeys(
        ["original", "kept", "stays", "document", "spans", "join_salt", "stratum"],
        F.lit("x"),
    )
    docs_df = queries.read_table(spark, data_dir, "documents").withColumns(
        colliding_columns
    )
    docs_df = docs_df.union(docs_df.where("doc_id > 0")).union(
        docs_df.where("doc_id > 0").withColumn("doc_id", F.lit(None))
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert [row.text for row in result_df.collect() if row.doc_id == 0] == [
        generate_text(1, 80)
    ]
