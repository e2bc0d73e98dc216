"""Test the corpus pipeline on a synthetic corpus with a case for each stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import building
from tests.llm.building import documents, generate_prose
from vulnspark.llm import bpe, queries
from vulnspark.llm.frames import settle


def test_each_stage_drops_expected_documents(spark, tmp_path):
    item = generate_prose("item", 40)
    footer = generate_prose("footer", 24)
    rows = [
        (101, generate_prose(101).upper()),
        (102, f"{generate_prose(102)}\n{footer}"),
        (103, f"{generate_prose(103)}\n{footer} today"),
        (104, generate_prose(10)),
        (105, generate_prose(11).replace("\n", " ")),
        (106, f"{generate_prose(106)} {item}"),
        *((i, generate_prose(i)) for i in range(10, 40)),
    ]
    extra_columns = [
        F.lit("extra").alias(name) for name in building.CONFLICTING_COLUMNS
    ]
    docs = documents(spark, [*rows, *building.EDGE_CASE_ROWS])
    docs = docs.select(
        "*", F.length("text").cast("long").alias("n_chars"), *extra_columns
    )
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    dropped_ids_by_stage = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = settle(stage(spark, docs, str(tmp_path)))
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids_by_stage.append({row.doc_id for row in dropped_df.collect()})
        assert output_df.dtypes == input_dtypes
        docs = output_df
    assert dropped_ids_by_stage == [{101, 1, 2, 3, -7, None}, {104}, {105, 4}, {106}]
    assert docs.filter("n_chars != length(text)").isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    rows = bpe.decode(encoded_df, queries.default_vocabulary()).collect()
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    texts = {row.doc_id: row.decoded for row in rows}
    assert (texts[102], texts[103]) == (
        f"{generate_prose(102)}\n{footer}",
        generate_prose(103),
    )


def test_downstream_stages_handle_edge_cases(spark, corpus_dir):
    edge_case_df = building.make_edge_case_documents(spark)
    results = [
        stage(spark, edge_case_df, corpus_dir)
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert [len(result.collect()) for result in results] == [10, 6, 10, 10]


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == [
        "doc_id",
        "lang",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert encoded_df.collect() == []
