from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from apportion.llm.queries import read
from apportion.llm.tokens import Tokenizer
from apportion.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_records,
    with_conflicting_columns,
)


def test_each_stage_removes_its_injected_defects(spark, medium_folder):
    rng = Random(18)
    benchmark_texts = pq.read_table(f"{medium_folder}/benchmark.parquet")[
        "text"
    ].to_pylist()
    vocabulary = " ".join(benchmark_texts).split()

    def generate_text():
        return " ".join(rng.choices(vocabulary, k=300))

    original = generate_text()
    pii_prefix = generate_text()
    # The email address is synthetic, and the low-quality text is intentional.
    texts_by_id = {
        1: generate_text(),
        2: original,
        3: original,
        4: f"{original} and more",
        5: "### ".join(generate_text().split()),
        6: f"{generate_text()} {benchmark_texts[0]}",
        7: f"{pii_prefix} jo.doe@example.org",
    }
    rows = [
        *texts_by_id.items(),
        (1, texts_by_id[1]),
        (None, generate_text()),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_folder))
        outputs[name] = sorted(
            (row for row in collect_records(docs) if row["doc_id"] in texts_by_id),
            key=lambda row: row["doc_id"],
        )

    assert {
        name: [row["doc_id"] for row in rows] for name, rows in outputs.items()
    } == {
        "quality": [1, 1, 2, 3, 4, 6, 7],
        "near_duplicates": [1, 2, 6, 7],
        "decontamination": [1, 2, 7],
        "personal_data": [1, 2, 7],
        "packing": [1, 2, 7],
    }
    texts = [texts_by_id[1], original, f"{pii_prefix} [EMAIL]"]
    assert [(row["text"], row["n_chars"]) for row in outputs["personal_data"]] == [
        (text, len(text)) for text in texts
    ]
    encoded = collect_records(
        create_df(spark, enumerate(texts)).select(
            Tokenizer(spark).ids().alias("tokens")
        )
    )
    assert [row["tokens"] for row in outputs["packing"]] == [
        row["tokens"] for row in encoded
    ]


def test_each_stage_handles_blank_rows_and_empty_input(spark, small_folder):
    blank_df = create_df(spark, [(1, None), (2, ""), (None, None)]).withColumn(
        "n_chars", lit(0).cast("long")
    )
    for name, stage in corpus_pipeline.STAGES:
        assert (
            collect_records(stage(spark, materialize(blank_df.limit(0)), small_folder))
            == []
        )
        assert len(collect_records(stage(spark, blank_df, small_folder))) in (
            (0, 3) if name == "quality" else (3,)
        )


def test_end_to_end_run_retains_most_documents(spark, small_folder):
    packed_doc_count = (
        corpus_pipeline.run(spark, small_folder).select("doc_id").distinct().count()
    )
    assert 0.5 < packed_doc_count / read(spark, small_folder, "documents").count() < 0.9
