"""Run each query on a folder of tables and compare it with the brute-force references from the operator tests."""

from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from apportion.llm import queries
from apportion.llm.tokens import Tokenizer
from tests.llm import test_decontamination, test_jaccard, test_pii, test_repeats
from tests.llm.corpus import collect_records
from tests.support import to_tuples, values


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_folder):
    return dict(
        sorted(
            to_tuples(
                pq.read_table(
                    f"{small_folder}/documents.parquet", columns=["doc_id", "text"]
                )
            )
        )
    )


def test_personal_data(spark, small_folder, texts):
    actual = collect_records(queries.personal_data(spark, small_folder))
    assert sorted(row["doc_id"] for row in actual) == list(texts)
    for row in actual:
        text = texts[row["doc_id"]]
        pattern_spans = [
            ":".join(map(str, span)) for span in test_pii.reference_pattern_spans(text)
        ]
        assert row["base_sha256"] == digest(",".join(pattern_spans))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in pattern_spans
            )
        spans = set(row["spans"].split(",")) - {""}
        assert spans >= set(pattern_spans)
        assert [span.split(":")[0] for span in spans - set(pattern_spans)] == [
            "secret"
        ] * text.count('token = "')


def test_jaccard_classes(spark, small_folder, texts):
    expected = test_jaccard.brute_force_clusters(texts.items(), 3, 0.9)
    assert values(queries.jaccard_classes(spark, small_folder)) == sorted(expected)


def test_quality_scores_on_held_out_labels(spark, medium_folder):
    labels = dict(
        to_tuples(
            pq.read_table(
                f"{medium_folder}/labels.parquet", columns=["doc_id", "quality"]
            )
        )
    )
    actual = collect_records(queries.quality_scores(spark, medium_folder))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in actual
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)
    for label in (0, 1):
        predicted = [
            row["predicted"]
            for row in actual
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_benchmark_contamination(spark, small_folder, texts):
    expected = test_decontamination.brute_force(
        texts.values(), to_tuples(pq.read_table(f"{small_folder}/benchmark.parquet"))
    )
    assert values(queries.benchmark_contamination(spark, small_folder)) == [
        (doc_id, n_words, n_hit, len(items), digest(",".join(items)), n_hit > 0)
        for doc_id, (n_words, n_hit, items) in (
            (doc_id, expected[text]) for doc_id, text in texts.items()
        )
    ]


def test_repeat_removal(spark, small_folder, texts):
    expected = test_repeats.brute_force_remove_repeats(list(texts.values()), 200)
    assert values(queries.repeat_removal(spark, small_folder)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, (spans, kept_bytes) in (
            (doc_id, len(text.encode()), expected[text])
            for doc_id, text in texts.items()
        )
    ]


def test_line_dedup_accounts_for_every_character(spark, small_folder, texts):
    actual = collect_records(queries.line_dedup(spark, small_folder))
    lengths = {row["doc_id"]: len(row["text"]) + row["n_removed"] for row in actual}
    assert lengths == {doc_id: len(text) for doc_id, text in texts.items()}
    assert any(row["n_spans"] for row in actual)


def test_packed_documents_preserve_all_tokens(spark, small_folder, texts):
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for row in sorted(
        collect_records(queries.packed_documents(spark, small_folder)),
        key=lambda row: row["piece"],
    ):
        tokens_by_doc[row["doc_id"]] += row["tokens"]
    encoded_df = queries.read(spark, small_folder, "documents").select(
        "doc_id", Tokenizer(spark).ids().alias("tokens")
    )
    assert tokens_by_doc == {
        row["doc_id"]: row["tokens"] for row in collect_records(encoded_df)
    }


@pytest.mark.parametrize("query", [queries.backoff_scores, queries.packed_documents])
def test_query_returns_all_documents(spark, small_folder, texts, query):
    assert values(query(spark, small_folder).select("doc_id").distinct()) == list(texts)
