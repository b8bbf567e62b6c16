import re
from random import Random

import pyarrow as pa
import pytest

from apportion.llm import decontamination
from apportion.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from apportion.llm.text import ALPHANUMERIC_TRANSLATION, WordBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_records,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_physical_plan, values

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(texts, items, width=10):
    item_ids_by_ngram = {}
    for item_id, item_words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(item_words) - width + 1, bool(item_words))):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + width]), set()
            ).add(item_id)
    results = {}
    for text in texts:
        words = split(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[text] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


@pytest.mark.parametrize("broadcast_bytes", [8_000_000, 2500])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = Random(11)
    passages = [
        generate_words(rng, length) for length in [1, 2, 9, 10, 11, *range(12, 40)]
    ]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [(100, items[8][1]), items[9], (9, items[10][1])]
    items += [(None, "nameless item"), (101, None), (102, "?!"), (103, "x")]
    texts = [
        *EDGE_CASE_TEXTS,
        "a nameless, ITEM",
        " ".join(passages[3][:5]),
        " ".join(passages[3][5:]),
        "x " * 20_000,
    ]
    for _ in range(150):
        excerpts = [
            passage[rng.randint(0, 2) : rng.randint(8, 30)]
            for passage in rng.sample(passages, 2)
        ]
        separator = rng.choice([" ", ",\n", "_"])
        text = separator.join(
            generate_words(rng, 3)
            + excerpts[0]
            + generate_words(rng, rng.randint(0, 1))
            + excerpts[1]
        )
        texts.append(rng.choice([text, text.title(), text.upper()]))
    rows = [*enumerate(texts), (0, None), (None, texts[-1])]

    docs_df = with_conflicting_columns(create_df(spark, rows))
    actual = collect_records(
        find_contamination(
            docs_df,
            create_df(spark, items, ITEMS_SCHEMA),
            broadcast_bytes=broadcast_bytes,
        )
    )
    expected = brute_force(texts, items)
    assert len(actual) == len(rows) and {row["spans"] for row in actual} == {
        "extra spans"
    }
    for row in actual:
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == expected[row["text"]]


def test_removes_spans_or_documents_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [(1, "Ünï: b-c, d e! ok \U0001f600 B C D"), (2, "b c x d"), (3, None)],
        )
    )
    benchmark_df = create_df(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    spans_removed_df = remove_contaminated_spans(docs_df, benchmark_df, width=3)
    filtered_df = drop_contaminated(docs_df, benchmark_df, width=3)
    assert values(spans_removed_df, "doc_id", "text") == [
        (1, "Ünï: ! ok \U0001f600 "),
        (2, "b c x d"),
        (3, None),
    ]
    assert values(filtered_df, "doc_id", "n_hit") == [
        (2, "extra n_hit"),
        (3, "extra n_hit"),
    ]
    assert spans_removed_df.columns == filtered_df.columns == docs_df.columns
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_hash_collision_is_not_a_match():
    window_index = decontamination._build_window_index(
        pa.table({"item_id": ["1"], "text": ["red fish"]}), 2
    )
    colliding_batch = WordBatch(pa.array(["red dish"]), ALPHANUMERIC_TRANSLATION)
    window_index.hashes, window_index.sieve[:] = colliding_batch.shingles(2)[0], True
    assert (
        len(decontamination._find_window_matches(colliding_batch, window_index)[0]) == 0
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_records(
            find_contamination(
                create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
            )
        )
        == []
    )
    result_df = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert values(result_df, "n_words", "n_hit") == [(2, 0)]
