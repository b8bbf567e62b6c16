import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, struct

from apportion.llm import frames
from apportion.llm.text import (
    CASE_SENSITIVE_TRANSLATION,
    LOWERCASE_TRANSLATION,
    WordBatch,
)
from apportion.llm.tiles import replicate_to_tiles
from tests.llm.corpus import create_df, collect_records
from tests.support import values


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb\x00é \n", max_size=40), max_size=8),
    st.integers(1, 4),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = []
    for text in texts:
        words = (text or "").encode().lower().split()
        expected.append(
            [
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            ]
        )
    shingles, offsets = WordBatch(
        pa.array([None, *texts], pa.string())[1:], LOWERCASE_TRANSLATION
    ).shingles(width)
    ngrams = sum(expected, [])
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(ngrams))
        == len(set(shingles))
        == len(set(zip(ngrams, shingles, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (69 - i) for i in range(70)] + [
        "a" * length for length in range(1, 71)
    ]
    assert len(
        set(WordBatch(pa.array(variants), CASE_SENSITIVE_TRANSLATION).hashes())
    ) == len(variants)


def test_word_shapes_and_character_offsets():
    texts = ["é\U0001f600 McCoy-1984!!", "DeVito-7! devito"]
    batch = WordBatch(pa.array(texts), CASE_SENSITIVE_TRANSLATION)
    shapes = batch.shapes()
    assert shapes[1] == shapes[2] != shapes[0] == shapes[3]
    starts = batch.code_points(batch.text_of(np.arange(4)), batch.starts)
    assert starts.tolist() == [
        match.start() for text in texts for match in re.finditer(r"\S+", text)
    ]


@pytest.mark.parametrize("bound", [0, 100])
def test_join_annotations_and_split_by_ids_with_and_without_broadcast(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", bound)
    docs = create_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    annotations_df = create_df(spark, [(2, "x")], "id long, note string")
    annotated_df = frames.join_annotations(docs, [col("doc_id")], annotations_df)
    assert values(annotated_df, "text", "note") == [
        ("a", None),
        ("b", "x"),
        ("c", None),
    ]
    matched_df, unmatched_df = frames.split_by_ids(
        docs, col("doc_id"), annotations_df.select("id")
    )
    assert (values(matched_df, "text"), values(unmatched_df, "text")) == (
        ["b"],
        ["a", "c"],
    )


def test_tiles_generate_each_pair_once_and_scale_linearly_with_family_size(spark):
    members = [
        (1, member_id, 7 if member_id < 600 else None, 1) for member_id in range(630)
    ]
    replicated_df = replicate_to_tiles(
        create_df(spark, members, "bucket long, id long, family long, weight int"),
        capacity=20,
    )
    tiles = collect_records(
        replicated_df.groupBy("low", "high").agg(
            collect_list(struct("id", "block")).alias("rows")
        )
    )
    candidate_pairs = [
        (a["id"], b["id"])
        for tile in tiles
        for a in tile["rows"]
        for b in tile["rows"]
        if a["id"] < b["id"]
        and (tile["low"] == tile["high"] or a["block"] != b["block"])
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a in range(630) for b in range(max(a + 1, 600), 630)
    ]
    assert max(len(tile["rows"]) for tile in tiles) < 60
