from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apportion.llm import repeats
from apportion.llm.repeats import remove_repeats
from apportion.llm.suffix_array import common_prefix_lengths, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    collect_records,
    with_conflicting_columns,
    generate_words,
)


def brute_force_remove_repeats(texts, window_size):
    """Map each text to its removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    results = {}
    for text, data in zip(texts, encoded, strict=True):
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[text] = [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], kept_bytes
    return results


def assert_matches_brute_force(spark, rows, window_size, **options):
    expected = brute_force_remove_repeats([text for _, text in rows], window_size)
    actual = collect_records(
        remove_repeats(
            with_conflicting_columns(create_df(spark, rows)), window_size, **options
        )
    )
    assert Counter(
        (row["doc_id"], row["text"]) for row in actual if row["id"] == "extra id"
    ) == Counter(rows)
    assert [(row["removed"], row["kept_bytes"]) for row in actual] == [
        expected[row["text"]] for row in actual
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abababab", b"\0" * 9, b"b" * 20])
    ),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_with_correct_common_prefix_lengths(fragments, depth):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text)))
    assert all(
        a.ljust(depth, b"\0") <= b.ljust(depth, b"\0") for a, b in pairwise(prefixes)
    )
    assert common_prefix_lengths(data, suffixes, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@pytest.mark.parametrize("size", [200, 13])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, size):
    rng = Random(3)

    def random_text(length):
        return "".join(rng.choices("abcdefghij", k=length))

    original = generate_words(rng, 400)
    text_to_split = random_text(size + 50)
    texts = [
        " ".join(apply_random_edits(rng, original, n_edits))
        for n_edits in (0, 0, 1, 5, 30)
    ]
    for passage in (
        random_text(size - 1),
        random_text(size),
        random_text(size + 1),
        "é" * (size // 2) + random_text(20),
    ):
        texts += [
            f"{random_text(300)}<{passage}>{random_text(9)}",
            f"{passage}]{random_text(40)}",
            f"{random_text(70)}[{passage}",
        ]
    texts += [
        "z" * size,
        "q" * (size + 1),
        f"{random_text(500)}{'xyz ' * 900}{random_text(500)}",
        random_text(size // 2) * 3,
    ]
    texts.append(random_text(200_000))
    # The first two texts are adjacent and concatenate to the third; matches must not cross document boundaries.
    texts += [
        text_to_split[: size // 2],
        text_to_split[size // 2 :],
        text_to_split,
        *EDGE_CASE_TEXTS,
    ]
    duplicate_text = random_text(400)
    null_id_text = random_text(300)
    rows = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, random_text(400)),
        (None, null_id_text),
        (None, null_id_text + "!"),
    ]
    assert_matches_brute_force(spark, rows, size)


def test_skewed_anchors_are_repartitioned_without_changing_results(spark, monkeypatch):
    rng, anchor_lengths = Random(4), []
    passages = [" ".join(generate_words(rng, n_words)) for n_words in (12, 18, 40)]
    texts = [
        " ".join(
            [*generate_words(rng, 15), rng.choice(passages), *generate_words(rng, 15)]
        )
        for _ in range(200)
    ]
    original_repeated_spans = repeats._repeated_spans

    def repeated_spans_spy(texts, anchors, shard_bytes):
        anchor_lengths.append(anchors.length)
        return original_repeated_spans(texts, anchors, shard_bytes)

    monkeypatch.setattr(repeats, "_repeated_spans", repeated_spans_spy)
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:3])), 200, shard_bytes=4000
    )
    assert len(anchor_lengths) > 1


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_repeats(create_df(spark, []))) == []
