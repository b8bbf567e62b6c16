"""All names, numbers, addresses and credentials here are made up for the tests."""

import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apportion.llm.crf import Crf
from apportion.llm.pii import train_tagger
from apportion.llm.pii_examples import generate_seed_examples
from apportion.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_records,
    with_conflicting_columns,
)

PII_FRAGMENTS = [
    *"a@.-_ +(é07",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0000",
    "4111111111111111",
    "+1 555",
    "55512",
]
EXAMPLES_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_seed_examples(spark))


def reference_pattern_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        reversed_digits = extract_digits(value)[::-1]
        return (
            sum(reversed_digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
        ) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (regex, is_valid) in patterns.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], list(patterns).index(span[0])))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS)))
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pattern_spans(
        "".join(fragments)
    )


def random_model():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 4, 4, 9, 11])
    return (
        Crf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3))),
        rng.integers(9, size=(2, 11)),
        offsets,
    )


def score_all_paths(model, features):
    emission_scores = model.emissions[features].sum(axis=0)
    return {
        path: emission_scores[range(len(path)), path].sum()
        + sum(model.transitions[pair] for pair in pairwise((0, *path)))
        for path in product(range(3), repeat=len(emission_scores))
    }


def test_viterbi_finds_highest_scoring_path():
    model, features, offsets = random_model()
    scores = [
        score_all_paths(model, features[:, start:end])
        for start, end in pairwise(offsets)
    ]
    expected = [
        label
        for path_scores in scores
        for label in max(path_scores, key=path_scores.get)
    ]
    assert model.decode(features, offsets).tolist() == expected


def test_gradient_matches_finite_differences():
    model, features, offsets = random_model()
    labels = np.arange(11) % 3

    def negative_log_likelihood():
        total = 0
        for start, end in pairwise(offsets):
            path_scores = score_all_paths(model, features[:, start:end])
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(labels[start:end])]
            )
        return total

    score_grad, transition_grad = model.gradient(features, offsets, labels)
    emission_grad = np.zeros_like(model.emissions)
    np.add.at(emission_grad, features, score_grad)
    baseline_loss = negative_log_likelihood()
    for weights, gradient in (
        (model.emissions, emission_grad),
        (model.transitions, transition_grad),
    ):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            assert (negative_log_likelihood() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weights[index] -= 1e-6


def test_tagger_redacts_pii_beyond_patterns_without_false_positives(spark, tagger):
    expected_redactions = {
        "Grüße \U0001f600 an jo.doe@example.org, oder 10.0.0.255.": "Grüße \U0001f600 an [EMAIL], oder [IP].",
        "pay with 4111 1111 1111 1111 or ring +44 20 7946 0000": "pay with [CARD] or ring [PHONE]",
        "we asked Dr. Jane Roe about it": "we asked Dr. [NAME] about it",
        "Hello, my name is John Doe and I cook": "Hello, my name is [NAME] and I cook",
        "reach us at (202) 555-0143 today\nor 202-555-0188.": "reach us at [PHONE] today\nor [PHONE].",
        "her number 000-12-3456 was leaked": "her number [NATIONAL_ID] was leaked",
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234abc" first': 'set token = "[SECRET]" first',
    }
    non_pii_texts = [
        "New York had 8,336,817 people on 2020-04-01, up 7.7% in 2010-2020.",
        "Licensed under the General Public License, version 3.",
        "order 4111111111111112 went to 300.1.1.1 at 12:30:45",
        "THE!! TOKEN!! | Secret Secret Secret | a$$$ key### name",
        "a" * 300_000 + " " + "1" * 300_000 + " word" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        create_df(
            spark, [(None, text) for text in [*expected_redactions, *non_pii_texts] * 2]
        )
    )
    actual = collect_records(docs.withColumn("redacted", tagger.redacted()))
    assert {
        row["text"]: row["redacted"] for row in actual if row["text"] != row["redacted"]
    } == expected_redactions
    assert len(actual) == 2 * (len(expected_redactions) + len(non_pii_texts))


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = collect_records(
        generate_seed_examples(spark, 4000)
        .offset(3000)
        .withColumn("found", tagger.spans())
    )
    expected, actual = (
        {
            (row["text"], span["kind"], span["start"], span["end"])
            for row in held_out
            for span in row[column]
        }
        for column in ("spans", "found")
    )
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))


def test_patterns_apply_without_training_examples(spark):
    for rows in (
        [],
        [
            (None, None),
            ("", []),
            ("text", [None, {"kind": None, "start": 0, "end": 4}]),
        ],
    ):
        untrained_tagger = train_tagger(create_df(spark, rows, EXAMPLES_SCHEMA))
        docs = create_df(spark, [(1, "Dr. Roe, jo@example.org")])
        assert collect_records(
            docs.select(untrained_tagger.redacted().alias("text"))
        ) == [{"text": "Dr. Roe, [EMAIL]"}]
    assert collect_records(create_df(spark, []).select(untrained_tagger.spans())) == []
