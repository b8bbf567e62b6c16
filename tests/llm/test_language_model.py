import math
from collections import Counter
from random import Random

import pytest

from apportion.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_records,
    with_conflicting_columns,
    generate_words,
)


def count_ngrams(text, order):
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[start : start + n])
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def brute_force_scores(text, counts, held_out_counts, order):
    def score_ngram(ngram):
        """Return the Stupid Backoff score of the last word given its context, and the matched n-gram length."""
        if count := counts[ngram] - held_out_counts[ngram]:
            return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]]), len(
                ngram
            )
        if len(ngram) == 1:
            return 1 / (counts[()] - held_out_counts[()] + 1), 0
        backoff_score, length = score_ngram(ngram[1:])
        return 0.4 * backoff_score, length

    words = (text or "").encode().lower().split()
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    scores = list(map(score_ngram, ngrams))
    log10_score = sum(math.log10(score) for score, _ in scores)
    return {
        "n_words": len(words),
        "n_backed_off": sum(
            length < len(ngram)
            for ngram, (_, length) in zip(ngrams, scores, strict=True)
        ),
        "n_unseen": sum(length == 0 for _, length in scores),
        "log10_score": pytest.approx(log10_score),
        "perplexity": (
            pytest.approx(10 ** (-log10_score / len(words))) if words else None
        ),
    }


def generate_texts(seed):
    rng = Random(seed)
    lengths = [*(rng.randint(1, 80) for _ in range(120)), 8000]
    return [
        " ".join(generate_words(rng, length, rng.choice([4, 30, 3000])))
        for length in lengths
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(("order", "passes"), [(3, 3), (1, 1)])
def test_leave_one_out_scores_match_brute_force(spark, order, passes):
    rows = list(enumerate(generate_texts(6)))
    rows += [rows[0], (None, "one two three")]
    counts = Counter()
    for _, text in rows:
        counts.update(count_ngrams(text, order))
    docs_df = with_conflicting_columns(create_df(spark, rows))
    actual = collect_records(
        score_documents(docs_df, order=order, passes=passes, block_bytes=10_000)
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.pop("doc_id")]
        assert row == brute_force_scores(text, counts, count_ngrams(text, order), order)


@pytest.mark.parametrize(
    "corpus", [generate_texts(8), []], ids=["corpus", "empty corpus"]
)
def test_scores_documents_against_reference_corpus(spark, corpus):
    texts, counts = generate_texts(7), Counter()
    for text in corpus:
        counts.update(count_ngrams(text, 4))
    actual = collect_records(
        score_documents(
            create_df(spark, enumerate(texts)),
            create_df(spark, enumerate(corpus)),
            order=4,
            passes=2,
        )
    )
    assert {row.pop("doc_id"): row for row in actual} == {
        doc_id: brute_force_scores(text, counts, Counter(), 4)
        for doc_id, text in enumerate(texts)
    }


def test_empty_input_returns_no_scores(spark):
    assert collect_records(score_documents(create_df(spark, []))) == []
