from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apportion.llm.jaccard import (
    JaccardSimilarity,
    drop_near_duplicates,
    similarity_classes,
    similarity_join,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    collect_records,
    compute_expected_components,
    with_conflicting_columns,
    generate_words,
)
from tests.support import values


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, threshold):
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and (overlap := len(set_a & set_b))
        and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap)
    ]
    component_ids = compute_expected_components(
        {doc_id for doc_id, _ in rows} - {None}, edges
    )
    return Counter(
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def corpus():
    """Generate varied-size clusters straddling the similarity thresholds, an edit chain and boilerplate-heavy texts."""
    rng, texts = Random(1), []
    for length in [*range(1, 60, 2), 70, 75, 108, 112, 160, 250, 900]:
        original = generate_words(rng, length)
        texts += [
            original,
            original[: length * 9 // 10],
            original[: length * 4 // 5 + 1],
        ]
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
            for _ in range(4)
        ]
    hot_doc, boilerplate, chain_doc = (
        generate_words(rng, 120),
        generate_words(rng, 60),
        generate_words(rng, 200),
    )
    texts += [apply_random_edits(rng, hot_doc, rng.randint(0, 5)) for _ in range(200)]
    texts += [boilerplate + generate_words(rng, rng.randint(1, 25)) for _ in range(60)]
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 2) for _ in range(40)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = [(i * 2**33 - 5, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:10],
        (None, rows[20][1]),
        (rows[-1][0], rows[30][1]),
        (rows[-1][0], " ".join(hot_doc[1:])),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(3, 0.9, 250_000), (5, 0.8, 4000)]
)
def test_clusters_match_brute_force(spark, width, threshold, block_shingles):
    rows = corpus()
    result_df = similarity_classes(
        with_conflicting_columns(create_df(spark, rows)),
        width,
        threshold,
        block_shingles,
    )
    assert Counter(values(result_df)) == brute_force_clusters(rows, width, threshold)


def test_pairs_and_link_counts_match_brute_force(spark):
    rows = corpus()
    max_text_by_id = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    shingle_sets = {
        doc_id: shingle_set(text, 5) for doc_id, text in max_text_by_id.items()
    }
    similar_pairs = {
        (a, b): overlap / union_size
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 5 * overlap >= 4 * (union_size := len(set_a) + len(set_b) - overlap)
    }
    canonical_ids = {doc_id: doc_id for doc_id in shingle_sets} | {
        b: a
        for (a, b), similarity in reversed(similar_pairs.items())
        if similarity == 1
    }
    copy_counts = Counter(canonical_ids.values())
    link_counts = Counter(doc_id for pair in similar_pairs for doc_id in pair)

    result = similarity_join(
        with_conflicting_columns(create_df(spark, rows)), block_shingles=8000
    )
    assert Counter(values(result.pairs)) == Counter(
        (a, b, similarity, copy_counts[a], copy_counts[b])
        for (a, b), similarity in similar_pairs.items()
        if canonical_ids[a] == a and canonical_ids[b] == b
    )
    assert values(result.link_counts()) == [
        (
            doc_id,
            canonical_ids[doc_id],
            copy_counts[canonical_ids[doc_id]],
            link_counts[doc_id],
        )
        for doc_id in shingle_sets
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
    st.data(),
)
def test_sets_at_threshold_share_blocking_key_after_dropping_any_spare_keys(
    overlap, threshold, data
):
    num_differing = int(overlap / threshold) - overlap
    num_left_only = data.draw(st.integers(0, num_differing))
    texts = [
        range(overlap + num_left_only),
        [*range(overlap), *range(-num_differing + num_left_only, 0)],
    ]
    jaccard = JaccardSimilarity(1, threshold)
    salt = data.draw(st.integers())
    selected_keys = [set(), set()]
    sketches = jaccard.sketches(
        *jaccard.sets(pa.array([" ".join(map(str, text)) for text in texts]))
    )
    for sketch_idx, (text_idx, num_spare) in enumerate(
        zip(sketches.text, sketches.spare, strict=True)
    ):
        keys = sketches.keys[sketches.owners == sketch_idx].tolist()
        selected_keys[text_idx] |= set(
            sorted(keys, key=lambda key: hash((key, salt)))[: len(keys) - num_spare]
        )
    assert selected_keys[0] & selected_keys[1]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(Random(2), 100))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (4, text.title()),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "id") == [
        (doc_id, "extra id") for doc_id in (None, 3, 8, 9)
    ]


def test_deduplication_handles_empty_input(spark):
    assert collect_records(drop_near_duplicates(create_df(spark, []))) == []


def test_similarity_join_handles_empty_input(spark):
    result = similarity_join(create_df(spark, []))
    assert collect_records(result.pairs) == collect_records(result.link_counts()) == []
