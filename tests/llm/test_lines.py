from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from apportion.llm.lines import remove_repeated_units
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_records,
    with_conflicting_columns,
    generate_words,
)
from tests.support import values


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    rng = Random(5)
    lines = [" ".join(generate_words(rng, rng.randint(1, 8))) for _ in range(150)] + [
        ""
    ]
    transforms = [
        str,
        str.upper,
        lambda line: f"  {line}\r",
        lambda line: line.replace(" ", "\t "),
    ]
    texts = [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(lines, k=6))
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\n".join(lines * 40)]

    normalized_docs = [
        [" ".join(line.lower().split()) for line in (text or "").split("\n")]
        for text in texts
    ]
    doc_freq = Counter(
        line for normalized in normalized_docs for line in set(normalized)
    )
    seen, expected = set(), {}
    for doc_id, (text, normalized) in enumerate(
        zip(texts, normalized_docs, strict=True)
    ):
        nonblank_indices = [
            line_index for line_index, line in enumerate(normalized) if line
        ]
        duplicate_indices = set()
        for i, first in enumerate(nonblank_indices):
            # Any 21 non-blank lines span at least 40 characters, so checking longer runs finds no new duplicates.
            for last in nonblank_indices[i : i + 21]:
                run = " ".join(filter(None, normalized[first : last + 1]))
                if run in seen and (
                    len(run) >= 40 or (first == last and doc_freq[run] >= 5)
                ):
                    duplicate_indices.update(range(first, last + 1))
                seen.add(run)
        start, removed, kept_text = 0, [], ""
        for line_index, line in enumerate((text or "").split("\n")):
            end = min(start + len(line) + 1, len(text or ""))
            if line_index in duplicate_indices and normalized[line_index]:
                is_adjacent = removed and removed[-1]["end"] == start
                removed.append(
                    {
                        "start": removed.pop()["start"] if is_adjacent else start,
                        "end": end,
                    }
                )
            elif text:
                kept_text += text[start:end]
            start = end
        expected[doc_id] = (removed, text and kept_text, "extra order")

    actual = collect_records(
        remove_repeated_units(
            with_conflicting_columns(create_df(spark, list(enumerate(texts))[::-1]))
        )
    )
    assert {
        row["doc_id"]: (row["removed"], row["kept_text"], row["order"])
        for row in actual
    } == expected
    assert len(actual) == len(texts)


def test_removes_short_lines_with_high_document_frequency(spark):
    common = [(doc_id, f"Own {doc_id}\nAll rights reserved.") for doc_id in range(5)]
    # The heading's document frequency is 4: repeats within a document and duplicate rows don't count.
    rare = [(doc_id, f"Notes\nOwn {doc_id}\nNotes") for doc_id in range(5, 9)] * 2
    expected = [
        common[0],
        *((doc_id, f"Own {doc_id}\n") for doc_id in range(1, 5)),
        *sorted(rare),
    ]
    assert (
        values(
            remove_repeated_units(create_df(spark, rare + common[::-1])),
            "doc_id",
            "kept_text",
        )
        == expected
    )


@pytest.mark.parametrize(
    "unit, gap, blank",
    [("line", "\n", ""), ("line", "\n\n", "\n"), ("paragraph", "\n\n", "")],
)
def test_removes_entire_duplicate_passage_of_short_lines(spark, unit, gap, blank):
    menu = gap.join(f"Dish number {i}" for i in range(20))
    sentence = "This line is long enough to count all alone."
    texts = [
        gap.join(["First", menu, "Its end", "Heading", sentence]),
        gap.join(["Second", menu.upper()]),
        gap.join(["Third", "Dish number 3", "Dish number 4", "Heading", sentence]),
    ]
    expected = [
        texts[0],
        f"Second{gap}{blank * 19}",
        gap.join(["Third", "Dish number 3", "Dish number 4", blank]),
    ]
    assert (
        values(
            remove_repeated_units(create_df(spark, enumerate(texts)), unit), "kept_text"
        )
        == expected
    )


def test_paragraph_dedup_orders_by_rank_then_id_with_nulls_last(spark):
    rows = [
        (1, "ﬁrst half\nsecond half\n\nown\n \nlast", None),
        (2, "First half second half\n\n\nlast", 9),
        (3, "second half\n\nfirst  half\nsecond half", 5),
        (3, "second half\n\nfirst  half\nsecond half", 5),
        (None, "second half", 5),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, crawled int")
    assert values(
        remove_repeated_units(docs, "paragraph", 1, col("crawled")),
        "doc_id",
        "kept_text",
    ) == [
        (None, ""),
        (1, "own\n \n"),
        (2, "last"),
        (3, rows[2][1]),
        (3, rows[2][1]),
    ]


def test_removes_duplicate_passage_within_line_at_sentence_level(spark):
    passage = "Yes. This sentence is long enough to count all alone. No. It is short. So is this one! Done."
    texts = [
        f"First. {passage} Its own end",
        f"Second.  {passage.upper()}\nYes. No. Done.",
        "It is short. Done. " * 2,
    ]
    docs = create_df(spark, enumerate(texts))
    assert values(remove_repeated_units(docs), "kept_text") == sorted(
        [texts[0], "Second.  \nYes. No. Done.", texts[2]]
    )
    assert values(remove_repeated_units(docs, sentences=False), "kept_text") == sorted(
        texts
    )


def test_accepts_empty_input_and_rejects_unknown_unit(spark):
    assert collect_records(remove_repeated_units(create_df(spark, []))) == []
    with pytest.raises(ValueError, match="unit"):
        remove_repeated_units(create_df(spark, []), "sentence")
