"""Tests for substring deduplication, using injected duplicates and a brute-force all-pairs paragraph comparison."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import (
    components,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    replace_word,
    split_words,
)
from tests.rows import values
from tillbook.llm.corpus import Corpus
from tillbook.llm.paragraph_minhash import (
    MinHashSettings,
    compute_band_keys,
    find_duplicate_paragraphs,
)
from tillbook.llm.stored import BROADCAST_BYTES, workspace
from tillbook.llm.substring_dedup import remove_repeated_passages

PARAGRAPH = generate_prose("paragraph", 96)
PASSAGE = generate_prose("passage", 50)
SHORT = generate_prose("short", 49)
FOOTER = generate_prose("footer", 12)
VERSE = "\n".join(generate_prose(f"verse{line}", 15) for line in range(4))
# Case name -> (input text, expected text or None if unchanged). Numbered placeholders get text unique to the case.
CASES = {
    "first paragraph": (f"{{0}}\n{PARAGRAPH}\n{{1}}\n{FOOTER}", None),
    "copied paragraph": (
        f"{{0}}\n\n{PARAGRAPH}\n{{1}}\n{FOOTER}",
        f"{{0}}\n\n{{1}}\n{FOOTER}",
    ),
    "edited paragraph": (f"{replace_word(PARAGRAPH, 48, 'édité')}\n{{0}}", "{0}"),
    "nothing else": (f" {PARAGRAPH.upper().replace(' ', '  ')}\n", ""),
    "first passage": (f"{{0}} {PASSAGE} {{1}} {SHORT} {{2}}", None),
    "pasted passage": (
        f"{{0}} {PASSAGE} {{1}} {SHORT} {{2}}",
        f"{{0}} {{1}} {SHORT} {{2}}",
    ),
    "passage at the end of a line": (f"日本 {{0}} {PASSAGE}\n{{1}}", "日本 {0}\n{1}"),
    "first short lines": (f"{{0}} {VERSE} {{1}}", None),
    "passage over short lines": (f"{{0}} {VERSE} {{1}}", "{0} {1}"),
    "paragraph twice in one text": ("{0}\n{1}\n{0}", "{0}\n{1}"),
}


def render_template(case: str, template: str) -> str:
    marker = case.replace(" ", "-")
    return template.format(
        *(f"{marker} {generate_prose((case, part), 70)} {marker}" for part in range(3))
    )


@pytest.fixture(
    scope="module", params=[BROADCAST_BYTES, -1], ids=["broadcast", "bucketed"]
)
def edited(spark, request) -> list:
    injected_rows = [
        (2000 + i, render_template(case, text))
        for i, (case, (text, _)) in enumerate(CASES.items())
    ]
    id_edge_cases = [
        (3000, f"kept {PARAGRAPH}"),
        (3000, f"kept {PARAGRAPH}"),
        (3000, generate_prose("other", 99)),
        (None, PARAGRAPH),
    ]
    with patch("tillbook.llm.stored.BROADCAST_BYTES", request.param):
        return remove_repeated_passages(
            with_conflicting_columns(
                documents(
                    spark, [*make_edge_case_rows(), *injected_rows, *id_edge_cases]
                )
            )
        ).collect()


@pytest.mark.parametrize("case", CASES)
def test_removes_only_later_occurrences_of_long_passages(edited, case):
    (row,) = [row for row in edited if row.doc_id == 2000 + list(CASES).index(case)]
    text = render_template(case, CASES[case][0])
    expected_template = CASES[case][1]
    assert row.text == (
        text if expected_template is None else render_template(case, expected_template)
    )
    assert row.n_removed_words == len(split_words(text)) - len(split_words(row.text))
    for span in reversed(row.removed):
        assert 2000 <= span.kept_in <= row.doc_id
        text = text[: span.start] + text[span.stop :]
    assert text == row.text


def test_preserves_edge_case_rows_and_extra_columns(edited):
    edge_case_rows = [
        (row.doc_id, row.text) for row in edited if not row.doc_id or row.doc_id < 2000
    ]
    assert sorted(edge_case_rows, key=str) == sorted(
        [*(row[:2] for row in make_edge_case_rows()), (None, PARAGRAPH)], key=str
    )
    assert {(row.version, row.ranges, row["a.b c"]) for row in edited} == {
        ("mine",) * 3
    }


def test_rows_with_duplicate_ids_are_edited_independently(edited):
    assert sorted(row.text for row in edited if row.doc_id == 3000) == [
        "",
        "",
        generate_prose("other", 99),
    ]


def test_paragraph_components_match_brute_force(spark, without_broadcasts):
    rng = Random(4)
    paragraphs = [generate_prose(seed, 70) for seed in range(6)] + ["two words"] * 2
    for variant_index in range(150):
        variant = rng.choice([text for text in paragraphs if len(text) > 20])
        for _ in range(rng.choice([0, 1, 1, 2])):
            variant = replace_word(variant, rng.randrange(70), f"edit{variant_index}")
        paragraphs.append(variant)
    rng.shuffle(paragraphs)
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, paragraphs)
    ]
    component_ids = components(
        np.array(
            [
                [len(left & right) / len(left | right) >= 0.8 for right in shingle_sets]
                for left in shingle_sets
            ]
        )
    )

    corpus = Corpus(documents(spark, enumerate(paragraphs)))
    settings = MinHashSettings(min_recall=1 - 1e-6, tile_shingles=1500)
    with workspace(spark) as materialize:
        actual = values(
            find_duplicate_paragraphs(corpus, settings, materialize),
            "doc_id",
            "kept_in",
        )
    assert actual == [
        (doc_id, canonical_id)
        for doc_id, canonical_id in enumerate(component_ids)
        if canonical_id != doc_id
    ]


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 0.985, 1), (30, 0, 0.03)])
def test_lsh_bands_have_high_recall_at_threshold_and_few_false_positives(
    shared, least, most
):
    left_hashes, right_hashes = np.random.default_rng(1).integers(
        2**64, size=(2, 4000, 90), dtype=np.uint64
    )
    right_hashes[:, :shared] = left_hashes[:, :shared]
    band_keys = [
        compute_band_keys(
            hashes.ravel(), np.arange(4001) * 90, *MinHashSettings().banding
        )
        for hashes in (left_hashes, right_hashes)
    ]
    assert least <= (band_keys[0] == band_keys[1]).any(axis=1).mean() <= most
