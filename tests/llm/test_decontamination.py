"""Tests that exact and fuzzy benchmark matches are detected without false positives."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockledger.llm.decontamination import (
    find_benchmark_matches,
    find_closest_passage,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, deterministic
from tests.support import assert_same_rows, frame, collect_rows


def benchmark(spark, items):
    return frame(spark, "item_id bigint, text string", items)


def tokenise(text):
    return text.lower().replace(",", "").replace(".", "").split()


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["other"], ["more", words[index]]])
    return " ".join(words)


def test_matches_only_within_max_edit_distance(spark):
    rng = random.Random(6)
    items = {
        size: generate_text(("item", size), size) for size in (8, 14, 27, 40, 64, 150)
    }
    texts, expected = {}, set()
    for doc_id in range(360):
        size = list(items)[doc_id % 6]
        words = tokenise(items[size])
        max_edits = int(0.15 * size)
        passage = apply_random_edits(
            words, max_edits if doc_id < 300 else 2 * max_edits + 2, rng
        )
        prefix = generate_text(doc_id, doc_id % 4 * 9)
        suffix = generate_text(-doc_id, doc_id % 5 * 7)
        texts[doc_id] = f"{prefix} {passage} {suffix}"
        if (
            edits := brute_force.min_substring_edit_distance(
                words, tokenise(texts[doc_id])
            )
        ) <= max_edits:
            expected.add((doc_id, size, edits))
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items.items())
    )
    actual = set(collect_rows(matches, "doc_id", "item_id", "edits"))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) >= 290


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_matching_ignores_case_and_punctuation(spark, block_bytes):
    item = "Qué es, how far is the moon from the sun"
    other_item = generate_text("other", 30)
    variant = "QUÉ ES how far\nis -- the MOON from the sun"
    long_text = generate_text("long", 200_000)
    texts = [(1, f"😀 {variant}?"), (2, None), (3, ""), (4, item[:22]), (5, item[22:])]
    texts += [(None, item), (6, f"{long_text} {item} {item}"), (7, generate_text(7))]
    items = [(1, item), (2, other_item), (3, None), (4, ""), (5, "the moon")]
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items), block_bytes=block_bytes
    )
    assert_same_rows(
        collect_rows(matches, "doc_id", "item_id", "edits", "start", "end"),
        [
            (1, 1, 0, 2, 44),
            (None, 1, 0, 0, 40),
            (6, 1, 0, len(long_text) + 1, len(long_text) + 41),
        ],
    )


def test_matches_unsegmented_scripts_and_logs_short_items(spark, caplog):
    item = "月亮离地球有多远请用千米回答"
    texts = {
        1: f"他问{item}然后走了",
        2: "quiz" + item.replace("千", "万"),
        3: "今天的月亮很圆",
    }
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, [(1, item), (2, "月亮")])
    )
    assert_same_rows(
        collect_rows(matches, "doc_id", "item_id", "edits", "start", "end"),
        [(1, 1, 0, 2, 16), (2, 1, 1, 4, 18)],
    )
    assert "1 benchmark items have under 6 words" in caplog.text


@pytest.mark.parametrize("others", [[], [(9, generate_text("long item", 20))]])
def test_short_items_match_only_whole_lines_or_sentences(spark, others):
    item = "Who painted the night watch?"
    items = [
        (1, item),
        (2, item.upper()),
        (3, "14"),
        (4, "月亮"),
        (5, "Why? Who knows"),
        (6, "?"),
    ]
    texts = [
        item,
        f"😀 Q: {item} {item}",
        "one\n14\ntwo",
        "他说。月亮。",
        "So. Why? Who knows.",
    ]
    texts += [
        "who painted",
        "the night watch",
        "Who painted the day watch?",
        "It is 3.14.",
        None,
    ]
    texts += ["We had 14 apples.", "?"]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, items + others)
    )
    assert_same_rows(
        collect_rows(matches, "doc_id", "item_id", "edits", "start", "end"),
        [(0, 1, 0, 0, 27), (0, 2, 0, 0, 27), (1, 1, 0, 5, 32), (1, 2, 0, 5, 32)]
        + [(2, 3, 0, 4, 6), (3, 4, 0, 3, 5), (4, 5, 0, 4, 18)],
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(1)),
        (None, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(None, generate_text(1, 20))] * 2)
    )
    assert_same_rows(collect_rows(clean_df), [rows[1], rows[3]])


@deterministic
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=9),
    st.lists(st.integers(0, 3), max_size=25),
)
def test_closest_passage_has_minimum_edit_distance(item, words):
    edits, start, end = find_closest_passage(np.array(item), np.array(words))
    assert edits == brute_force.min_substring_edit_distance(item, words)
    assert edits == brute_force.min_substring_edit_distance(item, words[start:end])
