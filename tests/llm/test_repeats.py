"""Tests that both text deduplication methods match a brute-force reference."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from dockledger.llm.arrays import splitmix64
from dockledger.llm.recompression import Level, remove_repeated_passages
from dockledger.llm.suffix_dedup import (
    longest_previous_factors,
    previous_smaller,
    deduplicate_substrings,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, deterministic


def edge_case_texts():
    rng = random.Random(1)
    boilerplate = generate_text("notice", 22)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "é" * 400,
        "\0" * 150,
    ]
    texts += [
        "the " * 35,
        "one " * 36,
        "ha ho " * 90,
        "x\u00a0y\vz\fw\r" * 30,
        generate_text("line", 9) * 20,
    ]
    texts += [generate_text("copied", 120)] * 14
    texts += [
        f"{generate_text(n, 30)} {boilerplate} {generate_text(n % 4, 30)}"
        for n in range(30)
    ]
    texts += [
        f"{generate_text((n, 1), n)}\n{generate_text('shared', 34 + n % 3)}  {generate_text((n, 2), 9)}"
        for n in range(9)
    ]
    texts += [" ".join(rng.choices("ab", [12, 1], k=300)) for _ in range(4)]
    texts += [generate_text("long", 30_000) + " " + generate_text("long", 60)]
    rng.shuffle(texts)
    return {7 * i - 50: text for i, text in enumerate(texts)}


def collect_by_id(df):
    return {
        row.doc_id: ([tuple(span) for span in row.removed], row.kept)
        for row in df.collect()
    }


@pytest.mark.parametrize("shard_fragments", [8, 2048])
def test_substring_dedup_matches_brute_force(spark, shard_fragments):
    texts = edge_case_texts()
    result_df = deduplicate_substrings(documents(spark, texts), 100, shard_fragments)
    assert collect_by_id(result_df) == brute_force.remove_duplicate_byte_spans(
        texts, 100
    )


@pytest.mark.parametrize("shard_fragments", [8, 2048])
def test_passage_dedup_matches_brute_force(spark, shard_fragments):
    texts = edge_case_texts()
    result_df = remove_repeated_passages(
        documents(spark, texts), 35, shard_fragments=shard_fragments
    )
    assert collect_by_id(result_df) == brute_force.remove_repeated_word_spans(texts, 35)


def test_short_windows_with_broadcast_disabled(spark, as_if_large):
    texts = {
        doc_id: generate_text(doc_id % 5, 12) + generate_text(doc_id, 6)
        for doc_id in range(8)
    }
    docs_df = documents(spark, texts)
    assert collect_by_id(
        deduplicate_substrings(docs_df, 7)
    ) == brute_force.remove_duplicate_byte_spans(texts, 7)
    assert collect_by_id(
        remove_repeated_passages(docs_df, 2)
    ) == brute_force.remove_repeated_word_spans(texts, 2)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    docs_df = documents(spark, [(None, text), (1, text), (1, text), (1, other_text)])
    actual = [
        (row.doc_id, row.kept.decode())
        for row in deduplicate_substrings(docs_df).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        [(None, ""), (1, text), (1, text), (1, other_text)], key=str
    )


@deterministic
@given(st.lists(st.integers(0, 500), unique=True))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@deterministic
@given(st.text("\0abé", min_size=21, max_size=90), st.sampled_from([1, 5, 8, 21]))
@example("ab" * 200 + "\0" + "ab" * 170, 300)
def test_longest_previous_factors(text, prefix_len):
    data = (text + text[:30]).encode()
    prefixes = [
        data[start : start + prefix_len] for start in range(len(data) - prefix_len + 1)
    ]
    expected = [
        max(
            (len(commonprefix([prefix, previous])) for previous in prefixes[:i]),
            default=0,
        )
        for i, prefix in enumerate(prefixes)
    ]
    matrix = sliding_window_view(np.frombuffer(data, np.uint8), prefix_len).copy()
    assert longest_previous_factors(matrix).tolist() == expected


WORDS = st.lists(st.integers(1, 3), max_size=40)


@deterministic
@given(WORDS.filter(len), WORDS, WORDS)
def test_compressed_passage_interior_is_context_independent(passage, prefix, separator):
    word_hashes = splitmix64(
        np.array([*prefix, *passage, *separator, *passage], np.uint64)
    )
    starts = np.array([len(prefix), len(word_hashes) - len(passage)])
    level = Level(
        word_hashes, np.arange(len(word_hashes) + 1), starts, starts + len(passage)
    )
    for salt in range(4):
        level = level.compress_runs().compress_pairs(salt)
        left, right = (
            level.symbols[span].tolist() for span in map(slice, level.first, level.end)
        )
        assert left == right
