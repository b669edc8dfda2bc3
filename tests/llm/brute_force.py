"""Brute-force reference implementations that compute each operator's expected output."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def simhash(text: str | None, width: int = 3) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width, 0) + 1 if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in starts
    ]
    bit_counts = [
        column.count("1") for column in zip(*(f"{h:064b}" for h in hashes), strict=True)
    ]
    return int("0" + "".join("01"[2 * count > len(hashes)] for count in bit_counts), 2)


def hamming_groups(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def remove_duplicate_byte_spans(
    texts: Mapping[int, str | None], width: int
) -> dict[int, tuple]:
    """Return the removed byte spans and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        deduped = bytes(
            byte for byte, flag in zip(data, duplicate_mask, strict=True) if not flag
        )
        result[doc_id] = (
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            deduped,
        )
    return result


def remove_repeated_word_spans(
    texts: Mapping[int, str | None], width: int
) -> dict[int, tuple]:
    """Return the removed word spans and the remaining text for each document."""
    words_by_doc = {doc_id: WORD.findall(text or "") for doc_id, text in texts.items()}
    ngrams_by_doc = {
        doc_id: [" ".join(words[n : n + width]) for n in range(len(words) - width + 1)]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    result = {}
    for doc_id, words in words_by_doc.items():
        duplicate_mask = bytearray(len(words))
        for start, ngram in enumerate(ngrams_by_doc[doc_id]):
            if counts[ngram] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        deduped = " ".join(
            word for word, flag in zip(words, duplicate_mask, strict=True) if not flag
        )
        result[doc_id] = (
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            deduped,
        )
    return result


def cosine_similar_pairs(
    vectors: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    normed = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return list(
        map(tuple, np.argwhere(np.triu(normed @ normed.T >= threshold, 1)).tolist())
    )


def min_substring_edit_distance(item: Sequence, words: Sequence) -> int:
    """Return the minimum edit distance between ``item`` and any contiguous slice of ``words``."""
    row = [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row)


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the validated PII spans in a text, ordered by start offset and then PII type."""

    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        if pii_type == "card":
            doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
            return (
                12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
            )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
