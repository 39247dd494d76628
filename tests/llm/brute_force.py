"""Brute-force reference implementations of the operators, on dicts mapping id to text."""

import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def components(ids, edges):
    parent = {node: node for node in ids}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in ids}


def jaccard_links(texts, percent=75):
    """Return the id pairs whose exact Jaccard similarity is at least ``percent`` percent."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index, links = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        )
        for other, overlap in overlaps.items():
            if 100 * overlap >= percent * (
                len(doc_shingles) + len(shingle_sets[other]) - overlap
            ):
                links.append((doc_id, other))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return links


def jaccard_groups(texts):
    """Return (id, shingle count, component id) for each text."""
    groups = components(texts, jaccard_links(texts))
    return [
        (doc_id, len(shingles(texts[doc_id])), group)
        for doc_id, group in groups.items()
    ]


def remove_repeats(texts, width):
    """Remove windows seen in earlier texts; return (id, word count, removed count, kept text)."""
    seen, result = set(), []
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        windows = [
            " ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        ]
        removed = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        seen.update(windows)
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        result.append((doc_id, len(tokens), len(removed), deduped_text))
    return result


def cosine_links(vectors, threshold=0.9):
    """Return the row index pairs (i < j) whose cosine similarity is at least ``threshold``."""
    unit = np.asarray(vectors, np.float64)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    return [
        tuple(pair)
        for pair in np.argwhere(np.triu(unit @ unit.T >= threshold, 1)).tolist()
    ]
