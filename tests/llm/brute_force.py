"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def shingle_set(text, size=5):
    words = [
        re.sub("[A-Z]+", lambda match: match[0].lower(), word)
        for word in split_words(text)
    ]
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def jaccard_pairs(texts, threshold_pct=80, shingle_size=5):
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by ``(lower id, higher id)``."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    similarities = {}
    for a, b in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            similarities[a, b] = intersection_size / union_size
    return similarities


def jaccard_components(texts, threshold_pct=80, shingle_size=5):
    """Find connected components and return ``(doc_id, n_shingles, component_id, n_links)`` for each document."""
    neighbours = defaultdict(set)
    for a, b in jaccard_pairs(texts, threshold_pct, shingle_size):
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (i, len(shingle_set(text, shingle_size)), component_ids[i], len(neighbours[i]))
        for i, text in texts.items()
    ]


def remove_duplicate_substrings(texts, window_size=50):
    """Remove substrings seen in earlier documents and return ``(removed spans, kept bytes)`` for each id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ]
        removed_mask = [False] * len(data)
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + window_size] = [True] * window_size
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return result


def text_statistics(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
