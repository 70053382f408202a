"""Brute-force reference implementations of the operators, on lists of (doc_id, text)."""

import base64
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    if len(words) < size:
        return {" ".join(words)} - {""}
    return {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def near_duplicate_groups(docs, shingle_size, threshold_percent):
    """Return (doc_id, n_shingles, component_id, kept) rows using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        smaller, larger = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if smaller and 100 * smaller >= threshold_percent * larger:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if Fraction(overlap, smaller + larger - overlap) >= Fraction(
                threshold_percent, 100
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i]))
        for i in sorted(shingle_sets)
    ]


def repeats(docs, window_size):
    """Map each doc_id to its (removed spans, kept bytes) after removing previously seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                repeat_mask[i : i + window_size] = b"\1" * window_size
            seen.add(data[i : i + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, repeat_mask) if not removed
        )
    return results


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
