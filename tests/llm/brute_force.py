"""Brute-force reference implementations of the text operators in plain Python. Texts are keyed by id."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WHITESPACE = " \t\n\v\f\r"


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def windows(items, size) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_covered_positions(items, size, is_match) -> set[int]:
    return {
        start + offset
        for start, window in enumerate(windows(items, size))
        if is_match(window)
        for offset in range(size)
    }


def repeated_passages(texts, size=35):
    counts = Counter(
        window for text in texts.values() for window in windows(split_words(text), size)
    )
    for doc_id, text in texts.items():
        words = split_words(text)
        removed = find_covered_positions(words, size, lambda window: counts[window] > 1)
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def remove_repeated_substrings(texts, size=100):
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed[start : start + size] = [True] * size
            seen.add(data[start : start + size])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        yield doc_id, len(data), sum(removed), sum(
            is_removed for is_removed, _ in groupby(removed)
        ), deduplicated


def common_lines(texts, min_documents=10):
    def normalize(line):
        return ascii_lower(line.strip(WHITESPACE))

    doc_counts = Counter(
        key
        for text in texts.values()
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def measure_contamination(texts, items, size=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items.items():
        if words := tokenize(text):
            for window in windows(words, min(size, len(words))):
                ngram_index[window].add(item_id)
    for doc_id, text in texts.items():
        words, covered, matched_ids = tokenize(text), set(), set()
        for length in set(map(len, ngram_index)):
            covered |= find_covered_positions(words, length, ngram_index.__contains__)
            matched_ids.update(
                *(ngram_index.get(window, ()) for window in windows(words, length))
            )
        yield doc_id, len(words), len(covered), sorted(matched_ids), bool(
            covered
        ) and 20 * len(covered) >= len(words)


def cluster_near_duplicates(texts, size=5, threshold_pct=80):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = (
            set(windows(words, min(size, len(words)))) if words else set()
        )
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in texts]


def compute_base_quality(texts):
    for doc_id, text in texts.items():
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        counts = Counter(windows(words, 8))
        n_repeated = len(
            find_covered_positions(
                words,
                8,
                {window for window in counts if counts[window] > 1}.__contains__,
            )
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def find_fixed_format_secrets(text) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    formats = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    secrets = [
        (kind, *match.span())
        for kind, (pattern, min_length) in formats.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])
