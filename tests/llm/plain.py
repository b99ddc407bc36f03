"""Naive reference implementations of the operators, used to compute expected results."""

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import xxhash


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_on_whitespace(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in train_texts for token in [*split_on_whitespace(text), None]
    )
    total = counts.total() + len(counts) + 1
    freqs_per_text = (
        [counts[token] for token in [*split_on_whitespace(text), None]]
        for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def passes_luhn(digits: str) -> bool:
    terms = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(terms) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(_extract_digits(m)) <= 19
        and passes_luhn(_extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_extract_digits(m)) <= 15),
}

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def find_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_substrings(
    rows: list[tuple], length: int = 50
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed byte spans and the remaining bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)

    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1) if doc_id is not None else ():
            if first_doc_ids[data[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            itertools.compress(
                data, (not is_duplicate for is_duplicate in duplicate_mask)
            )
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", duplicate_mask)], remaining)
        )
    return results


def simhash(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> dict[int, frozenset[int]]:
    """Map each fingerprint to its connected component, using all-pairs Hamming distance."""
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in itertools.combinations(list(components), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def index_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_contamination(
    texts: list, items: list[tuple], window: int = 13, slop: int = 2
) -> list[tuple]:
    """Return each text's total, exact-match and near-match word counts and exact-match item IDs."""
    ngrams_by_first_word: dict[bytes, set] = {}
    for item_id, text in items:
        words = index_words(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ngrams_by_first_word.setdefault(words[i], set()).add(
                (item_id, *words[i : i + window])
            )

    results = []
    for words in map(index_words, texts):
        exact_positions = set()
        near_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, *phrase in ngrams_by_first_word.get(word, ()):
                candidate_words = words[start : start + len(phrase) + slop]
                match_length = 0
                try:
                    for term in phrase:
                        match_length = candidate_words.index(term, match_length) + 1
                except ValueError:
                    continue
                near_positions.update(range(start, start + match_length))
                if match_length == len(phrase):
                    exact_positions.update(range(start, start + match_length))
                    matched_ids.add(item_id)
        results.append(
            (
                len(words),
                len(exact_positions),
                len(near_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int = 5
) -> list[tuple]:
    """Return (query ID, rank, neighbour ID, cosine similarity) for each query's top ``k``."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    results = []
    for query_id in query_ids:
        query_index = ids.index(query_id)
        cosines = (
            (matrix * matrix[query_index]).sum(axis=1) / (norms * norms[query_index])
        ).tolist()
        ranked = sorted(
            (-score, neighbour_id)
            for score, neighbour_id in zip(cosines, ids)
            if neighbour_id != query_id
        )
        results += [
            (query_id, rank, neighbour_id, -neg_score)
            for rank, (neg_score, neighbour_id) in enumerate(ranked[:k], 1)
        ]
    return results
