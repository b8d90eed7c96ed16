"""Pure-Python reference implementations of the operators, used to compute expected results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_jaccard_groups(docs, width, threshold):
    """Cluster documents by computing the Jaccard similarity of every pair that shares a shingle.

    Return (id, shingle count, smallest id in the connected component, degree) for each document.
    """
    shingle_sets = [shingles(text, width) for _, text in docs]
    inverted_index = defaultdict(list)
    for idx, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    components = [{idx} for idx in range(len(docs))]
    degrees = Counter()
    for (a, b), overlap in overlaps.items():
        if Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(str(threshold)):
            degrees.update([a, b])
            merged = components[a] | components[b]
            for idx in merged:
                components[idx] = merged
    return [
        (
            doc_id,
            len(shingle_sets[idx]),
            min(docs[member][0] for member in components[idx]),
            degrees[idx],
        )
        for idx, (doc_id, _) in enumerate(docs)
    ]


def reference_contamination(docs, items, width=10):
    """Return (id, word count, matched word count, sorted benchmark item ids) for each document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(map(str, matched_ids))),
            )
        )
    return rows


def reference_remove_repeats(docs, length):
    """Remove duplicate substrings and map each id to its removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            b
            for b, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
    return result
