"""Brute-force reference implementations of the operators, over a dict of texts keyed by document ID."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Texts = dict[int, str | None]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(items, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def unigram_scores(texts: Texts, is_training_doc) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*words(lowercase_ascii(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in texts
        if is_training_doc(doc_id)
        for token in tokens_by_doc[doc_id]
    )
    n_training_tokens = counts.total()
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            n_training_tokens,
            sum(
                math.log10((counts[token] + 1) / (n_training_tokens + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


class SequentialContextTree:
    """The original context-tree weighting algorithm: process bits sequentially, updating the path from leaf to root."""

    def __init__(self, depth: int) -> None:
        self.depth = depth
        # Per node: zero count, one count, and the logs of its KT estimate, children's product and weighted probability.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def code(self, text: str | None, learn: bool) -> float:
        """Return the code length in bits: the summed drop in root log probability per input bit, applied only if ``learn``."""
        data = (
            b"\n" * self.depth + " ".join(words(lowercase_ascii(text))).encode() + b"\n"
        )
        code_length = 0.0
        for position in range(self.depth, len(data)):
            bits = f"{data[position]:08b}"
            for bit_index, bit in enumerate(bits):
                log_delta = 0.0
                for depth in range(self.depth, -1, -1):
                    node = data[position - depth : position], bits[:bit_index]
                    zeros, ones, log_kt, log_children, log_before = self.nodes[node]
                    log_kt += math.log(
                        ((ones if bit == "1" else zeros) + 0.5) / (zeros + ones + 1)
                    )
                    log_children += log_delta
                    log_max = max(log_kt, log_children)
                    log_weighted = log_max + math.log(
                        (math.exp(log_kt - log_max) + math.exp(log_children - log_max))
                        / 2
                    )
                    log_after = log_kt if depth == self.depth else log_weighted
                    log_delta = log_after - log_before
                    if learn:
                        self.nodes[node] = (
                            zeros + (bit == "0"),
                            ones + (bit == "1"),
                            log_kt,
                            log_children,
                            log_after,
                        )
                code_length -= log_delta / math.log(2)
        return code_length


def rule_measurements(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    covered = {
        start + i
        for start, ngram in enumerate(windows(tokens, 8))
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


class KneserNey:
    """A recursive implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.freed = Counter()
        for n, counts in self.counts.items():
            n1, n2, n3, n4 = (Counter(counts.values())[count] for count in (1, 2, 3, 4))
            self.discounts[n] = (0, 0.5, 1, 1.5)
            if n1 and n2 and n3 and n4:
                y = n1 / (n1 + 2 * n2)
                estimates = (
                    1 - 2 * y * n2 / n1,
                    2 - 3 * y * n3 / n2,
                    3 - 4 * y * n4 / n3,
                )
                self.discounts[n] = (
                    (0, *estimates) if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        return windows(
            [" start"] * (self.order - 1) + words(lowercase_ascii(text)) + [" end"],
            self.order,
        )

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if context not in self.totals:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * backoff_prob
        ) / self.totals[context]

    def log10_probability(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def remove_repeated_spans(texts: Texts, length: int) -> list[tuple]:
    """Remove repeated byte spans and return each document's ID, original size, removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data: bytes):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    hash_counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    results = []
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                remaining_bytes,
            )
        )
    return results


def find_phrase_matches(
    tokens: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    matches = []
    for start in (
        position for position, word in enumerate(tokens) if phrase and word == phrase[0]
    ):
        unmatched = list(phrase)
        for end, word in enumerate(
            tokens[start : start + len(phrase) + slop], start + 1
        ):
            unmatched = unmatched[1:] if word == unmatched[0] else unmatched
            if not unmatched:
                matches.append((start, end))
                break
    return matches


def contamination(
    texts: Texts, benchmark_items: list[tuple], width: int = 13
) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if terms(text):
            for ngram in windows(terms(text), min(width, len(terms(text)))):
                items_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in texts.items():
        tokens = terms(text)
        covered = set()
        item_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in items_by_ngram:
                    covered |= set(range(start, start + length))
                    item_ids |= items_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(tokens),
                len(covered),
                sorted(item_ids),
                bool(covered) and 20 * len(covered) >= len(tokens),
            )
        )
    return results


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words(lowercase_ascii(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def links(
    texts: Texts, width: int = 5, min_percent: int = 75
) -> dict[tuple[int, int], int]:
    """Return the shared shingle count of each document pair that meets the Jaccard similarity threshold."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap
        and 100 * overlap
        >= min_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def near_duplicate_groups(
    texts: Texts, width: int = 5, min_percent: int = 75
) -> list[tuple]:
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in links(texts, width, min_percent):
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingles(text, width)), min(groups[doc_id]))
        for doc_id, text in texts.items()
    ]


def mix_targets(sizes: list[tuple[str | None, int]]) -> dict[str | None, float]:
    """Compute each source's target size from per-document (source, size) pairs, with weights cycling through 1, 2, 3."""
    sorted_sizes = sorted(sizes, key=lambda pair: (pair[0] is None, pair[0] or ""))
    totals = {
        source: sum(size for _, size in group)
        for source, group in groupby(sorted_sizes, lambda pair: pair[0])
    }
    weights = {source: rank % 3 + 1 for rank, source in enumerate(totals)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(totals.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3.0 * totals[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * totals[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap
