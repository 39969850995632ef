"""Brute-force reference implementations that compute the operators' expected results."""

import base64
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import add, mul
from pathlib import Path

import tiktoken
import xxhash

from pagereel.llm.pieces import SPLIT_PATTERN, resolve_tokenizer_path
from pagereel.llm.queries import RANKS_FILE


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(texts: list[str | None], n: int) -> list[list[str]]:
    docs = list(map(words, texts))
    ngrams = [
        [tuple(doc[pos : pos + n]) for pos in range(len(doc) - n + 1)] for doc in docs
    ]
    counts = Counter(gram for grams in ngrams for gram in grams)
    covered = [
        {
            pos + i
            for pos, gram in enumerate(grams)
            if counts[gram] > 1
            for i in range(n)
        }
        for grams in ngrams
    ]
    return [
        [word for pos, word in enumerate(doc) if pos not in removed]
        for doc, removed in zip(docs, covered)
    ]


def without_similar_lines(
    texts: list[str | None], threshold: float
) -> list[str | None]:
    (numerator, denominator), seen, results = (
        Fraction(str(threshold)).as_integer_ratio(),
        set(),
        [],
    )
    for text in texts:
        unique_lines = []
        for line in (text or "").split("\n"):
            tokens = frozenset(words(line))
            if not tokens or all(
                len(tokens & other) * denominator < len(tokens | other) * numerator
                for other in seen
            ):
                unique_lines.append(line)
            seen.add(tokens)
        results.append(None if text is None else "\n".join(unique_lines))
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    offsets = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[pos : pos + shingle_size]).encode(), 42)
        for pos in offsets
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node |= dict.fromkeys(
                component_by_node[dst], component_by_node[src]
            )
    return set(map(frozenset, component_by_node.values()))


def hamming_groups(hashes, radius: int) -> set[frozenset]:
    edges = (
        pair
        for pair in combinations(set(hashes), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    return connected_components(hashes, edges)


def nearest_neighbors(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return (query ID, rank, ID, score) for each query's top ``k`` same-dimension vectors by dot product."""
    rows = []
    for query_id, query in queries:
        candidates = [
            (key, vector)
            for key, vector in vectors
            if key != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-reduce(add, map(mul, query, vector), 0), key)
            for key, vector in candidates
        )
        rows += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def mix_targets(docs: list[tuple], weights: tuple, max_epochs: int = 3) -> dict:
    """Compute the target word count per source from (source, text) pairs."""
    word_counts = defaultdict(int)
    for source, text in docs:
        word_counts[source] += len(words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    uncapped = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = sum(word_counts.values()) - sum(capped.values())
        targets = {
            source: Fraction(remaining * weight, sum(uncapped.values()))
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped
                if targets[source] > max_epochs * word_counts[source]
            ]
        ):
            return {
                source: float(target) for source, target in (targets | capped).items()
            }
        for source in over_cap:
            capped[source] = max_epochs * word_counts[source]
            del uncapped[source]


def reference_bpe(pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
