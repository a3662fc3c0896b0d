"""Brute-force Jaccard clustering of shingle sets, and synthetic texts to stress similarity joins."""

from __future__ import annotations

import random
from fractions import Fraction

from tests.llm.corpora import (
    replace_random_words,
    lower_ascii,
    generate_text,
    generate_texts_with_duplicates,
    words_of,
)


def get_shingles(text, width):
    tokens = words_of(lower_ascii(text))
    starts = range(max(len(tokens) - width + 1, 1 if tokens else 0))
    return {tuple(tokens[start : start + width]) for start in starts}


def build_adjacency_list(shingle_sets, threshold):
    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap >= threshold * (len(a) + len(b) - overlap)

    return [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]


def brute_force_clusters(texts, width, threshold):
    shingle_sets = [get_shingles(text, width) for text in texts]
    neighbors = build_adjacency_list(shingle_sets, Fraction(str(threshold)))
    components = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return [
        (i, len(shingle_sets[i]), components[i], len(neighbors[i]))
        for i in range(len(texts))
    ]


def generate_texts_with_large_clusters(seed):
    """Extend the base corpus with many near duplicates of one text and a chain of edits to it."""
    rng = random.Random(seed)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    variants = [
        replace_random_words(rng, chain[0], rng.randint(0, 3)) for _ in range(50)
    ]
    texts = [
        *generate_texts_with_duplicates(seed),
        *chain,
        *variants,
        "ONE",
        "a b",
        "A  b",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


def generate_templated_pages(unique_word_counts, n_template_words=93):
    """Generate pages that share a template, each followed by the given number of unique words."""
    template = [f"t{i}" for i in range(n_template_words)]
    suffixes = (
        [f"p{page}w{i}" for i in range(n)] for page, n in enumerate(unique_word_counts)
    )
    return [" ".join(template + suffix) for suffix in suffixes]
