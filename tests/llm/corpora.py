"""Small synthetic corpora with duplicates, shared passages and edge cases."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "sun",
    "é",
    "ob",
    "ra",
    "vin",
    "ü",
    "do",
    "shi",
    "an",
    "pe",
]
COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé 😀 字\x00",
    "A\n\nb\r\nA\nA",
]


def words_of(text: str | None) -> list[str]:
    """Tokenize the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_word(rng: random.Random) -> str:
    """Generate a common word or a random sequence of syllables."""
    if rng.random() < 0.3:
        return rng.choice(COMMON_WORDS)
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, split into sentences and lines."""
    parts, starts_sentence = [], True
    for _ in range(n_words):
        token = (
            generate_word(rng).capitalize() if starts_sentence else generate_word(rng)
        )
        starts_sentence = rng.random() < 0.1
        parts.append(
            token + (rng.choice([". ", ". ", ".\n"]) if starts_sentence else " ")
        )
    return "".join(parts).strip()


def junk(rng: random.Random) -> str:
    """Generate low-quality text: symbol-heavy, all caps, or pipe-separated like a navigation menu."""
    text = generate_text(rng, rng.randint(60, 200))
    return rng.choice(
        [
            text.replace(" ", "### "),
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
        ]
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` random word substitutions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = generate_word(rng)
    return " ".join(tokens)


def generate_texts_with_duplicates(seed: int, n_texts: int = 40) -> list[str | None]:
    """Generate a shuffled corpus for deduplication tests.

    Includes unique texts, exact and near duplicates, shared passages, repetitive texts and edge
    cases.
    """
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 90)
    texts = [generate_text(rng, rng.randint(5, 250)) for _ in range(n_texts)]
    texts += [
        replace_random_words(rng, text, rng.randint(0, 4))
        for text in rng.choices(texts, k=n_texts // 2)
    ]
    texts += [
        f"{generate_text(rng, 30)} {shared_passage} {generate_text(rng, 30)}"
        for _ in range(n_texts // 4)
    ]
    texts += [
        "a" * 900,
        "é" * 333,
        "echo " * 200,
        f"{generate_text(rng, 25)} " * 8,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted_records(df: DataFrame, sort_col: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by ``sort_col``."""
    return df.toArrow().sort_by(sort_col).to_pylist()
