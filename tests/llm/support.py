"""Synthetic corpus helpers and pure Python reference implementations shared across tests."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.brute_force import connected_components
from tests.support import create_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _digest _salt _row anchor best bucket class_id count digest doc found gram id key kept label length measures
    n_words number offset original page payload piece place rank regex row share shares size start text_id token
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", list(rows)).repartition(3)
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words. Texts from different seeds are very unlikely to share a phrase."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def find_duplicate_word_positions(
    words: list[str], n: int, ngram_counts: Counter
) -> set[int]:
    """Return the word positions covered by an n-gram that occurs more than once in ``ngram_counts``."""
    starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, n))
        if ngram_counts[ngram] > 1
    ]
    return {start + offset for start in starts for offset in range(n)}


def shingle_weights(text: str | None) -> dict[tuple, float]:
    words = words_of(text and text.lower())
    return {
        shingle: 1 + math.log(count)
        for shingle, count in Counter(word_ngrams(words, 5) or [tuple(words)]).items()
    }


def weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def cluster_by_brute_force(texts: dict[int, str | None]) -> list[tuple[int, int]]:
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    edges = [
        pair
        for pair in combinations(weights, 2)
        if weighted_jaccard(weights[pair[0]], weights[pair[1]]) >= 0.8 - 1e-9
    ]
    return sorted(
        (doc_id, min(cluster))
        for cluster in connected_components(weights, edges)
        for doc_id in cluster
    )
