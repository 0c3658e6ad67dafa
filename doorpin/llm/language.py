"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent n-grams of one to three characters, taken from lower-cased runs of letters padded
with a space at each end. A text is assigned the language whose n-gram ranking is closest to its own.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from doorpin.llm.arrays import counts_to_offsets, explode_indices, find_runs
from doorpin.llm.tasks import map_batches, apply_text_kernel, text_or_empty, slice_texts
from doorpin.operators.joins import top_k_per_key

UNDETERMINED = "und"
MAX_PROFILE_ROWS = 500_000


class _LanguageModel(NamedTuple):
    """Language profiles. ``grams`` are packed and sorted; ``entries`` holds each language's ``grams`` indices and ranks."""

    languages: list[str]
    grams: np.ndarray
    entries: list[tuple[np.ndarray, np.ndarray]]
    penalty: int


def train_profiles(docs: DataFrame, size: int = 1000) -> DataFrame:
    """Return ``lang``, ``gram`` and one-based ``rank`` for the ``size`` most frequent n-grams of each language.

    Every row of ``docs`` (``text``, ``lang``) with a non-null language is counted, without truncation or
    deduplication. Ties are broken in code point order. Counts are pre-aggregated before the shuffle, so a dominant
    language does not cause skew.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    ).dropna(subset="lang")
    partial_counts = map_batches(
        labelled, _count_by_language, "lang string, gram string, count bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return top_k_per_key(totals, ["lang"], [desc("count"), "gram"], size, "rank").drop(
        "count"
    )


def identify_language(
    text: Column | str, profiles: DataFrame, text_grams: int = 400
) -> Column:
    """Return a struct of the nearest language ``lang`` and its ``score``, computed from the text alone.

    The out-of-place distance sums the rank differences between the text and the language profile over the full
    text's ``text_grams`` most frequent n-grams; a missing n-gram is penalized by the profile length. The score is 1
    at zero distance and 0 at the maximum possible distance. Ties are broken by language name.

    A text that is null or has no letters is ``und`` with score 0, as is every text if there are no profiles. The
    profiles are sent to every task, so more than ``MAX_PROFILE_ROWS`` rows raise a ``ValueError``.
    """
    return apply_text_kernel(
        _nearest_profiles,
        "lang string, score double",
        text,
        _load_model(profiles, text_grams),
        text_grams,
    )


def filter_by_language_score(
    docs: DataFrame, profiles: DataFrame, min_score: float = 0.4
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``text`` scores at least ``min_score`` against some profile.

    This removes texts without letters, including null and empty ones, and those in an unknown script or made of
    random letters, which score about 0.3. A script with thousands of characters needs longer profiles to reach the
    same scores. No other column is checked, so ids may be null or duplicated.
    """
    prediction = identify_language("text", profiles)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, n-grams and counts, sorted by group and n-gram.

    An n-gram is a zero-padded row of three code points. Characters are dictionary-encoded, with 0 for padding and
    1 for space, so that a group id and an n-gram fit in one integer key.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(character.lower()[0] if character.isalpha() else " ")
        for character in map(chr, unique_code_points)
    ]
    alphabet, alphabet_idx = np.unique(
        np.array([0, *normalized], np.uint32), return_inverse=True
    )
    bits = (len(alphabet) - 1).bit_length()
    key_type = (
        np.uint32 if 3 * bits + int(group_ids.max()).bit_length() <= 32 else np.uint64
    )
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, key_type)
    symbol_lookup[unique_code_points] = alphabet_idx[1:]

    symbols = symbol_lookup[code_points]
    is_letter = symbols > 1
    unigrams = (
        np.repeat(group_ids.astype(key_type), list(map(len, padded))) << bits | symbols
    ) << 2 * bits
    bigrams = unigrams[:-1] | symbols[1:] << bits
    trigrams = bigrams[:-1] | symbols[2:]
    keys = np.concatenate(
        [
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
    keys.sort()
    run_starts, counts = find_runs(keys)
    keys = keys[run_starts]
    grams = np.stack(
        [alphabet[keys >> shift * bits & (1 << bits) - 1] for shift in (2, 1, 0)],
        axis=1,
    )
    return (keys >> 3 * bits).astype(np.int64), grams, counts


def _pack_ngrams(grams: np.ndarray) -> np.ndarray:
    first, second, third = grams.astype(np.int64).T
    return first << 42 | second << 21 | third


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice_ngrams(batch_slice: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch_slice["lang"].dictionary_encode()
        lang_ids, grams, counts = _count_ngrams(
            batch_slice["text"], languages.indices.to_numpy()
        )
        gram_strings = pa.array(grams.view("<U3").ravel(), pa.string())
        return pa.record_batch(
            {
                "lang": languages.dictionary.take(lang_ids),
                "gram": gram_strings,
                "count": counts,
            }
        )

    for batch in batches:
        partial_counts = pa.Table.from_batches(
            [count_slice_ngrams(batch[rows]) for rows in slice_texts(batch["text"])]
        )
        totals = partial_counts.group_by(["lang", "gram"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.select(["lang", "gram", "count_sum"]).rename_columns(
            partial_counts.column_names
        ).to_batches()


def _load_model(profiles: DataFrame, text_grams: int) -> _LanguageModel:
    table = (
        profiles.select("lang", "gram", "rank").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have more than {MAX_PROFILE_ROWS} rows; are the labels really languages?"
        )
    languages, lang_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    code_points = (
        np.array(table["gram"].to_pylist(), "<U3").view(np.uint32).reshape(-1, 3)
    )
    # Append a sentinel for unknown n-grams; it sorts after every real n-gram and is in no profile.
    grams, gram_idx = np.unique(
        np.append(_pack_ngrams(code_points), np.iinfo(np.int64).max),
        return_inverse=True,
    )
    ranks = table["rank"].to_numpy()
    entries = [
        (gram_idx[:-1][lang_ids == lang_id], ranks[lang_ids == lang_id])
        for lang_id in range(len(languages))
    ]
    return _LanguageModel(
        languages.tolist(), grams, entries, int(ranks.max(initial=text_grams))
    )


def _build_text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, packed n-gram and rank for the ``size`` most frequent n-grams of each text."""
    text_idx, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    distinct_counts = np.bincount(text_idx, minlength=len(texts))
    max_count = counts.max(initial=0)
    index_bits = len(counts).bit_length()
    order = (
        np.sort(
            (text_idx * max_count + max_count - counts) << index_bits
            | np.arange(len(counts))
        )
        & (1 << index_bits) - 1
    )
    text_idx, positions = explode_indices(np.minimum(distinct_counts, size))
    return (
        text_idx,
        _pack_ngrams(
            grams[order[counts_to_offsets(distinct_counts)[text_idx] + positions]]
        ),
        positions + 1,
    )


def _nearest_profiles(
    texts: pa.Array, model: _LanguageModel, text_grams: int
) -> pa.StructArray:
    text_idx, grams, ranks = _build_text_profiles(texts, text_grams)
    gram_idx = np.searchsorted(model.grams, grams)
    gram_idx[model.grams[gram_idx] != grams] = -1
    max_distances = np.bincount(text_idx, minlength=len(texts)) * model.penalty

    # ``und`` comes last and has the maximum distance, so ties always resolve to a real language.
    distances = np.tile(max_distances.astype(float), (len(model.languages) + 1, 1))
    for lang_id, (profile_gram_idx, profile_ranks) in enumerate(model.entries):
        rank_lookup = np.full(len(model.grams), 2 * model.penalty)
        rank_lookup[profile_gram_idx] = profile_ranks
        rank_diffs = np.minimum(np.abs(rank_lookup[gram_idx] - ranks), model.penalty)
        distances[lang_id] = np.bincount(text_idx, rank_diffs, len(texts))
    nearest = np.where(
        max_distances > 0, distances.argmin(axis=0), len(model.languages)
    )
    scores = (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
    lang_names = pa.array([*model.languages, UNDETERMINED]).take(nearest)
    return pa.StructArray.from_arrays([lang_names, scores], ["lang", "score"])
