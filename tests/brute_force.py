"""Brute-force Python reference implementations used to verify the Spark implementations."""

import csv
import re

ABBREVIATIONS = {
    "STREET": "ST",
    "ROAD": "RD",
    "DRIVE": "DR",
    "AVENUE": "AVE",
    "CIRCLE": "CIR",
    "LANE": "LN",
    "GARDENS": "GDNS",
}


def clean(text: str | None) -> str:
    return " ".join(
        ABBREVIATIONS.get(word, word)
        for word in re.findall(r"[^\t-\r ,.]+", (text or "").upper())
    )


def key_of(row, with_city: bool = True) -> str:
    fields = [
        field
        for field in ("address1", "city", "state", "zip", "country")
        if with_city or field != "city"
    ]
    return clean(" ".join(row[field] or "" for field in fields))


def is_usable(place) -> bool:
    return (
        None not in (place["lat"], place["lng"])
        and abs(place["lat"]) <= 90
        and abs(place["lng"]) <= 180
    )


def get_index_keys(places) -> set[str]:
    return {
        key_of(place, with_city)
        for place in filter(is_usable, places)
        for with_city in (True, False)
    } - {""}


def parse_csv_records(lines: list[str]) -> list[tuple[int, int, list[str]]]:
    """Return each record's first line, last line (both zero-based) and fields, as parsed by ``csv.reader``."""
    reader = csv.reader([line + "\n" for line in lines[:-1]] + lines[-1:])
    records, first_line = [], 0
    for fields in reader:
        if fields:
            records.append((first_line, reader.line_num - 1, fields))
        first_line = reader.line_num
    return records


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 0.0


def trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def connected_components(vertices, edges) -> set[frozenset]:
    components = {vertex: {vertex} for vertex in vertices}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as 0.5."""
    positives, negatives = (
        [score for label, score in labelled_scores if label is target]
        for target in (True, False)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
