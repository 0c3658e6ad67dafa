"""Allow or block URLs by pattern rules, using only DataFrame operations.

Each rule is indexed by its literal token that occurs in the fewest URLs. Joining on a URL's tokens then gives a few
candidate rules, and only their regular expressions are evaluated, however many rules there are.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    translate,
)

from doorpin.operators.joins import lookup
from doorpin.sources.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add to each page the ``host`` and ``path`` of its ``url``, the best matching ``rule`` and a ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; the path runs from there
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has a ``pattern`` such as ``example.org/news/`` and a ``verdict``, ``allow`` or ``block``. A rule matches
    its host and all subdomains if its path is a prefix of the URL's. ``*`` matches any characters within the host
    or within the path. The longest matching pattern wins; ties go to ``block``, then to the pattern that sorts last.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a null or empty pattern or any
    other verdict are ignored, and rules are deduplicated.

    Duplicate pages are preserved, empty input gives no rows, and the four new columns replace any of the same name.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_pages = pages.select(
        struct("*").alias("page"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    token_array = array_append(
        _extract_url_tokens(col("host"), col("path"), "[A-Za-z0-9]+"), _MATCH_ALL_TOKEN
    )
    url_tokens = parsed_pages.select(
        "host", "path", explode(token_array).alias("token")
    )

    candidates = lookup(
        url_tokens, materialize(index_rules(rules, url_tokens)), "token", "inner"
    )
    best_matches = (
        candidates.filter(regexp_like(concat("host", "path"), col("regex")))
        .groupBy("host", "path")
        .agg(F.max(struct(length("pattern"), "verdict", "pattern")).alias("best"))
    )
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("best.pattern"),
        "verdict": coalesce("best.verdict", lit(default)),
    }
    passthrough_columns = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in new_columns
    }
    joined = lookup(parsed_pages, best_matches, ["host", "path"])
    return joined.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | new_columns).items()
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct valid rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``.

    A token is eligible only if it is a complete token of every matching URL, which excludes tokens next to a ``*``
    or at the very end of the path. A rule with no eligible token is a candidate for all URLs.
    """
    host = _lower_ascii(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    literals = F.filter(
        _extract_url_tokens(host, concat(path, lit("*")), "[A-Za-z0-9*]+"),
        lambda token: ~token.contains("*"),
    )
    valid_rules = rules.filter(
        (col("pattern") != "") & col("verdict").isin("allow", "block")
    )
    rule_tokens = valid_rules.select(
        "pattern", "verdict", explode_outer(literals).alias("token")
    )
    rule_tokens = materialize(rule_tokens.fillna(_MATCH_ALL_TOKEN, "token"))

    occurrences = lookup(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        "token",
        "left_semi",
    )
    token_counts = lookup(
        rule_tokens, occurrences.groupBy("token").count(), "token"
    ).fillna(0, "count")
    indexed_rules = token_counts.groupBy("pattern", "verdict").agg(
        F.min(struct("count", "token"))["token"].alias("token")
    )

    # Atomic groups match each path literal at its first occurrence without backtracking, for linear time.
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        lit("(?![^/])(?>"),
        _wildcard_to_regex(path, wildcard=")(?>.*?"),
        lit(")"),
    )
    return indexed_rules.withColumn("regex", regex)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_tokens(host: Column, path: Column, token_pattern: str) -> Column:
    """Return the distinct matches of ``token_pattern``. A leading slash distinguishes path tokens from host tokens."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(token_pattern), 0) for part in (host, path)
    )
    return array_union(
        host_tokens, transform(path_tokens, lambda token: concat(lit("/"), token))
    )


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard))
