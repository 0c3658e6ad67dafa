"""Usernames, emails and repeatable random draws."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, conv, lit, md5, substring

from doorpin.functions.text import ASCII_SPACE_CLASS, or_empty

# The domain of generated members' email addresses.
EMAIL_DOMAIN = "test.com"


def username(first_name: Column | str, last_name: Column | str) -> Column:
    """The first name's first character, then the last name. Case, spaces and punctuation stay."""
    return concat_ws("", substring(first_name, 1, 1), last_name)


def email(user: Column | str, domain: str = EMAIL_DOMAIN) -> Column:
    """``<user>@<domain>``, without validation."""
    return concat(user, lit(f"@{domain}"))


def is_email(text: Column | str) -> Column:
    """Whether a text has exactly one @, with text on both sides and no ASCII white space."""
    return or_empty(text).rlike(
        rf"^[^@{ASCII_SPACE_CLASS}]++@[^@{ASCII_SPACE_CLASS}]++\z"
    )


def deterministic_random(row_id: Column | str, stream: str, seed: int) -> Column:
    """A uniform 60-bit number: the first 15 hexadecimal digits of the MD5 of ``<seed>:<stream>:<id>``.

    Unlike ``rand(seed)`` it does not depend on partitioning or retries, and any other system can
    reproduce it. Streams with different names are independent.
    """
    digest = md5(concat_ws(":", lit(f"{seed}:{stream}"), row_id))
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint")


def sample_index(
    row_id: Column | str, size: int, stream: str, seed: int, skip_first: bool = True
) -> Column:
    """A uniform position in a pool of ``size`` entries; never position 0 with ``skip_first``."""
    skipped = int(skip_first)
    if size <= skipped:
        raise ValueError(
            f"the pool for the '{stream}' draw has {size} line(s) but needs at least {skipped + 1}"
        )
    return deterministic_random(row_id, stream, seed) % (size - skipped) + skipped
