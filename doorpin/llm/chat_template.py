"""A chat template that serializes conversation turns to text and parses them back losslessly.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Within a turn's text or role, backslashes are doubled and control strings are escaped with a backslash after their
first character, as in ``<\\/s>``. This prevents message content from closing its own turn or opening another.
"""

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"

# Opening and closing delimiters for the standard roles, followed by the three delimiters used for any other role.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_OF_TEXT = "[/TEXT]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for delimiters in ROLE_DELIMITERS.values() for delimiter in delimiters),
    _ROLE,
    _TEXT,
    _END_OF_TEXT,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and control strings in ``text``."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, escaped text and suffix."""
    prefix, suffix = ROLE_DELIMITERS.get(role) or (
        f"{_ROLE}{escape(role)}{_TEXT}",
        _END_OF_TEXT,
    )
    return prefix, escape(text), suffix


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation."""
    role_by_prefix = {prefix: role for role, (prefix, _) in ROLE_DELIMITERS.items()}
    parts = _CONTROL_PATTERN.split(formatted)
    for before, delimiter, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if delimiter in role_by_prefix:
            yield role_by_prefix[delimiter], unescape(after)
        elif delimiter == _TEXT:
            yield unescape(before), unescape(after)
