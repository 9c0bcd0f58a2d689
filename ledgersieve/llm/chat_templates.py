"""A chat template whose output can be losslessly parsed back into turns."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]")

# Escaping inserts a backslash after the first character of a control string, even if it is already escaped.
_ESCAPABLE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(text[0])}(?=\\*+{re.escape(text[1:])})"
        for text in _CONTROL_STRINGS
    )
)
_ESCAPED_PATTERN = re.compile(rf"({_ESCAPABLE_PATTERN.pattern})\\")

_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<asked>.*?) \[/INST\]|(?:\[REPLY\]|\[ROLE\] (?P<role>.*?) \[/ROLE\]) (?P<said>.*?)</s>",
    re.DOTALL,
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape control strings, so ``[INST]`` becomes ``[\\INST]``. Other text is unchanged."""
    return _ESCAPABLE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return _ESCAPED_PATTERN.sub(r"\1", text)


def instruct_template(turns: Sequence[Turn]) -> str:
    """Render turns in the format ``<s>[ROLE] system [/ROLE] Be brief.</s>[INST] Hello [/INST][REPLY] Hi</s>``."""
    role_formats = {"user": "[INST] {text} [/INST]", "assistant": "[REPLY] {text}</s>"}
    default_format = "[ROLE] {role} [/ROLE] {text}</s>"
    rendered = (
        role_formats.get(role, default_format).format(
            role=escape(role), text=escape(text)
        )
        for role, text in turns
    )
    return "".join(["<s>", *rendered])


def parse_turns(formatted_text: str) -> Iterator[Turn]:
    """Parse the output of ``instruct_template`` back into turns."""
    for match in _TURN_PATTERN.finditer(formatted_text):
        if match["asked"] is not None:
            yield Turn("user", unescape(match["asked"]))
        else:
            yield Turn(
                "assistant" if match["role"] is None else unescape(match["role"]),
                unescape(match["said"]),
            )
