"""The default chat template, which round-trips any text losslessly.

A conversation ending in an assistant turn renders as ``<s>[SYS]...[/SYS][INST]...[/INST]...</s>``.
Other roles render as ``[ROLE]tool[/ROLE]...[/TURN]``. Markers inside the text are escaped by inserting
a backslash after their first character, even if there are already backslashes there.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

Turn = tuple[str, str]
"""A ``(role, text)`` pair."""

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
ROLE_OPENING = "[ROLE]"
ROLE_CLOSING = "[/ROLE]"
OTHER_CLOSING = "[/TURN]"
MARKERS = (
    BOS_TOKEN,
    *(
        marker
        for delimiters in ROLE_DELIMITERS.values()
        for marker in delimiters
        if marker
    ),
)
MARKERS += (ROLE_OPENING, ROLE_CLOSING, OTHER_CLOSING)

_MARKER = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_MARKER_START = "|".join(
    rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})" for marker in MARKERS
)
_UNESCAPED = re.compile(f"({_MARKER_START})")
_ESCAPED = re.compile(rf"({_MARKER_START})\\")


def escape(text: str) -> str:
    """Escape all template markers in ``text``."""
    return _UNESCAPED.sub(r"\1\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Remove the escaping added by ``escape``."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string."""
    parts = [BOS_TOKEN]
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            ROLE_OPENING + escape(role) + ROLE_CLOSING,
            OTHER_CLOSING,
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse(rendered: str) -> list[Turn]:
    """Parse the output of ``render`` back into turns."""
    turns = []
    role_by_marker = {closing: role for role, (_, closing) in ROLE_DELIMITERS.items()}
    parts = _MARKER.split(rendered)
    for text, marker in zip(parts[::2], parts[1::2]):
        if marker == ROLE_CLOSING:
            role_by_marker[OTHER_CLOSING] = unescape(text)
        elif marker in role_by_marker:
            turns.append((role_by_marker[marker], unescape(text)))
    return turns
