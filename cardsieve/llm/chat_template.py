"""Chat turn markers, and escaping that prevents a turn's text from being parsed as a marker."""

import re
from collections.abc import Iterator

WINDOW_START = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Any other role is named explicitly: [ROLE]tool[TURN]text[/TURN].
OTHER_MARKERS = ("[ROLE]", "[TURN]", "[/TURN]")
# Terminates a turn fragment when the turn continues in the next fragment.
CONTINUATION_MARKER = "[MORE]"
MARKERS = (
    WINDOW_START,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
    CONTINUATION_MARKER,
)

_ANY_MARKER = "|".join(map(re.escape, MARKERS))
_MARKER_START = re.compile(f"(?={_ANY_MARKER}).")
_MARKER_SPLITTER = re.compile(f"({_ANY_MARKER})")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each marker."""
    text = text.replace("\\", "\\\\")
    return _MARKER_START.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(role, text, continues)`` for each turn or turn fragment."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    parts, role = _MARKER_SPLITTER.split(formatted), ""
    for text, marker in zip(parts[::2], parts[1::2]):
        if marker in role_by_marker:
            role = role_by_marker[marker]
        elif marker == OTHER_MARKERS[1]:
            role = unescape(text)
        elif marker not in (WINDOW_START, OTHER_MARKERS[0]):
            yield role, unescape(text), marker == CONTINUATION_MARKER
