"""Chat template that delimits turns and escapes their content to prevent control marker injection."""

import re
from collections.abc import Iterable, Iterator

# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

# Custom roles are named explicitly, e.g. ``[ROLE]tool[TURN]...[/TURN]``. A turn without a role starts at ``[TURN]``.
ROLE = "[ROLE]"
TURN = "[TURN]"
END_OF_TURN = "[/TURN]"

_CONTROL_MARKERS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE,
    TURN,
    END_OF_TURN,
]
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_MARKERS))})")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


class ChatTemplate:
    """Renders and parses turns, escaping control markers and the tokenizer's ``special_strings``.

    Escaping inserts a backslash after the first character, even if one is already there, so it is always reversible.
    """

    def __init__(self, special_strings: Iterable[str] = ()):
        parts = [
            (re.escape(marker[0]), re.escape(marker[1:]))
            for marker in (*_CONTROL_MARKERS, *special_strings)
        ]
        self._bare = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in parts)
        )

    def escape(self, text: str) -> str:
        """Escape all control markers and special strings in ``text``."""
        return self._bare.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, role: str | None, text: str) -> tuple[str, str, str]:
        """Return the opening marker, escaped body and closing marker of a turn."""
        fallback_markers = (
            TURN if role is None else ROLE + self.escape(role) + TURN
        ), END_OF_TURN
        opening, closing = ROLE_MARKERS.get(role, fallback_markers)
        return opening, self.escape(text), closing

    def parse(self, formatted: str) -> Iterator[tuple[str | None, str]]:
        """Yield ``(role, text)`` for each turn in a rendered conversation."""
        parts = _CONTROL_PATTERN.split(formatted)
        custom_role = None
        for marker, content in zip(parts[1::2], map(self.unescape, parts[2::2])):
            if marker == TURN or marker in _ROLE_BY_OPENING_MARKER:
                yield _ROLE_BY_OPENING_MARKER.get(marker, custom_role), content
            custom_role = content if marker == ROLE else None
