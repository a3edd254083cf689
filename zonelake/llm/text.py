"""Word splitting shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  In UTF-8 those six are single bytes, so
``bytes.split()`` finds exactly these words, and ``bytes.lower()`` lower-cases
exactly A-Z.
"""

from __future__ import annotations

SPACES = " \t\n\v\f\r"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for NULL."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words with A-Z lower-cased and every other character as it is."""
    return text.encode().lower().split() if text else []


def free_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, with underscores added until no column (in any case) has that name."""
    lowered = {name.lower() for name in taken}
    while wanted.lower() in lowered:
        wanted += "_"
    return wanted
