"""Cutting texts into units that tokenizers treat on their own."""

from __future__ import annotations

import re

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


def spaced_parts(text: str) -> list[str]:
    """Cut ``text`` at every space that follows a character other than white space.

    Joining the parts with a space restores the text. No token of a byte-level or piece tokenizer
    reaches across such a cut, so each part after the first, with its space before it, can be
    tokenized alone and its result be reused wherever it occurs again.
    """
    if _SPACE_AFTER_SPACE.search(text):
        return _SPACE_AFTER_WORD.split(text)
    return text.split(" ")
