"""Vocabularies of SentencePiece models and the words they are applied to.

These models merge neighbouring pieces, the best-scored first, until none can be merged. A word's encoding
is the one row of pieces in which any two neighbours would be left as they are.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache

from fleetlake.llm.words import spaced_parts

#: SentencePiece's sign for a space.
SPACE = "▁"
#: Words of up to SHORT characters are remembered between batches, up to REMEMBERED of them.
SHORT, REMEMBERED = 12, 600_000
#: Characters of text that are tokenized together.
CHARACTERS_AT_ONCE = 2_000_000
#: Pairs of pieces that are remembered.
REMEMBERED_PAIRS = 2_000_000


class Neighbours(dict):
    """Whether merging leaves two pieces side by side, by ``left * number of pieces + right``.

    They stay unless something else would have been merged across their border before they were whole. So
    both are taken apart again, the one merged last first, and each pair that met at the border is looked at.
    """

    def __init__(self, scores: dict[str, float]):
        self.names = list(scores)
        place = {name: i for i, name in enumerate(self.names)}
        self.turn = {name: -score for name, score in scores.items() if len(name) > 1}  # when a piece is merged
        self.turns = [self.turn.get(name, -1) for name in self.names]
        parts = [self._merged(name, 2) for name in self.names]
        self.parts = [tuple(place.get(part, -1) for part in pair) for pair in parts]

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """The parts of a short text when all that can be is merged, or only ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            turns = [self.turn.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            if min(turns) == float("inf"):
                break
            at = turns.index(min(turns))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def __missing__(self, pair: int) -> bool:
        (left, right), before = divmod(pair, len(self.names)), float("inf")
        both = self.names[left], self.names[right]
        if len(set("".join(both))) == 1:  # runs of spaces all have the same score, so they grow from the left
            return self._remember(pair, self._merged("".join(both)) == [*both])
        while left >= 0 and right >= 0:
            if self.turn.get(self.names[left] + self.names[right], before) < before:
                return self._remember(pair, False)
            if self.turns[left] > self.turns[right]:
                before, left = self.turns[left], self.parts[left][1]
            elif self.turns[right] >= 0:
                # Of equal merges the left one comes first, and that is the one across the border.
                before, right = self.turns[right] + 0.5, self.parts[right][0]
            else:
                break
        return self._remember(pair, True)

    def _remember(self, pair: int, apart: bool) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        self[pair] = apart
        return apart


@dataclass
class Vocabulary:
    """Pieces with their ids. A character without a piece becomes its UTF-8 bytes."""

    ids: dict[str, int]
    bytes_ids: dict[int, int]
    apart: Neighbours  # pieces are numbered there in the order of ``ids``
    known: dict = field(default_factory=dict)  # what this process has found out about short words

    def forget(self) -> None:
        """Drop what is known of long words, and of all if there are too many."""
        short = {word: found for word, found in self.known.items() if len(word) <= SHORT}
        self.known = short if len(short) <= REMEMBERED else {}


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file's content; the driver reads it and sends it along, as executors may not have it."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def vocabulary(model: bytes, purpose: str) -> Vocabulary:
    """The vocabulary of a model that marks spaces at the beginning of words and falls back to bytes.

    Each ``purpose`` has its own, as it remembers other facts about words.
    """
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = lambda i: m.is_unknown(i) or m.is_control(i) or m.is_unused(i) or m.is_byte(i)
    ids = {m.id_to_piece(i): i for i in range(m.get_piece_size()) if not special(i)}
    if any(SPACE in piece.lstrip(SPACE) for piece in ids):
        raise ValueError("pieces that reach over several words aren't supported")
    scores = {piece: m.get_score(i) for piece, i in ids.items()}
    return Vocabulary(ids, {b: m.piece_to_id(f"<0x{b:02X}>") for b in range(256)}, Neighbours(scores))


def words_of(text: str | None) -> list[str]:
    """The parts of a text that are tokenized on their own; each has a space before it, also the first."""
    if not text:
        return []
    first, *rest = spaced_parts(text.replace(SPACE, " "))
    # A space at the very beginning follows the one that is put there, so it isn't a cut.
    return [first, *rest] if first or not rest else [f" {rest[0]}", *rest[1:]]
