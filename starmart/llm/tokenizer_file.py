"""Reading byte-pair vocabularies from tokenizer JSON files.

The file is read once on the Spark driver and its content is broadcast: a
vocabulary has a fixed size, whatever the number of documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import regex

# Pieces of a text longer than this are split at a safe place before matching,
# so that memory follows the piece and not the text.
PIECE_CHARS = 1 << 20
_WORD_END = regex.compile(r"\S(?=\s)")


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, merges in rank order, and special strings with their ids."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of tokenizer file ``name`` in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def parse_vocabulary(text: str) -> Vocabulary:
    spec = json.loads(text)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
              for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return Vocabulary(spec["model"]["vocab"], merges, special)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters, spare = [], 0x100
    for b in range(256):
        if b in plain:
            letters.append(chr(b))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


def special_pattern(special: dict[str, int]) -> regex.Pattern | None:
    if not special:
        return None
    longest_first = sorted(special, key=len, reverse=True)
    return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a very long text between a word and the white space after it.

    No pre-token of the supported patterns crosses such a place.
    """
    start = 0
    while len(text) - start > limit:
        cut = _WORD_END.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text
