"""Synthetic test texts and text helpers. Many of the texts are deliberately malformed."""

import random
import re

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "  Two  WORDS \n",
    "a\n\na\n a\na\n\n",
    "1234 5678 !?",
    "no\xa0break space　here\x1c\x85",
    "\x00 nul\x00byte \x7f",
    "▁literal ▁▁ <s> </s> <unk> <0x41> <|endoftext|>",
    "ÀÉÎ İstanbul ẞ ǅ ﬁ é",
    "日本語のテキスト、空白なし。",
    "📚👩‍👩‍👧 \U0010ffff ﻿�",
    "x" * 700 + "é" * 400 + " " * 600 + "end",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def prose(
    seed: int, words: int, syllables: str = "th er an re on in ed ly es ti ou st"
) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(words):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."
