"""Synthetic test text, generated from random syllables in three artificial languages."""

from __future__ import annotations

import random

SYLLABLES = {
    "aa": "ka ke ki ko ku ra re ri ro na ne ni".split(),
    "bb": "sch ung ber heit ä ö ü lich ver ge ein pf".split(),
    "cc": "при вет ми ра до ска ло ны ть ся жи ве".split(),
}
DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, word_count: int = 120, language: str = "aa") -> str:
    rng = random.Random(f"{language}{seed}")
    sentences = []
    while word_count > 0:
        length = min(word_count, rng.randint(4, 12))
        word_syllables = (
            rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(length)
        )
        sentences.append(" ".join(map("".join, word_syllables)).capitalize() + ".")
        word_count -= length
    return " ".join(sentences)


def replace_word(text: str, word: str, position: int) -> str:
    words = text.split(" ")
    words.insert(position % (len(words) + 1), word)
    return " ".join(words)
