"""Token ids of a BPE tokenizer with word ends, word by word.

The tokenizer drops white space and never joins words across it, so the ids of
a text are those of its words in a row, and the ids of short words are kept for
reuse within a worker.  Words of plain Latin characters are new so often that
they go through the same merges many at a time, several times faster than
through the tokenizer itself; all other new words go through the tokenizer.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import regex
import tiktoken

#: Words kept for reuse in a worker, and the longest one kept, in characters.
KEPT_WORDS, KEPT_LENGTH = 200_000, 40
WORD_END = "</w>"
#: Printable Latin characters, which normalisation leaves as they are but for their case.
PLAIN = "\x21-\x7e\xa1-\xac\xae-ɏ"


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: Control characters, which plain words lack, that stand for the end of a part and the gap after it.
PART_END, GAP = 1, 2


class PlainWords:
    """The tokenizer's merges as ranks of byte strings, for many words in one call.

    Every part of a word ends with a mark.  The ranks begin with single bytes
    and with bytes that the mark follows, so these come together first, as the
    symbols that the tokenizer starts from.
    """

    def __init__(self, settings: dict):
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(f"\n|{pattern}").findall
        characters = byte_characters()
        special = {t["content"] for t in settings["added_tokens"]}
        vocabulary = settings["model"]["vocab"]
        tokens = sorted((t for t in vocabulary if t not in special), key=vocabulary.__getitem__)
        if [vocabulary[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError("ids must run from 0 without gaps")

        def written(token: str) -> bytes:
            return bytes(characters[c] for c in token.removesuffix(WORD_END)) + bytes([PART_END]) * token.endswith(WORD_END)

        ranks = {piece: rank for rank, piece in enumerate([bytes([b, *end]) for end in ([], [PART_END]) for b in range(256)])}
        for token in tokens:
            ranks.setdefault(written(token), len(ranks))
        self.ids = np.zeros(len(ranks), np.uint32)
        self.ids[[ranks[written(token)] for token in tokens]] = np.arange(len(tokens))
        self.newline = ranks[bytes([10, PART_END])]
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{chr(GAP)}]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[bytes]:
        parts = self.split("\n".join(words).lower())
        text = f"{chr(PART_END)}{chr(GAP)}".join(parts) + chr(PART_END)
        found = self.encoding.encode_to_numpy(text, disallowed_special=())
        cuts = np.flatnonzero(found == self.newline).tolist()
        data = self.ids[found].tobytes()
        return [data[4 * a : 4 * b] for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, len(found)])]


class WordTokenizer:
    """Ids of whole texts."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        self.plain = PlainWords(settings)
        special = "|".join(re.escape(t["content"]) for t in settings["added_tokens"])
        #: Of words on lines of their own, those that are not plain or hold the string of a special token.
        self.others = re.compile(f"^.*(?:[^{PLAIN}\\n]|{special}).*$", re.MULTILINE).findall
        self.kept: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word."""
        others = set(self.others("\n".join(words)))
        plain = [w for w in words if w not in others]
        found = dict(zip(plain, self.plain.encode(plain))) if plain else {}
        encoded = self.tokenizer.encode_batch(list(others), add_special_tokens=False) if others else []
        return found | {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(others, encoded)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text as little-endian 32-bit integers; words new to all of them are encoded together."""
        texts = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        kept = self.kept
        new = list(set().union(*texts).difference(kept))
        kept.update(self.encode_words(new))
        out = [b"".join(map(kept.__getitem__, words)) for words in texts]
        for w in new:
            if len(w) > KEPT_LENGTH:
                del kept[w]
        return out


@functools.lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)
