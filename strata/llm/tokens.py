"""Token ids of whole texts, with words that were seen before taken from a cache.

For the common kinds of byte-pair tokenizers a text's ids are the ids of its
space-separated parts, one after another: no token spans a space that is followed by
another character. Encoding each distinct part once is several times faster than encoding
every text, and gives the same ids. Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_SPLIT = re.compile(r" (?=\S)")
_NEAR_BREAK = re.compile(r"\A\n|\s\s|\n\Z")

#: Marks that tokenizers keep apart from a letter before them, however many follow each other.
_MARKS = ".,;:!?#$%&*"

#: Letters below this one are composed and have a lower-case form of one letter.
_LATIN_END = "\u0130"

#: How byte-level tokenizers write bytes that are no printable Latin-1 characters: as 256, 257 and so on.
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _kind(config: dict) -> str:
    """spaced: a part takes the space before it along. plain: white space is dropped. whole: neither is sure."""
    before = config.get("pre_tokenizer") or {}
    steps = before.get("pretokenizers", [before])
    if any(set(_MARKS + " ") & set(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]
           for t in config.get("added_tokens") or []) or config.get("truncation") or config["model"].get("dropout"):
        return "whole"
    if steps[0].get("type") == "ByteLevel" and steps[0].get("use_regex") and not steps[0].get("add_prefix_space"):
        return "spaced" if len(steps) == 1 and not config.get("normalizer") else "whole"
    drops_space = steps[0].get("type") == "Split" and steps[0].get("invert") and steps[0].get("behavior") == "Removed"
    return "plain" if drops_space and "[^\\s" in steps[0]["pattern"].get("Regex", "") else "whole"


class _Parts(dict):
    """Ids by part of a text, computed at the first look-up.

    Letters, marks after them and a line break are separate for these tokenizers, so a new
    part is put together from smaller ones where it can be, and a word of Latin letters
    goes straight to the merge rules. A full cache stays as it is: frequent parts come early."""

    def __init__(self, tokenizer, kind: str, later: bool, most: int):
        super().__init__()
        self._most = most
        self._tokenizer, self._merge = tokenizer, tokenizer.model.tokenize
        self._before = " " if later and kind == "spaced" else ""
        self._space = "\u0120" if self._before else ""
        self._lower = kind == "plain"
        self.line_start = self

    def __missing__(self, part: str) -> bytes:
        if part.isalpha() and (part.isascii() or max(part) < _LATIN_END):
            word = part.lower() if self._lower else part
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array("I", [t.id for t in self._merge(self._space + word)]).tobytes()
        elif (word := part.rstrip(_MARKS)) != part and word[-1:].lower().isalpha():
            ids = self[word] + self.line_start[part[len(word):]]
        elif part.count("\n") == 1 and not _NEAR_BREAK.search(part):
            head, tail = part.split("\n")
            ids = self[head] + self.line_start["\n"] + self.line_start[tail]
        else:
            ids = array("I", self._tokenizer.encode(self._before + part, add_special_tokens=False).ids).tobytes()
        if len(self) < self._most:
            self[part] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without adding special tokens."""

    def __init__(self, path: str, most_cached: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self.kind = _kind(json.load(file))
        self._first = _Parts(self._tokenizer, self.kind, False, most_cached // 4)
        self._later = _Parts(self._tokenizer, self.kind, True, most_cached)
        self._later.line_start = self._first

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        if self.kind == "whole":
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        parts = _SPLIT.split(text) if self.kind == "spaced" and _ODD_SPACE.search(text) else text.split(" ")
        first = self._first[parts[0]]
        return first + b"".join(map(self._later.__getitem__, parts[1:]))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per process and file, so that tasks of the same worker share its cache."""
    return Encoder(path)
