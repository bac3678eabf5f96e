"""Token ids of whole texts from a byte-level BPE file of the ``tokenizers`` library.

Byte-level BPE never merges across a word boundary, so a text's ids are the ids of its words
in order. :class:`TextEncoder` lets the library encode each word once and keeps the result;
later occurrences are one dictionary lookup. Texts whose white space the word rule does not
cover exactly go to the library whole, so ids always equal those of encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

# Words kept per Python worker before the store is emptied and filled again.
KEPT_WORDS = 1_500_000
# White space other than blanks and line feeds. The first four controls count as white space
# for Python but not for the tokenizers' patterns.
_SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
_OTHER_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_WORDS = re.compile(r"\s*\S+|\s+")
_FINAL_MARKS = ".,!?;:"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class TextEncoder(dict):
    """Maps a word to its ids as little-endian 32-bit integers.

    The key is the word alone if one blank stands before it, or a line feed and the word.
    """

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        # Texts that hold one of these go to the library whole, which gives it its own id.
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.model = self.library.model
        self.letters = _byte_letters()
        self.drops_space = self.library.normalizer is not None
        self.blank = "" if self.drops_space else " "
        self.marks = {m: self._whole(m) for m in _FINAL_MARKS}
        self.line_feed = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, blank: str) -> bytes:
        """Ids of a word with ``blank`` before it; a final mark is a word of its own."""
        given, mark = blank + word, b""
        if word[-1:] in self.marks and word[:-1].isalpha():
            word, mark = word[:-1], self.marks[word[-1]]
        plain = word if not self.drops_space or word.isascii() else self.library.normalizer.normalize_str(word)
        if not plain.isalpha():
            return self._whole(given)
        written = (blank + (plain.lower() if self.drops_space and plain.isascii() else plain)).encode()
        return array("I", [t.id for t in self.model.tokenize(written.decode("latin-1").translate(self.letters))]).tobytes() + mark

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids = self.line_feed + self._word(word[1:], "") if word[:1] == "\n" else self._word(word, self.blank)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if not text or any(c in text for c in _SEPARATOR_CONTROLS) or any(token in text for token in self.added):
            return self._whole(text)
        if self.drops_space:
            return b"".join(map(self.__getitem__, text.split()))
        if (text[0] in " \n" or text[-1] in " \n" or "  " in text or " \n" in text or "\n " in text
                or "\n\n" in text or _OTHER_SPACE.search(text)):
            return b"".join([self[w[1:]] if w[0] == " " and w[1:2].strip() else self._whole(w) for w in _WORDS.findall(text)])
        first, *others = text.replace("\n", " \n").split(" ")
        return self._word(first, "") + b"".join(map(self.__getitem__, others))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def token_byte_lengths(path: str) -> np.ndarray:
    """Bytes of text that each id of a byte-level vocabulary stands for."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    sizes = {i: len(written) for written, i in stored["model"]["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in stored["added_tokens"]}
    lengths = np.zeros(max(sizes) + 1, np.int64)
    lengths[list(sizes)] = list(sizes.values())
    return lengths
