"""Subword ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import gc
import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import regex

VOCABULARY = "word_bpe_49k.json"
CACHED = 600_000  #: words whose ids one process remembers
_LATIN = "ɏ"  #: the last letter that lower-cases the same way in any word
_SPACES = regex.compile("[\x85\xa0]")  #: white space up to that letter that is not ASCII
_PIECES = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+")
#: the tokenizer's letter for each byte: printable Latin-1 stands for itself, the rest follows from 256 on
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, found when first asked for.

    The tokenizer lower-cases, drops white space and never joins characters across it, nor
    letters with digits or marks, so a word's ids do not depend on its neighbours. Special tokens
    written out in a text have ids of their own, in their exact case only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.special = {t.content: array("I", [k]).tobytes() for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = word.isascii()
        if "'" in text or not plain and (max(text) > _LATIN or "İ" in text or _SPACES.search(text) or not is_normalized("NFC", text)):
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif text.isalpha() or len(pieces := _PIECES.findall(text)) == 1:
            letters = text.lower()
            if not plain or not letters.isprintable():
                letters = letters.encode().decode("latin-1").translate(_LETTERS)
            ids = array("I", [t.id for t in self.merge(letters)]).tobytes()
        else:
            ids = b"".join([self[p.encode()] for p in pieces])
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return b"".join([self.special[p] if p in self.special else self._whole(p) for p in self.around.split(text)])
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").lower().split()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > CACHED:
            self.clear()
        collecting = gc.isenabled()
        gc.disable()  # millions of small objects, none of them in cycles
        try:
            return [self._whole(t) for t in texts]
        finally:
            if collecting:
                gc.enable()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordIds:
    """The tokenizer of this process."""
    return WordIds(path)
