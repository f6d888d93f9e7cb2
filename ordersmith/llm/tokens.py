"""Token ids of whole texts from a public tokenizer file, through word caches.

The file holds a byte-level BPE whose words end at white space. A text is cut
at blanks; each piece between blanks is looked up in a cache of its ids. Only
unseen pieces are tokenized: plain Latin ones word by word, all others by the
tokenizer itself. The ids equal those of tokenizing the whole text.
"""

from __future__ import annotations

import json
import os

import regex
from tokenizers import Tokenizer

CACHED_WORDS, CACHED_PIECES = 300_000, 120_000  # entries a cache may hold before it starts anew

# The word pattern of the tokenizer file.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_LATIN = regex.compile(r"[!-;=-~¡-¬®-ÿ]+")  # no "<", with which special tokens begin


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; tasks get it with their code. By default
    the word-level BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}


class WordTokenizer(dict):
    """Turns texts into ids, packed as little-endian unsigned 32-bit numbers.

    The mapping itself caches the ids of pieces between blanks.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.full = Tokenizer.from_str(definition)
        if any(t["content"][0] != "<" for t in json.loads(definition)["added_tokens"]):
            raise ValueError("a special token must begin with '<'")
        self.model = self.full.model
        self.letters = _byte_letters()
        self.packed = [i.to_bytes(4, "little") for i in range(self.full.get_vocab_size())]
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        got = self.words.get(word)
        if got is None:
            spelled = word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
            tokens = self.model.tokenize(spelled)
            got = b"".join([self.packed[t.id] for t in tokens])
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[word] = got
        return got

    def __missing__(self, piece: str) -> bytes:
        """Ids of a text without blanks."""
        if piece.isascii() and piece.isalpha():
            ids = self._word(piece.lower())
        elif _LATIN.fullmatch(piece):
            ids = b"".join([self._word(w) for w in _WORD.findall(piece.lower())])
        else:
            ids = b"".join([self.packed[i] for i in self.full.encode(piece, add_special_tokens=False).ids])
        if len(piece) <= 40:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) > CACHED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ready: dict[int, WordTokenizer] = {}


def shared_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, kept with its caches between tasks."""
    key = hash(definition)
    if key not in _ready:
        _ready.clear()
        _ready[key] = WordTokenizer(definition)
    return _ready[key]
