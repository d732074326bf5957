"""Token ids of whole texts from a ``tokenizers`` file, with a word memory in front of it.

Most words of a corpus have been seen before, and both supported vocabularies never merge
across a single space or line break between two printed characters. So a text is cut there, known
pieces are looked up, and only new pieces reach the tokenizer. The ids equal those of encoding
each text whole; a text where a cut could change them (runs of white space) is encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: White space other than a single space or line breaks between printed characters; also the mark used here.
_UNSAFE = re.compile(r"[\t\r\f\v\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\0]")
_RUNS = ("  ", " \n", "\n ")
#: A word and the marks or line break after it, which are always encoded apart. Only letters that
#: stay single letters when a tokenizer lower-cases or recomposes them.
_WORD_AND_MARKS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-įı-ɏА-Яа-я]+)([!-/:-@\[-`{-~]+\n?|\n)?")
_MEMORY = 1_000_000


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TokenIds(path)


class TokenIds(dict[str, bytes]):
    """Encodes texts to ids; special-token strings inside a text are ordinary text.

    As a dictionary it holds the ids of pieces of text met so far, and finds those of a new one.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenize, self._letters = self._tokenizer.model.tokenize, _Letters(self._tokenizer)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self) > _MEMORY:
            # Frequent words were met early, so the later half goes.
            for piece in list(islice(self, _MEMORY // 2, None)):
                del self[piece]
        pieces = [_cut(text or "") for text in texts]
        return [b"".join(map(self.__getitem__, p)) if len(p) > 1 else self.whole(p[0]) for p in pieces]

    def whole(self, text: str) -> bytes:
        """The ids of one text, encoded in one piece."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        match = _WORD_AND_MARKS.fullmatch(piece)
        if match is None:
            ids = self.whole(piece)
        elif match[2]:
            ids = self[match[1]] + self[match[2]]
        else:
            # Past the tokenizer's bookkeeping of positions, which takes longer than finding a word's ids.
            ids = array("I", [token.id for token in self._tokenize(piece.translate(self._letters))]).tobytes()
        self[piece] = ids
        return ids


class _Letters(dict[int, str]):
    """What a tokenizer's model sees of each letter of a word and of the space before it."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self[ord(" ")] = self._seen(" a")[:-1]

    def __missing__(self, letter: int) -> str:
        seen = self[letter] = self._seen(chr(letter))
        return seen

    def _seen(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text))


def _cut(text: str) -> list[str]:
    """The text's pieces, each but the first led by its space; one piece if a cut isn't safe."""
    if any(run in text for run in _RUNS) or text[:1] == " " or text[-1:] == " " or _UNSAFE.search(text):
        return [text]
    cut = text.replace(" ", "\0 ")
    if "\n\n" not in text:
        cut = cut.replace("\n", "\n\0").removesuffix("\0")
    return cut.split("\0")
