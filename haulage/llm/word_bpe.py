"""Fast encoding with tokenizers that merge letters within lower-case words and drop white space.

Such a vocabulary marks the last piece of each word. A space can stand for
that mark, because no word holds one: then the marked vocabulary is one of
plain bytes, which a compiled encoder reads several times faster than the
tokenizer itself. Words with letters beyond Latin go to the tokenizer, whose
rules for case and accents count.
"""

from __future__ import annotations

import json
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from haulage.llm.byte_bpe import bytes_of_characters

#: How this family of vocabularies finds words; line ends are kept to tell chunks apart.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
WORD_END = "</w>"
#: Characters from here on are left to the tokenizer.
BEYOND_LATIN = "Ͱ"
#: Characters of encoded chunks kept per Python worker.
REMEMBERED = 6_000_000


class WordEncoder:
    """Encodes texts; remembers the ids of the chunks between spaces."""

    def __init__(self, tokenizer: str) -> None:
        """``tokenizer`` is the content of a tokenizer file."""
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        model = json.loads(tokenizer)
        special = {t["id"] for t in model["added_tokens"]}
        spelled = bytes_of_characters()
        ranks = {}
        for token, rank in model["model"]["vocab"].items():
            if rank not in special:
                stem = token.removesuffix(WORD_END)
                ranks[bytes(spelled[c] for c in stem) + (b" " if stem != token else b"")] = rank
        self._line_end = ranks[b"\n "]
        self._coder = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*chunks).difference(self._known)
        self._learn([c for c in new if c.isascii() or max(c) < BEYOND_LATIN])
        others = [c for c in new if c not in self._known]
        coded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self._known.update((c, np.array(e.ids, "<u4").tobytes()) for c, e in zip(others, coded, strict=True))
        ids = [b"".join(map(self._known.__getitem__, c)) for c in chunks]
        self._size += sum(map(len, new))
        if self._size > REMEMBERED:
            self._known.clear()
            self._size = 0
        return ids

    def _learn(self, chunks: list[str]) -> None:
        if not chunks:
            return
        words = WORDS.findall(normalize("NFC", "\n".join(chunks)).lower())
        ids = self._coder.encode_to_numpy(" ".join(words) + " \n ", disallowed_special=()).astype("<u4", copy=False)
        ends = np.flatnonzero(ids == self._line_end).tolist()
        coded, start = ids.tobytes(), 0
        for chunk, end in zip(chunks, ends, strict=True):
            self._known[chunk] = coded[4 * start:4 * end]
            start = end + 1


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(tokenizer)
