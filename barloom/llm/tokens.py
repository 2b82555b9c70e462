"""Encode text as token ids using a ``tokenizers`` file, with a per-worker cache of encoded words."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

from barloom.llm.texts import iter_word_chunks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_BYTES = 4
# Cache size per Python worker. A smaller cache is slower but produces the same ids.
CACHE_BYTES = 240 << 20

# Latin-1 letters, which can be normalized independently, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = f" The  {_LETTERS}\tisn't,\n\n12 words{_PUNCTUATION} Or more. "

# Python's memory overhead per cache entry in bytes, excluding the word and its ids.
_ENTRY_OVERHEAD = 128

Word = str | bytes


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(directory, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache(dict):
    """A lazily populated cache of packed token ids by word, cleared at about ``max_bytes``."""

    def __init__(self, encode: Callable[[Word], bytes], max_bytes: int):
        super().__init__()
        self._encode = encode
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, word: Word) -> bytes:
        if self._bytes >= self._max_bytes:
            self.clear()
            self._bytes = 0
        ids = self[word] = self._encode(word)
        self._bytes += len(word) + len(ids) + _ENTRY_OVERHEAD
        return ids

    def joined(self, words: Sequence[Word]) -> bytes:
        """Concatenate the packed token ids of ``words``."""
        return b"".join(map(self.__getitem__, words))


class TextEncoder:
    """An encoder that produces the same ids as tokenizing the full text, adding no special tokens.

    A tokenizer that drops whitespace and splits letters from punctuation is applied word by word,
    which is several times faster. This behavior is detected by encoding a probe text.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache_bytes = cache_bytes

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        return self._by_word(text) if self._is_wordwise else self._whole(text.decode())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenize(self) -> Callable:
        return self._tokenizer.model.tokenize

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each Latin-1 letter to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._word, self._cache_bytes)

    @cached_property
    def _is_wordwise(self) -> bool:
        has_stages = None not in (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        return has_stages and self._by_word(_PROBE_TEXT.encode()) == self._whole(
            _PROBE_TEXT
        )

    def _whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._cache.joined, iter_word_chunks(text)))

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if not (match := _PLAIN_WORD.fullmatch(text)):
            return self._whole(text)
        if (base_word := match[1].lower()) != text:
            return self._cache[base_word.encode()] + self._cache[match[2].encode()]
        return pack_ids(
            [token.id for token in self._tokenize(text.translate(self._spelling))]
        )
