"""Token ids of texts, encoded word by word with a cache.

For tokenizers that drop white space, a text's ids are those of its blank-separated
parts in order.  Each part is encoded once per Python worker and then looked up.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END = "</w>"
CACHED_WORDS = 1_000_000
# An idle Python worker stays in memory beside the stages that follow, so it keeps fewer.
KEPT_WORDS = 400_000


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        parts = " ".join(texts).replace("\n", " ").split(" ")
        unseen = set(parts).difference(self.known)
        if len(self.known) + len(unseen) > CACHED_WORDS:
            self.known.clear()
            unseen = set(parts)
        self._learn(unseen)
        ids = list(map(self.known.__getitem__, parts))
        out, start = [], 0
        for text in texts:
            end = start + text.count(" ") + text.count("\n") + 1
            out.append(b"".join(ids[start:end]))
            start = end
        return out

    def forget(self) -> None:
        """Keep only the words met first, among them the frequent ones, for later texts."""
        self.known = dict(islice(self.known.items(), KEPT_WORDS))

    def _learn(self, unseen: set[str]) -> None:
        """Encode unseen parts; a word with punctuation behind it shares the plain word's ids."""
        split, plain, others = [], set(), set()
        for part in unseen:
            word = part if part.isalpha() else part.rstrip(string.punctuation)
            # In lower case a letter may end in a combining mark, which the tokenizer joins with punctuation.
            if not word.isalpha() or not (word.isascii() or word.lower()[-1].isalpha()):
                others.add(part)
                continue
            tail = part[len(word):]
            if word.isascii():
                word = word.lower()
            plain.add(word)
            if word != part:
                others.add(tail)
                split.append((part, word, tail))
        plain = list(plain.difference(self.known))
        for i in range(0, len(plain), 1000):
            self._learn_letters(plain[i:i + 1000])
        self._learn_each([word for word in (*others, *plain) if word not in self.known])
        for part, word, tail in split:
            self.known[part] = self.known[word] + self.known[tail]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters in one call; each ends at the next word-end token."""
        (encoding,) = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoding.ids, dtype="<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) == len(words):
            raw, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self.known[word] = raw[start:end]
                start = end

    def _learn_each(self, words: list[str]) -> None:
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def word_encoder(path: str | None = None) -> WordEncoder:
    """The worker's encoder; without a path, the word tokenizer in ``TOKENIZER_DIR``."""
    return _encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
