"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

The vocabulary is that of a lower-casing tokenizer that drops white space, so the ids of
a text are those of its white-space separated words, one after another. Words recur, and
each Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
KEPT_WORDS = 300_000


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file at ``path`` for the tasks; about 2 MB. By default that in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _latin1(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordIds(dict):
    """Ids of words by word, found on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # Letters of one byte in Latin-1 as the byte-level alphabet writes them.
        letters = [chr(c) for c in range(128, 256) if chr(c).isalpha()]
        spelled = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spelled(c)[0][0] for c in letters}

    def _find(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and word.isprintable() and _latin1(word):
            ids = [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]
        elif len(word) > 1 and word[-1] in ".," and word[-2].isalpha() and _latin1(word):
            return self[word[:-1]] + self[word[-1]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._find(word)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        if not text:
            return b""
        if _latin1(text):  # lower case is then one to one
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORKER: dict[int, WordIds] = {}


def word_ids(source: Broadcast) -> WordIds:
    """The worker's ``WordIds`` for a broadcast vocabulary, kept between tasks."""
    key = hash(source.value)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = WordIds(Tokenizer.from_str(source.value))
    return _WORKER[key]
