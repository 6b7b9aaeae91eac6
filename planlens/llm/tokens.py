"""Runs a given tokenizer over many texts by encoding each distinct pre-token once.

Tokenizers split a text into pre-tokens before they look for pieces, and no
pre-token reaches from a word into the white space behind it.  A word with the
white space before it is therefore encoded alike wherever it stands.  A task looks
up the pieces of each distinct pre-token once and puts the texts together from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import WHITE_SPACE, Words, blocks, text_bytes

#: Distinct words whose pieces a task keeps, some 30 bytes each; when there are more, it starts afresh.
REMEMBERED = 2_000_000

#: Marks that always begin a new pre-token behind a letter.
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def _byte_characters() -> dict[int, str]:
    """The characters that stand for bytes: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + k) for k, b in enumerate(others)}


_BYTE_CHARACTERS = _byte_characters()


def _spaced_words(texts: pa.Array) -> Words:
    """Words together with the white space before them; punctuation behind a letter stands alone.

    Words also stay joined behind characters of three bytes from U+1000 on and
    U+0085 and U+00A0, as some of these are white space too.
    """
    data, offsets = text_bytes(texts)
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    space = space[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = space[1:] & ~space[:-1]
    wide = np.zeros(len(data), bool)
    wide[3:] = (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    wide[2:] |= (data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0))
    begins &= ~wide
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    begins[1:] |= letter[:-1] & _PUNCTUATION[data[1:]]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, offsets))


class WordEncoder:
    """Token ids or token counts of texts; one object serves all blocks of a task."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = self._letters_rule()
        self._forget()

    def _letters_rule(self) -> Callable[[str], str] | None:
        """How this tokenizer writes a word of letters for its model, if that is one pre-token.

        Words of letters are most of a text, and this way is three times as fast as
        the tokenizer's own general one.  A tokenizer that writes its words in another
        way than the two known here goes the general way throughout.
        """
        def spaced(text: str) -> str:
            if text.isascii():
                return text.replace(" ", _BYTE_CHARACTERS[32])
            return text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)

        def lowered(text: str) -> str:
            text = text.lstrip()
            return spaced(text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text))

        for rule in (spaced, lowered):
            if all([p.id for p in self.model.tokenize(rule(w))] == self.tokenizer.encode(w, add_special_tokens=False).ids
                   for w in (" Word", "Word", " \u00e9t\u00c9", " \u5b57\u01c5")):
                return rule
        return None

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.edges = np.zeros(1, np.int64)

    def _encode_word(self, text: str) -> list[int]:
        spaced = text[0] == " "
        if (text[1:] if spaced else text).isalpha() and self.letters is not None:
            token = self.letters(text)
            return [piece.id for piece in self.model.tokenize(token)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _entries(self, words: Words) -> np.ndarray:
        """The place of each word in ``edges``; unknown words are encoded first."""
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(first) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        at[at == len(self.hashes)] = 0
        known = np.where(self.hashes[at] == distinct, self.places[at], -1) if len(self.hashes) else np.full(len(distinct), -1)
        new = np.flatnonzero(known < 0)
        if len(new):
            at = first[new]
            data = words.data
            found = [self._encode_word(data[a:b].tobytes().decode())
                     for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            known[new] = np.arange(len(self.edges) - 1, len(self.edges) - 1 + len(new))
            hashes, places = np.append(self.hashes, distinct[new]), np.append(self.places, known[new])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.places = hashes[order], places[order]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
            self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(lengths)])
        return known[which]

    def _lengths(self, words: Words, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = np.diff(self.edges)[entry]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
        return length, ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and how many each text has; null counts as empty."""
        words = _spaced_words(texts)
        entry = self._entries(words)
        length, ends = self._lengths(words, entry)
        ids = self.ids[np.repeat(self.edges[entry] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.first])

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text, without putting its ids together."""
        words = _spaced_words(texts)
        return np.diff(self._lengths(words, self._entries(words))[1][words.first])


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """Sizes of texts in bytes and tokens, and which are longer than ``limit`` tokens.

    ``tokenizer`` is the path of a tokenizers file, the same on every machine.  Special
    strings inside texts count as the tokenizer reads them; none are added.  Returns the
    id, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row; a null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for block in blocks(batches):
            texts = block.column("text")
            counts = encoder.count(texts)
            sizes = np.diff(text_bytes(texts)[1])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(sizes, pa.int64()), pa.array(counts), pa.array(counts > limit)],
                names=["id", "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_column))
