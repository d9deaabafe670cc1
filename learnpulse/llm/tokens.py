"""Token ids of whole Arrow string columns.

The byte-pair tokenizers served here never join a character with the white space
after it, nor a letter with the punctuation after it.  So the ids of a text are
those of its words, each taken with the white space before it.  Such words are
cut out of the column's buffer with numpy, and the tokenizer sees each different
one once a batch, or less often where it was seen lately.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from learnpulse.llm.wordhash import SPACES

#: Text encoded at a time; bounds the arrays, whatever the size of a batch.
BATCH_BYTES = 2 << 20
#: Different words whose ids a Python process keeps for later batches, besides those of the latest batch.
REMEMBERED = 1 << 18
#: Words that the vocabulary's model gets at a time.
CHUNK_WORDS = 1000

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
UPPER = np.zeros(256, dtype=np.uint8)
UPPER[65:91] = 1
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[list(b'.,;:!?")(#$%&*+-/=@_')] = True
#: Bytes that make a letter after 0xC3: all but the signs of multiplication and division.
LATIN = np.zeros(256, dtype=bool)
LATIN[[byte for byte in range(0x80, 0xC0) if byte not in (0x97, 0xB7)]] = True

#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACES = " \t\n\v\f\r"
#: A letter from this range has one form and one lower case.
_UNUSUAL = "[^\\x{0}-\\x{12F}]"


_LINES = {byte: name for byte, name in _OTHERS.items() if byte != 10}


def _spelled(lines: str) -> str:
    """Words of letters, one a line, in the characters of a byte-level vocabulary."""
    return lines.replace(" ", _OTHERS[32]) if lines.isascii() else lines.encode().decode("latin-1").translate(_LINES)


class WordEncoder:
    """A byte-level tokenizer file, applied to arrays of different words.

    ``words`` are those seen lately.  The ids of word i are the ``sizes[i]`` ones
    of ``ids`` from ``starts[i]`` on.
    """

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.lower = self.tokenizer.normalizer is not None and "Lowercase" in str(self.tokenizer.normalizer)
        suffix = self.model.end_of_word_suffix
        self.drops_space = bool(suffix)
        if suffix:
            # Word ends show in the ids, so many words can be encoded as one text.
            self.lines = Tokenizer(self.model)
            self.lines.pre_tokenizer = WhitespaceSplit()
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.words = pa.array([], pa.string())
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    @classmethod
    def load(cls, path: str) -> WordEncoder:
        """The encoder of a file, read once in each Python process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def find(self, words: pa.Array) -> np.ndarray:
        """The numbers of different words in ``words``, where new ones are added."""
        if len(self.words) > REMEMBERED:
            self.words, self.ids = self.latest, spread(self.ids, self.starts[self.at], self.sizes[self.at])
            self.sizes = self.sizes[self.at]
            self.starts = np.cumsum(self.sizes) - self.sizes
        at = pc.index_in(words, value_set=self.words)
        new = at.is_null()
        at = at.fill_null(0).to_numpy().astype(np.int64)
        added = words.filter(new)
        if len(added):
            at[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(added))
            ids, starts, sizes = self._encode(added)
            self.words = pa.concat_arrays([self.words, added])
            self.starts = np.append(self.starts, starts + len(self.ids))
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        self.latest, self.at = words, at
        return at

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The token ids of words, where those of each word start, and how many it has.

        A word of ordinary letters goes straight to the vocabulary's model;
        others also need the tokenizer's own clean-up and splitting.
        """
        letters = pc.utf8_ltrim(words, _SPACES) if self.drops_space else pc.replace_substring_regex(words, "^ ", "")
        plain = pc.and_not(pc.utf8_is_alpha(letters), pc.match_substring_regex(letters, _UNUSUAL)).to_numpy(zero_copy_only=False)
        ascii_only = pc.string_is_ascii(letters).to_numpy(zero_copy_only=False)
        easy, accented, rest = np.flatnonzero(plain & ascii_only), np.flatnonzero(plain & ~ascii_only), np.flatnonzero(~plain)
        order = np.concatenate([easy, accented, rest])
        pieces = (letters if self.drops_space else words).take(pa.array(order[: len(order) - len(rest)]))
        pieces = pc.utf8_lower(pieces) if self.lower else pieces
        bounds = pa.array([*range(0, len(pieces), CHUNK_WORDS), len(pieces)], pa.int32())
        chunks = [_spelled(lines) for lines in pc.binary_join(pa.ListArray.from_arrays(bounds, pieces), "\n").to_pylist()]
        if self.drops_space:
            found = [np.array(self.lines.encode_batch_fast([chunk], add_special_tokens=False)[0].ids, np.uint32) for chunk in chunks]
            found = np.concatenate([np.zeros(0, np.uint32), *found])
            sizes = np.diff(np.flatnonzero(self.ends_word[found]), prepend=-1)
        else:
            tokenize = self.model.tokenize
            found, sizes = _joined([[token.id for token in tokenize(piece)] for chunk in chunks for piece in chunk.split("\n")])
        others = self.tokenizer.encode_batch_fast(words.take(pa.array(rest)).to_pylist(), add_special_tokens=False)
        others, other_sizes = _joined([one.ids for one in others])
        sizes = np.append(sizes, other_sizes)
        starts_of, sizes_of = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts_of[order], sizes_of[order] = np.cumsum(sizes) - sizes, sizes
        return np.append(found, others), starts_of, sizes_of


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists, one after another, and how many each has."""
    return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space beyond ASCII."""
    a, b, c = (data[np.maximum(at - back, 0)] for back in (3, 2, 1))
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    e2_80 = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    other = ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    return two | e2_80 | other


def spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[start : start + size], one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def column_tokens(encoder: WordEncoder, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of a string column, and where each row's ids begin.

    The second array has one more entry than the column; a null has no ids.
    """
    texts = column.fill_null("")
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]] if buffer is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    if encoder.lower and b"<|" not in data.tobytes():
        # Small letters from the start leave fewer different words; names of special tokens are told apart by case.
        data = data + (UPPER[data] << 5)
    space = SPACES[data]
    starts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    odd = np.flatnonzero(data[starts - 1] >= 0x80)
    keep = np.ones(len(starts), dtype=bool)
    keep[odd] = ~_after_wide_space(data, starts[odd])
    begins = np.zeros(len(data), dtype=bool)
    begins[starts[keep]] = True
    marks = np.flatnonzero(PUNCTUATION[data[1:]]) + 1
    before = data[marks - 1]
    begins[marks[LETTER[before] | LATIN[before] & (data[marks - 2] == 0xC3)]] = True
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data)]).dictionary_encode()
    at = encoder.find(words.dictionary)[words.indices.to_numpy()]
    sizes = encoder.sizes[at]
    until = np.append(0, np.cumsum(sizes))
    return spread(encoder.ids, encoder.starts[at], sizes), until[np.searchsorted(starts, bounds)]
