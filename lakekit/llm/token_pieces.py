"""Fast exact tokenising: every distinct piece of text goes through the tokenizer once.

The supported tokenizers split text at white space, and where a letter meets a sign,
before they merge characters.  The ids of a text are therefore the ids of its pieces
between such places in a row.  Arrow finds the distinct pieces of many texts at once and
puts their ids together.  A worker keeps the ids of pieces it has met as Arrow columns, up
to a fixed number of them.  Texts that hold the string of a special token are one piece,
because the tokenizer cuts them there first.

New pieces are merged by ``tiktoken``, which needs a twentieth of the time, with the merges
of the same tokenizer file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Texts are encoded in runs of about this many bytes; a longer text makes a run of its own.
RUN_BYTES = 4 << 20
#: Longer pieces, as in languages that are written without blanks, seldom come again and are not kept.
KEPT_BYTES = 64

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_SIGN = (_BYTES < 128) & ~_LETTER
_BLANK = np.isin(_BYTES, list(b" \t\n\r"))
_PRINTED = (_BYTES > 32) & (_BYTES < 127)
#: The last byte but one of every white space character outside ASCII.
_WIDE_BLANK = np.isin(_BYTES, [0xC2, 0x80, 0x81, 0x9A])
#: How byte-level tokenizers split text before merging.
_BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How the word-level tokenizer splits lower-case Latin text.
_WORD_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
#: Words that no rule on white space, case or accents can change in an unexpected way.
_PLAIN_BYTES, _PLAIN_LATIN = re.compile(r" ?[^\s\x01]+").fullmatch, re.compile(r"[ -~À-ÖØ-öø-ÿ]+").fullmatch
_WORD_END = "\x01"

_ENCODERS: dict[str, "PieceEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMerger:
    """Merges the characters of many plain words at once, as the tokenizer's byte-pair model does."""

    def __init__(self, tokenizer: Tokenizer):
        printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # bytes shown as themselves
        others = [b for b in range(256) if b not in set(printed)]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
        suffix = tokenizer.model.end_of_word_suffix or ""
        ranks = {}
        for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
            ended = bool(suffix) and token.endswith(suffix)
            letters = token.removesuffix(suffix) if ended else token
            if all(c in byte_of for c in letters):  # others are special tokens
                ranks[bytes(byte_of[c] for c in letters) + _WORD_END.encode() * ended] = number
        #: Whether white space only separates words, so that its kind and length change no id.
        self.by_words = bool(suffix)
        self._merges = tiktoken.Encoding("words", pat_str=r"[^\x01\n ]+\x01|\n" if suffix else _BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._line_end = ranks[b"\n"]
        self.is_plain = _PLAIN_LATIN if suffix else _PLAIN_BYTES

    def ids(self, words: list[str]) -> pa.Array:
        """The ids of each word, which may have blanks before it."""
        text = "\n".join([*words, ""])
        if self.by_words:
            text = _WORD_SPLIT.sub(rf"\g<0>{_WORD_END}", text.lower())
        ids = self._merges.encode_to_numpy(text)
        is_end = ids == self._line_end
        edges = np.append(0, np.flatnonzero(is_end) - np.arange(len(words)))
        return _binary(edges * 4, ids[~is_end].astype("<u4"))


def _binary(edges: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.Array:
    """Binary values that lie in a row in ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])


def _edges(values: pa.Array) -> np.ndarray:
    """Where each value of a string or binary column begins in its buffer, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]


def end_each(ids: pa.Array, end_id: int) -> pa.Array:
    """The texts' ids with ``end_id`` after each text."""
    edges = _edges(ids)
    data = np.insert(np.frombuffer(ids.buffers()[2], "<u4"), edges[1:] // 4, end_id)
    return _binary(edges + 4 * np.arange(len(edges)), data)


def give_back_memory() -> None:
    """Return what Arrow holds for later use, so that idle Python workers stay small."""
    pa.default_memory_pool().release_unused()


def text_runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of each run of about ``RUN_BYTES``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // RUN_BYTES)) + 1).tolist(), len(texts)]
    return ((a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


class PieceEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, with no special tokens added."""

    def __init__(self, path: str, max_pieces: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self._max = max_pieces
        self._merger = WordMerger(self._tokenizer)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _learn(self, pieces: list[str]) -> pa.Array:
        """The ids of new pieces."""
        plain = np.array([m is not None for m in map(self._merger.is_plain, pieces)], bool)
        for special in self._special:
            plain &= [special not in p for p in pieces]
        merged = self._merger.ids(list(compress(pieces, plain)))
        other = pa.array(self._encode(list(compress(pieces, ~plain))), pa.binary())
        place = np.where(plain, np.cumsum(plain), len(merged) + np.cumsum(~plain)) - 1
        return pa.concat_arrays([merged, other]).take(pa.array(place))

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts' pieces in a row, and the number of pieces before each text and after the last."""
        edges = _edges(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
        edges = edges - edges[0]
        if self._merger.by_words:
            data = np.where(data == 10, np.uint8(32), data)
        before, here = data[:-1], data[1:]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _PRINTED[before] & _BLANK[here] | _LETTER[before] & _SIGN[here]
        wide = np.flatnonzero((before > 127) & _BLANK[here]) + 1
        cut[wide[~_WIDE_BLANK[data[wide - 2]]]] = True
        special = np.any([pc.match_substring(texts, s).to_numpy(zero_copy_only=False) for s in self._special], axis=0)
        for i in np.flatnonzero(special).tolist():
            cut[edges[i]:edges[i + 1]] = False
        cut[edges] = True
        starts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])
        return pieces, np.searchsorted(starts, edges)

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as a binary column; a null text counts as empty."""
        pieces, firsts = self._pieces(pc.fill_null(texts.cast(pa.string()), ""))
        coded = pieces.dictionary_encode()
        if len(self._known) > self._max:
            self._known, self._ids = self._known[:0], self._ids[:0]
        found = pc.index_in(coded.dictionary, value_set=self._known)
        new = coded.dictionary.filter(found.is_null())
        learned = pa.concat_arrays([self._learn(new[i:i + 20_000].to_pylist()) for i in range(0, len(new), 20_000)] or [self._ids[:0]])
        place = pc.fill_null(found, -1).to_numpy().copy()
        place[place < 0] = len(self._known) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, learned]).take(pa.array(place[coded.indices.to_numpy()]))
        short = pc.less_equal(pc.binary_length(new), KEPT_BYTES)
        self._known = pa.concat_arrays([self._known, new.filter(short)])
        self._ids = pa.concat_arrays([self._ids, learned.filter(short)])
        return _binary(_edges(ids)[firsts], ids.buffers()[2] or b"")

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, loaded once per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]
