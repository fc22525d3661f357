"""Token ids of many texts at once, for byte-level and for word-piece vocabularies.

Neither kind of vocabulary has tokens that reach over the white space before
a word, so each different word of a chunk is encoded once and its ids are
copied to wherever it stands.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import chain

import numpy as np

from billshift.llm.arrays import WORD_CLASSES, byte_symbols, run_hashes

BYTE_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
#: Texts that the byte-level vocabulary gives an id of their own.
SPECIAL = {"<|endoftext|>": 50256}
#: How the byte-level vocabulary splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII can join with a following blank, so texts near it are encoded whole.
OTHER_SPACE = r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """What both vocabularies share; ``sizes`` has the bytes of each id and ``blank`` the ids that begin with a blank."""

    #: 0 for the bytes before which a word ends.
    classes: np.ndarray

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(token) for token in tokens])
        self.blank = np.array([token.startswith(b" ") for token in tokens])

    def encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of some words, and where each word's ids begin and how many they are."""
        raise NotImplementedError

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins among them (one more than texts)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        filled = self.classes[data] > 0
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = filled[:-1] & ~filled[1:]
        begins[offsets] = True
        edges = np.flatnonzero(begins)
        _, at, word = np.unique(run_hashes(byte_symbols(data), edges[:-1], edges[1:]), return_index=True, return_inverse=True)
        ids, begin, count = self.encode_words(data, edges[at], edges[at + 1])
        total = np.concatenate([[0], np.cumsum(count[word])])
        return ids[np.repeat(begin[word] - total[:-1], count[word]) + np.arange(total[-1])], total[np.searchsorted(edges, offsets)]


class ByteEncoder(WordEncoder):
    """A byte-level vocabulary, read from a file of base64 tokens and ranks.

    A text of ``special`` becomes its one id; without it, all text is plain.
    """

    classes = WORD_CLASSES

    def __init__(self, path: str, special: dict[str, int] | None = None):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = special or {}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, rank in [*ranks.items(), *((text.encode(), number) for text, number in special.items())]:
            tokens[rank] = token
        self.whole = re.compile("|".join([OTHER_SPACE, *map(re.escape, special)]))
        super().__init__(tokens)

    def _encode(self, raw: bytes) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(raw.decode()), np.uint32)

    def encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Words that follow white space can stand in one text; the few others are encoded alone.
        joined = (WORD_CLASSES[data[start]] == 0) & (WORD_CLASSES[data[end - 1]] > 0)
        order = np.argsort(~joined, kind="stable")
        start, end, many = start[order], end[order], int(joined.sum())
        size = (end - start)[:many]
        before = np.cumsum(size) - size
        ids = self._encode(data[np.repeat(start[:many] - before, size) + np.arange(size.sum())].tobytes())
        first = np.searchsorted(np.cumsum(self.sizes[ids]) - self.sizes[ids], before)
        alone = [self._encode(data[a:b].tobytes()) for a, b in zip(start[many:], end[many:])]
        count = np.concatenate([np.diff(np.append(first, len(ids))), np.array([len(x) for x in alone], np.int64)])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return np.concatenate([ids, *alone]), (np.cumsum(count) - count)[place], count[place]

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data) or not self.whole.search(data.tobytes().decode()):
            return super().ids(data, offsets)
        texts = [np.array(self.encoding.encode(data[a:b].tobytes().decode(), allowed_special="all"), np.uint32) for a, b in zip(offsets, offsets[1:])]
        return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(text) for text in texts])])


class PieceEncoder(WordEncoder):
    """A word-piece vocabulary that marks words by the blank before them. Every text must begin with the blank that it adds."""

    classes = np.ones(256, np.uint8)
    classes[32] = 0

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.tokens = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in numbers]
        self.lone = model.piece_to_id("▁")
        super().__init__(self.tokens)
        self.raw = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.begin = np.cumsum(self.sizes) - self.sizes

    def encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = [data[a:b].tobytes().decode() for a, b in zip((start + 1).tolist(), end.tolist())]
        # An empty text gets no blank, so the ids of a blank without a word are given here.
        found = [ids or [self.lone] for ids in self.model.encode(words, num_threads=1)]
        count = np.array([len(ids) for ids in found])
        return np.fromiter(chain.from_iterable(found), np.uint32, count.sum()), np.cumsum(count) - count, count

    def faithful(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which texts the ids spell byte by byte."""
        size = self.sizes[ids]
        total = np.concatenate([[0], np.cumsum(size)])
        whole = np.diff(total[first]) == np.diff(offsets)
        spelt = self.raw[np.repeat(self.begin[ids] - total[:-1], size) + np.arange(total[-1])]
        if whole.all():
            wrong = np.flatnonzero(spelt != data)
            whole[np.searchsorted(offsets, wrong, "right") - 1] = False
            return whole
        for i in np.flatnonzero(whole):
            whole[i] = np.array_equal(spelt[total[first[i]] : total[first[i + 1]]], data[offsets[i] : offsets[i + 1]])
        return whole
