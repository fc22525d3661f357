"""Fill-in-the-middle training texts: a document's middle moves behind its end.

A wavelet matrix over the character classes of many texts answers how many
signs of a class lie before any byte. Such ranks add up to the number of
lines, words or characters before it, and bisection on them finds the byte
after any number of these, so both cuts are found without splitting a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.arrays import WORD_CLASSES, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of bytes: more of the same character follows; ends a character; ends a word as well; is a line break.
INNER, SIGN, WORD_END, LINE_BREAK = range(4)
#: The classes that end a unit. What is left after the last one is a unit too.
UNITS = {"character": (SIGN, WORD_END, LINE_BREAK), "word": (WORD_END,), "line": (LINE_BREAK,)}


def character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of a chunk of UTF-8 texts."""
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets] = True
    following = np.append(data, 32)[1:]
    word = WORD_CLASSES[data] > 0
    out = np.where(word & (ends[1:] | (WORD_CLASSES[following] == 0)), WORD_END, SIGN)
    out[(following & 0xC0) == 0x80] = INNER
    out[data == 10] = LINE_BREAK
    return out.astype(np.uint8)


class WaveletMatrix:
    """Ranks of the symbols 0 to 3 in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            high = (symbols >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(high, dtype=np.int32)])
            self.levels.append((bit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[~high], symbols[high]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` symbols are ``symbol``, for every value of ``at``."""
        low, high = np.zeros_like(at), at
        for bit, ones, zeros in self.levels:
            low, high = (zeros + ones[low], zeros + ones[high]) if symbol >> bit & 1 else (low - ones[low], high - ones[high])
        return high - low

    def count(self, symbols: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        return sum(self.rank(symbol, at) for symbol in symbols)

    def select(self, symbols: tuple[int, ...], number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The shortest prefixes, of length ``low`` to ``high``, that hold ``number`` of ``symbols`` or are ``high`` long."""
        while (low < high).any():
            centre = (low + high) // 2
            enough = self.count(symbols, centre) >= number
            low, high = np.where(enough | (low == high), low, centre + 1), np.where(enough, centre, high)
        return low


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(documents: DataFrame, unit: str = "line", seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut every text at two random unit borders and move the part between them to the end.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars
    (characters) and output for every row of ``documents`` (doc_id, text).
    ``unit`` is line, word or character; white space belongs to the word after
    it. ``share`` percent of the texts are cut, ``suffix_first`` percent of these
    into suffix, prefix and middle (form spm), the others into prefix, suffix and
    middle (psm). The rest stays as it is (plain, without lengths), as do empty
    texts and those that hold one of the signs that mark the parts. A null text
    is empty. The cuts depend on ``seed`` and doc_id alone; rows without a doc_id
    share their draws.
    """
    ending = UNITS[unit]
    signs = [s.encode() for s in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            index = WaveletMatrix(character_classes(data, offsets))
            start, end = offsets[:-1], offsets[1:]
            before, ended = index.count(ending, start), index.count(ending, end)
            rest = (end > start) & (index.count(ending, np.maximum(end - 1, start)) == ended)
            n = ended - before + rest
            draw = np.array([draws(seed, doc_id) for doc_id in part.column("doc_id").to_pylist()], np.int64)
            cuts = np.sort(draw[:, :2] % (n + 1)[:, None], axis=1)
            first, second = (index.select(ending, before + cuts[:, i], start, end) for i in (0, 1))
            characters = [index.count(UNITS["character"], at) for at in (start, first, second)]
            raw, forms, outputs = data.tobytes(), [], []
            marked = any(sign in raw for sign in signs)
            columns = start, first, second, end, draw[:, 2] % 100 < share, draw[:, 3] % 100 < suffix_first
            for a, b, c, d, cut, order in zip(*(column.tolist() for column in columns)):
                if a == d or not cut or marked and any(raw.find(sign, a, d) >= 0 for sign in signs):
                    forms.append("plain")
                    outputs.append(raw[a:d])
                    continue
                parts = [signs[0], raw[a:b]], [signs[1], raw[c:d]]
                forms.append("spm" if order else "psm")
                outputs.append(b"".join([*parts[order], *parts[not order], signs[2], raw[b:c]]))
            plain = np.array(forms) == "plain"
            lengths = [pa.array(characters[i + 1] - characters[i], mask=plain) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(forms), *lengths, pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    return F.when(form == "psm", prefix_first).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def document_middles(spark: SparkSession, base: str) -> DataFrame:
    """Cut every document under ``base`` at line borders, with digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{base}/documents.parquet"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
