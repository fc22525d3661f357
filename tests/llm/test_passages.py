"""Removal of repeated strings and earlier passages against plain searches."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.conftest import prose, table

from billshift.llm import substrings, suffixes


def sha(raw: bytes) -> str:
    return hashlib.sha256(raw).hexdigest()


def without_repeated_bytes(corpus):
    texts = {i: (t or "").encode() for i, t in corpus.items()}
    seen = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    for i, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = [True] * 400
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield i, len(t), sum(gone), spans, sha(bytes(b for b, g in zip(t, gone) if not g))


def without_earlier_words(corpus):
    seen = set()
    for i in sorted(corpus):
        words = re.findall(r"[^\x20\x09-\x0D]+", corpus[i] or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        yield i, len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g).encode())


@pytest.mark.parametrize("split", [False, True])
def test_repeated_strings(spark, corpus, monkeypatch, split):
    if split:  # every anchor is too large for one shard
        monkeypatch.setattr(suffixes, "REPEATS", replace(suffixes.REPEATS, shard_symbols=1))
    out = suffixes.without_repeats(table(spark, corpus)).drop("kept")
    assert sorted(map(tuple, out.collect())) == sorted(without_repeated_bytes(corpus))


@pytest.mark.parametrize("split", [False, True])
def test_earlier_passages(spark, corpus, monkeypatch, split):
    if split:
        monkeypatch.setattr(substrings, "REPEATS", replace(substrings.REPEATS, shard_symbols=1))
    out = substrings.without_earlier_passages(table(spark, corpus)).drop("kept")
    assert sorted(map(tuple, out.collect())) == sorted(without_earlier_words(corpus))


def test_empty_table_and_repeated_rows(spark, corpus):
    assert suffixes.without_repeats(table(spark, [])).count() == 0
    assert substrings.without_earlier_passages(table(spark, [])).count() == 0
    rows = [(None, corpus[2]), (None, corpus[2]), (1, corpus[2])]
    assert [r.n_removed == r.n_bytes for r in suffixes.without_repeats(table(spark, rows)).collect()] == [True] * 3
    kept = {(r.doc_id, r.n_removed) for r in substrings.without_earlier_passages(table(spark, rows)).collect()}
    assert kept == {(None, 0), (1, 200)}


@pytest.mark.parametrize("split", [False, True])
def test_repeated_row_beside_a_text_that_shares_a_part(spark, monkeypatch, split):
    if split:
        monkeypatch.setattr(substrings, "REPEATS", replace(substrings.REPEATS, shard_symbols=1))
    words = prose(70, 200).split()
    texts = {1: " ".join(words), 2: " ".join(words[60:110]) + " " + prose(71, 80)}
    out = substrings.without_earlier_passages(table(spark, [(1, texts[1]), *texts.items()])).drop("kept")
    assert {tuple(r) for r in out.collect()} == set(without_earlier_words(texts))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80), st.integers(1, 9))
def test_suffix_ranks_and_backward_search(values, depth):
    values = np.array(values)
    rank = suffixes.suffix_ranks(values, depth)
    prefixes = [tuple(values[i : i + depth]) for i in range(len(values))]
    assert rank.tolist() == [sum(p < q for p in prefixes) for q in prefixes]
    if len(values) >= depth:
        patterns = np.lib.stride_tricks.sliding_window_view(values, depth)
        low, high = substrings.FMIndex(values, depth).search(patterns)
        assert [min(n, 2) for n in high - low] == [min(prefixes.count(tuple(p)), 2) for p in patterns]
