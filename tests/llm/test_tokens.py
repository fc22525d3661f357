"""Moved middles, token alignment and SimHash copies against plain versions, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tests.llm.conftest import prose, table

from billshift.llm import alignment, middles, simhash
from billshift.llm.storage import stored

ODD = {
    20: "one\n\ntwo \n three",
    21: "\n",
    22: "\n\n",
    23: "é\nü ß\n漢字\n🙂",
    24: "has <S> inside\nand more\n",
    25: "<\nP>\n<\nS>",
    26: "  lead\ttail  ",
    27: "a  b\r\nc　d\x00e <|endoftext|> </s> <unk>",
    28: "x▁y",
    29: " ",
    30: "no-break\xa0 space 12345678 ======================================== end",
}
UNITS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


@pytest.mark.parametrize("unit", ["line", "character"])
def test_middles_are_cut_at_the_drawn_units(spark, corpus, unit):
    rows = [*(corpus | ODD).items(), (None, "a\nb\nc"), (20, ODD[20])]
    made = middles.fill_in_middle(table(spark, rows), unit)
    made = made.withColumn("restored", middles.restored(made.output, made.form)).collect()
    expected = []
    for doc_id, text in rows:
        text = text or ""
        units = re.findall(UNITS[unit], text)
        h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, _, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
        one, two = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        a, b, c = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
        if not text or re.search("<[PSM]>", text):
            expected.append((doc_id, len(units), "plain", None, None, text, text))
        elif h4 % 100 < 50:
            expected.append((doc_id, len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}", text))
        else:
            expected.append((doc_id, len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}", text))
    assert Counter(map(tuple, made)) == Counter(expected)
    assert middles.fill_in_middle(table(spark, [])).count() == 0


def test_word_units_and_shares(spark):
    texts = {i: f" {prose(i, i)} " for i in range(1, 60)}
    made = middles.fill_in_middle(table(spark, texts), "word", share=40, suffix_first=0)
    made = made.withColumn("restored", middles.restored(made.output, made.form)).collect()
    assert {r.doc_id: r.restored for r in made} == texts and all(r.n == r.doc_id + 1 for r in made)
    assert {r.form for r in made} == {"plain", "psm"} and 10 < sum(r.form == "psm" for r in made) < 40
    for r in made:
        if r.form == "psm":  # words stay whole
            prefix = r.output[3 : 3 + r.prefix_chars]
            assert prefix == "" or prefix == texts[r.doc_id] or texts[r.doc_id][len(prefix)] == " "


def byte_tokens(text, tokenizer):
    """(id, bytes) of a byte-level vocabulary; its signs stand for bytes, in this order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    found = tokenizer.encode(text, add_special_tokens=False)
    return [(i, bytes(signs[c] for c in tokenizer.id_to_token(i))) for i in found.ids]


def piece_tokens(text, model):
    pieces = ((i, model.id_to_piece(i)) for i in model.encode(text))
    return [(i, bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]


def test_alignment(spark, corpus):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows = [*(corpus | ODD).items(), (None, "no id"), (20, ODD[20])]
    linked, groups = [], []
    for doc_id, text in rows:
        a = byte_tokens(" " + text, tokenizer) if text else []
        b = piece_tokens(text, model) if text else []
        if b"".join(t for _, t in a) != b"".join(t for _, t in b) or b"".join(t for _, t in a) != (" " + text if text else "").encode():
            a = b = []
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        sides = [[[i for (i, _), end in zip(side, at) if low < end <= high] for low, high in zip([0, *shared], shared)] for side, at in zip((a, b), ends)]
        groups.append((doc_id, len(a), len(b), len(shared), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in zip(*sides))))
        linked.append([(x, y) for left, right in zip(*sides) for x in left for y in right])
    counts = Counter(pair for links in linked for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    expected = Counter((*g, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)) for g, links in zip(groups, linked))
    found = alignment.with_link_counts(stored(alignment.token_groups(table(spark, rows).repartition(3)), "test-groups"))
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found.collect()) == expected
    assert alignment.with_link_counts(stored(alignment.token_groups(table(spark, [])), "test-groups")).count() == 0


def simhash_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes(prints):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("length", [simhash.LIST_LENGTH, 3])
def test_simhash_copies(spark, corpus, monkeypatch, length):
    monkeypatch.setattr(simhash, "LIST_LENGTH", length)
    long = prose(70, 900).split()
    copies = {200 + i: " ".join([*long[: 9 * i], "edit", *long[9 * i + 1 :]]) for i in range(60)}
    rows = [*(corpus | ODD | copies).items(), (None, "no id"), (None, "NO id"), (20, ODD[20])]
    prints = [simhash_of(text) for _, text in rows]
    label = classes(prints)
    least = {k: min((i for (i, _), x in zip(rows, label) if x == k and i is not None), default=None) for k in label}
    expected = Counter((i, p, least[k]) for (i, _), p, k in zip(rows, prints, label))
    found = simhash.near_copies(stored(simhash.fingerprints(table(spark, rows)), "test-simhashes")).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    assert len(set(label)) < len(rows) - 10
    assert simhash.near_copies(stored(simhash.fingerprints(table(spark, [])), "test-simhashes")).count() == 0


def test_fingerprints_within_two_bits_are_linked_in_dense_lists():
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    prints = np.array(sorted({centre ^ sum(1 << draw.randrange(16) for _ in range(draw.randrange(6))) for _ in range(300)}), np.uint64)
    label = list(range(len(prints)))
    for i, j in simhash.link_list(prints):
        old, new = label[i], label[j]
        label = [new if x == old else x for x in label]
    wanted = classes(prints.tolist())
    assert len(set(zip(label, wanted))) == len(set(label)) == len(set(wanted))
