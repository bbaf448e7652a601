import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rankkit.llm.packing import Plan, WordTokenizer, fill_window, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Odd texts, made up for the test.
ODD = [
    None, "", " \n", "It's we'll 'S", "abc123,4…5—“x”", "Á éa ñÑ ßİ", "a\x1cb\x85c\xa0d", "<|endoftext|> <|startoftext|>",
    "日本語 テキスト", "don''t--stop!!", " " * 100_000 + "x", "y" * 30_000, "ab, " * 9_000, "KK", "'", "1'2 a'b", "́x", "x\n'll",
]


def reference(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_give_the_ids_of_the_text():
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("aBé 1'.,\n-ßsT", k=60)) for _ in range(500)]
    with open(VOCABULARY, encoding="utf-8") as file:
        ids, first = WordTokenizer(file.read()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == reference(texts)


def test_window_comes_closest_to_capacity():
    rng = random.Random(1)
    for _ in range(200):
        counts = {length: rng.randint(1, 3) for length in rng.sample(range(1, 30), 4)}
        longest = max(counts)
        sums = (
            sum(length * n for length, n in zip(counts, used))
            for used in product(*(range(n + 1) for n in counts.values()))
            if used[list(counts).index(longest)]
        )
        used = fill_window(counts, 40)
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= 40)
        assert all(n <= counts[length] for length, n in used.items()) and used[longest]


@pytest.mark.parametrize("counts", [{3000: 50}, {64: 1}, {1: 5000, 4096: 3, 7: 1}, {n: n % 5 + 1 for n in range(1, 4097, 3)}])
def test_plan_fills_all_sequences(counts):
    length = np.repeat(list(counts), list(counts.values()))
    number = np.concatenate([np.arange(n) for n in counts.values()])
    piece, start, size, sequence, offset = Plan(counts, 4096).place(length, number)
    check_sequences(sequence, offset, size)
    assert (np.bincount(piece, weights=size) == length).all()


def check_sequences(sequence, offset, size):
    filled = defaultdict(int)
    for s, o, n in sorted(zip(sequence, offset, size)):
        assert filled[s] == o and n > 0
        filled[s] += n
    assert set(filled) == set(range(len(filled)))
    assert all(n == 4096 or (n < 4096 and n & (n - 1) == 0) for n in filled.values())
    assert len(filled) <= sum(filled.values()) / 4096 + 12


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["tree", "of", "Lights,", "é"], k=rng.randint(1, 3000))) for _ in range(60)]
    rows = [(i, t, 1, b"x") for i, t in enumerate(texts)] + [(None, "no id", 1, b"")] + [(900, "the same row", 1, b"")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, ids binary").repartition(3)
    pieces = pack_documents(docs).collect()
    check_sequences(*([r[c] for r in pieces] for c in ("sequence_id", "offset", "length")))
    found = defaultdict(list)
    for r in sorted(pieces, key=lambda r: r["start"]):
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"]
        if r["doc_id"] != 900:
            assert r["start"] == len(found[r["doc_id"]])
        found[r["doc_id"]] += ids
    expected = {row[0]: ids + [2] for row, ids in zip(rows, reference([row[1] for row in rows]))}
    assert found.pop(900) in (expected[900] * 2, sorted(expected.pop(900) * 2))
    expected.pop(900, None)
    assert found == expected


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
