"""Rows that the tests of this folder make up: copies, near copies and odd texts."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, sig long"


def words_of(text, lower=True):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(seed=1, families=12):
    """Random prose; each family has a base text, exact copies and edited ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijé", k=rng.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.randint(3, 220))
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy.insert(rng.randrange(len(copy)), passage)
            text = " ".join(copy)
            texts.append(text.upper() if rng.random() < 0.1 and text.isascii() else text)
    texts += [None, "", " \t\n", "one", "One", "a b c", "　", "x " * 5000, "cafÉ café", passage, passage + " end"]
    rng.shuffle(texts)
    # The two last columns share names with columns that operators make.
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, 1, 2) for i, t in enumerate(texts)]
    return rows


def frame(spark, rows, partitions=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
