import random
from collections import Counter

from rankkit.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    if len(a) == len(b):
        return a != b and a[start + 1 :] == b[start + 1 :]
    return len(b) == len(a) + 1 and a[start:] == b[start + 1 :]


def expected(words):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v.encode())) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def test_variants_match_all_pairs(spark):
    # Made-up words over few letters, so that many are near each other or anagrams.
    rng = random.Random(3)
    bases = ["".join(rng.choices("abcdéñ", k=rng.randint(4, 9))) for _ in range(60)]
    words = [None, "", "aaaa", "aaaaa", "aaaaaa", "aaaaaaa"] * 4
    for base in bases:
        for _ in range(12):
            word = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                i, kind = rng.randrange(len(word)), rng.randrange(3)
                word[i : i + (kind > 0)] = [] if kind == 1 else rng.choice("abcdéñ")
            words += ["".join(word)] * rng.choice([1, 3, 4, 7, 20, 90])
    frame = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(4)
    found = {tuple(r) for r in spelling_variants(frame).collect()}
    assert found == expected(words)
    assert len(found) > 100 and any(r[1] and r[2] != r[1] for r in found)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("apart",)] * 3, "word string").repartition(2)).collect() == [
        ("apart", None, "apart", 3, 0, None)
    ]


def test_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Über-Ärger 3x"), (2, None), (3, ""), (4, "… 12"), (5, "naïve" * 50000), (None, "One ONE")], "doc_id long, text string"
    )
    runs = sorted((str(r[0]), r[1]) for r in letter_runs(docs).collect())
    assert runs == [("1", "x"), ("1", "Ärger"), ("1", "Über"), ("5", "naïve" * 50000), ("None", "one"), ("None", "one")]
