import hashlib
import re
from collections import defaultdict

import pytest

from rankkit.llm import ngram_join
from rankkit.llm.components import connected_components
from rankkit.llm.exact_dedup import exact_duplicates
from rankkit.llm.ngram_join import ngram_components
from rankkit.llm.storage import written
from rankkit.llm.substring_dedup import COVERS, remove_repeats
from tests.llm.cases import SCHEMA, documents, frame, words_of


def shingles(text, n=5):
    w = words_of(text)
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def components(sets):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    rows = documents(seed, families=25)
    sets = {r[0]: shingles(r[1]) for r in rows}
    expected = components(sets)
    found = ngram_components(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), expected[i]) for i in sets
    }
    assert len(found) == len(rows)


def test_links_at_the_threshold(spark):
    """Pairs that share 80 of 100 n-grams link, those that share 80 of 101 don't."""
    rows = []
    for i in range(20):
        common = [f"w{i}x{j}" for j in range(84)]
        for k, more in enumerate((10, 10 + i % 2)):
            rows.append((2 * i + k, " ".join(common + [f"v{i}x{k}x{j}" for j in range(more)])))
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 if i // 2 % 2 == 0 else i for i in range(40)}


def test_texts_barely_like_a_common_one_do_not_meet_each_other(spark, monkeypatch):
    """Three replaced words leave 131 of 161 n-grams in common with the base text."""
    base = [f"w{j}" for j in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 61):
        at = {20 + i % 7, 60 + i % 11, 100 + i % 13}
        rows.append((i, " ".join(f"v{i}x{j}" if j in at else w for j, w in enumerate(base))))
    pairs = []

    def counted(table, name):
        table = written(table, name)
        if name == "ngram-pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(ngram_join, "written", counted)
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == len(rows)
    assert sum(pairs) <= 2 * len(rows)


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("all_digests", [False, True])
def test_exact_groups(spark, all_digests):
    rows = documents(3)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    found = exact_duplicates(frame(spark, rows), all_digests=all_digests).collect()
    assert len(found) == len(rows)
    texts = {r[0]: lower(r[1]) for r in rows}
    for r in found:
        group = groups[texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
        if all_digests or len(group) > 1:
            assert r["digest"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_difference_covers_meet_every_shift():
    for period, places in COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))


@pytest.mark.parametrize("size", [50, 9])
def test_repeats_match_brute_force(spark, size):
    rows = documents(4, families=20)
    first = {}
    for i, text, *_ in rows:
        w = words_of(text, lower=False)
        for j in range(len(w) - size + 1):
            first.setdefault(tuple(w[j : j + size]), i)
    found = {r["doc_id"]: r for r in remove_repeats(frame(spark, rows), words=size).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        w = words_of(text, lower=False)
        gone = {k for j in range(len(w) - size + 1) if first[tuple(w[j : j + size])] < i for k in range(j, j + size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(w), len(gone), kept)


@pytest.mark.parametrize("operator", [ngram_components, exact_duplicates, remove_repeats])
def test_empty_tables_and_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (5, "the same row twice", "en", "s", 1, 1, 1)
    assert operator(frame(spark, [row, row, (None, None, None, None, None, None, None)])).count() == 3
