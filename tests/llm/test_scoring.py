import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankkit.llm import jobs, language_model
from rankkit.llm.decontamination import benchmark_hits
from rankkit.llm.language_id import build_model, count_phrases, identify_language, language_samples
from rankkit.llm.language_model import score_texts
from rankkit.llm.line_quality import score_quality
from rankkit.llm.mixing import mix_sources, source_targets
from rankkit.llm.token_counts import PATTERN, count_section_tokens, read_ranks
from rankkit.llm.url_filter import judge_urls
from tests.llm.cases import SCHEMA, documents, frame, words_of


def alnum_words(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if c.isascii() and not c.isalnum():
            out, word = out + [word] * bool(word), ""
        else:
            word += c.lower() if c.isascii() else c
    return out


def test_benchmark_hits_match_brute_force(spark):
    rows = documents(5, families=15)
    texts = [r[1] for r in rows if r[1]]
    items = [(f"i{i}", " ".join(t.split()[k : k + 9 + 3 * i])) for i, (t, k) in enumerate(zip(texts[:14], [0, 3, 5, 8] * 4))]
    items += [("short", "one"), ("two", "a b"), ("none", "--"), ("null", None), ("i0", items[0][1])]
    windows = set()
    for item, text in items:
        w = alnum_words(text)
        windows |= {(item, tuple(w[j : j + min(13, len(w))])) for j in range(max(len(w) - 12, 1)) if w}
    found = {r["doc_id"]: r for r in benchmark_hits(frame(spark, rows), spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        w, hit, names = alnum_words(text), set(), set()
        for item, window in windows:
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j : j + len(window)]) == window:
                    names.add(item)
                    hit |= set(range(j, j + len(window)))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(names)), text


def test_benchmark_without_rows(spark):
    empty = spark.createDataFrame([], "item_id string, text string")
    assert {r["n_hit"] for r in benchmark_hits(frame(spark, documents(1, 2)), empty).collect()} == {0}


def test_urls(spark):
    urls = [
        None, "", "no scheme", "http://EXAMPLE.org/en/12?q", "https://www.example.org/es/x", "http://example.org/es",
        "http://a.b.org", "http://x.com/de/#f", "http://x.com/fr/1", "http://notexample.org/es/", "http://org/", "://com/de/é", "http://x.net?/de/",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 2)], "page_id long, url string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    found = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == 2 * len(urls)
    for i, url in enumerate(urls * 2):
        rest = (url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, rule, verdict), url


@pytest.mark.parametrize("sizes", [[100] * 7, [5, 900, 40, 40, 300, 1, 77], [1000, 10, 10, 10], [3], [0, 0]])
@pytest.mark.parametrize("share", [0.5, 1.5, 1.9, 3.0])
def test_targets_reshare_what_capped_sources_leave(spark, sizes, share):
    weights = [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sizes))]
    expected, capped = [0.0] * len(sizes), set()
    while True:
        left = share * sum(sizes) - sum(2.0 * sizes[i] for i in capped)
        free = [i for i in range(len(sizes)) if i not in capped]
        expected = [2.0 * sizes[i] if i in capped else left * weights[i] / sum(weights[j] for j in free) for i in range(len(sizes))]
        above = {i for i in free if expected[i] > 2.0 * sizes[i]}
        if not above:
            break
        capped |= above
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(rows, [3.0, 1.0, 2.0], share, 2.0).collect()}
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected)


def test_mix_meets_targets(spark):
    rows = documents(6, families=60)
    found = mix_sources(frame(spark, rows)).collect()
    again = mix_sources(frame(spark, rows, partitions=5)).collect()
    assert sorted(found) == sorted(again) and len(found) == len(rows)
    size = {r[0]: len(words_of(r[1])) for r in rows}
    source = {r[0]: r[3] for r in rows}
    sizes = {s: sum(size[i] for i in size if source[i] == s) for s in set(source.values())}
    names = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: [3, 1, 2][k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    for s in names:
        own = [r for r in found if source[r["doc_id"]] == s]
        assert all(r["target"] == pytest.approx(target[s]) and r["source_size"] == sizes[s] for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= max(0.03 * target[s], 5)
    assert all(r["size"] == size[r["doc_id"]] and r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in found)


def test_mix_passes_over_long_documents(spark):
    sizes = [*range(1, 60), 3000, 2900, 2800]
    rows = [(i, "x " * n, "en", "s", None, 1, 2) for i, n in enumerate(sizes)]
    rows += [(rows[20][0], rows[20][1], *rows[20][2:])] * 2
    for seed in range(4):
        found = mix_sources(frame(spark, rows), share=1.2, seed=seed).collect()
        gap = found[0]["target"] - sum(r["taken"] for r in found)
        assert len(found) == len(rows) and gap >= 0
        once = [r["size"] * (3 if r["doc_id"] == 20 else 1) for r in found if r["copies"] == 1]
        assert all(n > gap for n in once)


def test_base_score_is_exact_and_pairs_help(spark):
    rows = documents(7, families=30)
    train = [r for r in rows if r[0] % 5]
    found = score_texts(frame(spark, rows), frame(spark, train)).collect()
    tokens = {r[0]: [*words_of(r[1]), None] for r in rows}
    counts: dict = {}
    for r in train:
        for t in tokens[r[0]]:
            counts[t] = counts.get(t, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts.get(t, 0) + 1) / (n + v + 1)) for t in own))
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)


def model_score(tokens, words, pairs):
    """Score of a text's tokens by counts that are put on the log scale."""

    def rough(count):
        level = math.floor(math.log(count, 1.5) + 1e-9) + 1 if count else 0
        low = math.ceil(1.5 ** (level - 1) - 1e-6)
        return math.sqrt(low * max(low, math.ceil(1.5**level - 1e-6) - 1)) if level else 0.0

    total, before = 0.0, "start"
    for t in tokens:
        context = words[None] if before == "start" else rough(words.get(before, 0))
        share = min(rough(pairs.get((before, t), 0)) / max(context, 1.0), 1.0)
        total += math.log10(0.1 * share + 0.9 * (rough(words.get(t, 0)) + 1) / (sum(words.values()) + len(words) + 1))
        before = t
    return total


@pytest.mark.parametrize("part_bytes", [1 << 26, 1 << 10])
def test_scores_use_every_pair_and_every_part_of_the_filter(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    rows = documents(9, families=30)
    tokens = {r[0]: [*words_of(r[1]), None] for r in rows}
    train = [r for r in rows if r[0] % 5]
    words, pairs = Counter(), Counter()
    for r in train:
        own = tokens[r[0]]
        words.update(own)
        pairs.update(zip(["start", *own], own))
    assert sum(n == 1 for n in pairs.values()) > 1000
    found = score_texts(frame(spark, rows), frame(spark, train)).collect()

    def error(pairs):
        return sum(abs(r["score"] - model_score(tokens[r["doc_id"]], words, pairs)) for r in found) / sum(r["n_tokens"] for r in found)

    # False hits of the filter put a few counts one level too high.
    assert len(found) == len(rows) and error(pairs) < 0.001
    assert error({p: n for p, n in pairs.items() if n > 1}) > 0.005


def test_filter_grows_with_its_entries():
    rng = np.random.default_rng(1)
    for n in (1000, 1_000_000):
        grams = np.unique(rng.integers(0, 1 << 52, n, dtype=np.uint64))
        regions, (bits,) = language_model.region_filters(grams, np.ones(len(grams), np.int64))
        assert list(regions) == [0]
        assert 0.2 < np.unpackbits(bits.view(np.uint8)).mean() < 0.35


def test_scoring_without_training_text(spark):
    found = score_texts(frame(spark, documents(1, 2)), spark.createDataFrame([], SCHEMA)).collect()
    assert {r["n_known"] for r in found} == {0} and all(r["base_score"] == 0 for r in found)


def test_phrases_match_plain_parsing():
    sample, text = b"the cat sat on the mat and the hat", b"that cat and a zebra sat"
    model = build_model({"en": sample, "xx": b"zzz"})
    phrases, i = 1, 0
    while i < len(text):
        n = 0
        while i + n < len(text) and text[i : i + n + 1] in sample:
            n += 1
        i += max(n, 1) if i + n < len(text) else len(text)
        phrases += i < len(text)
        if n == 0 and i < len(text):
            pass
    raw = np.frombuffer(text, dtype=np.uint8)
    found = count_phrases(model, raw, np.array([0, len(text)]))
    assert abs(found[0, 0] - phrases) <= 2 and found[0, 1] > found[0, 0]


def test_held_out_accuracy(spark, small_dir):
    languages = jobs.document_language(spark, small_dir).join(jobs.table(spark, small_dir, "documents"), "doc_id").where("held_out")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    quality = jobs.document_quality(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out")
    scores = [(r["score"], r["quality"]) for r in quality.collect()]
    pairs = [(g > b) + (g == b) / 2 for g, x in scores for b, y in scores if x == 1 and y == 0]
    assert sum(pairs) / len(pairs) > 0.95


def test_samples_hold_different_texts(spark):
    texts = [f"text number {i}" for i in range(5)]
    labelled = spark.createDataFrame([("en", t) for t in texts * 50] + [("de", "ein text")], "lang string, text string")
    samples = language_samples(labelled, "lang", "text", 24_000, 40)
    assert all(samples["en"].count(t.encode()) == 1 for t in texts)
    assert samples["de"] == b"ein text"


def test_odd_texts_are_judged(spark):
    rows = documents(8, 3)
    docs = frame(spark, rows)
    labelled = spark.createDataFrame([("en", "the cat"), ("de", "die katze"), (None, "x")], "lang string, text string")
    found = {r["doc_id"]: r for r in identify_language(docs, labelled).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        assert (found[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= found[i]["score"] <= 1
    assert {r["lang_pred"] for r in identify_language(docs, labelled.where("false")).collect()} == {"und"}
    marks = spark.createDataFrame([(r[0], r[0] % 2) for r in rows] + [(0, None), (None, 1)], "doc_id long, quality int")
    for labels in (marks, marks.where("quality = 1"), marks.where("false")):
        scores = [r["score"] for r in score_quality(docs, labels).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)


def test_sections_add_up_to_the_whole_text(spark):
    import tiktoken

    rows = [(i, t, None, None, None, None, None) for i, t in enumerate([None, "", "\n", "a\n\n\n  b c\nd", "no break", "é\nü\n" * 50])]
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = count_section_tokens(frame(spark, rows)).orderBy("doc_id", "section").collect()
    for i, text, *_ in rows:
        own = [r for r in found if r["doc_id"] == i]
        raw = (text or "").encode()
        assert b"".join(raw[r["start_byte"] : r["end_byte"]] for r in own) == raw
        assert [r["section"] for r in own] == list(range(raw.count(b"\n") + 1))
        assert sum(r["n_tokens"] for r in own) == len(encoding.encode_ordinary(text or ""))


