"""Tag words: the Spark tokenizer against a plain Python reading of the rules."""

import collections

import regex

from rankkit.functions.text import STOP_WORDS, term_counts
from rankkit.schemas import TAGS


def python_terms(tags):
    counts = collections.Counter()
    for tag in tags:
        if tag is None:
            continue
        for tok in regex.findall(r"[\p{L}\p{N}][\p{L}\p{N}']*", tag.lower()):
            if tok.endswith("'s"):
                tok = tok[:-2]
            if regex.fullmatch(r"\p{N}+", tok) or tok in STOP_WORDS:
                continue
            counts[tok] += 1
    return counts


def test_terms_match_python_on_dirty_tags(spark, odd_dir):
    tags = spark.read.schema(TAGS).parquet(f"{odd_dir}/tags.parquet")
    got = {r.term: r.n for r in term_counts(tags).collect()}
    want = python_terms([r.tag for r in tags.select("tag").collect()])
    assert got == dict(want)


def test_case_and_possessives(spark):
    # made-up tags for the tokenizer rules
    tags = spark.createDataFrame(
        [("Dark",), ("dark's",), ("DARK it's 1980s 2001",), ("ΣΟΦΟΣ",)], "tag string"
    )
    got = {r.term: r.n for r in term_counts(tags).collect()}
    assert got == {"dark": 3, "1980s": 1, "σοφος": 1}
