import os

import tiktoken

from rankkit.llm.token_counts import PATTERN, count_section_tokens, encode_text, read_ranks

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
ENCODING = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
BYTES = {rank: token for token, rank in RANKS.items()}


def test_long_gaps_encode_as_the_pattern_says():
    for gap in (" " * 2500, "\n" * 1001, " \n\t" * 900, "　" * 1200, "\x1c" * 1100, "\xa0 " * 700):
        for text in (gap, "a" + gap, gap + "b c", "é," + gap + "'s" + gap + "9\n"):
            assert encode_text(ENCODING, text) == ENCODING.encode_ordinary(text)


def lines_of(text):
    """The line that owns each token: the one of its middle byte."""
    raw, counts, at = text.encode(), [0] * (text.count("\n") + 1), 0
    for token in encode_text(ENCODING, text):
        size = len(BYTES[token])
        counts[raw[: at + (size - 1) // 2].count(b"\n")] += 1
        at += size
    return counts


def test_every_token_belongs_to_one_line(spark):
    texts = ["one line", "a\n\n\nb  \n c", "ends\n", "é\nü" * 9, "", None, "x\n" * 300, "日本\n語", "the same\nrow", "the same\nrow"]
    docs = spark.createDataFrame([(min(i, 8), t, 1) for i, t in enumerate(texts)], "doc_id long, text string, section int")
    found = sorted((r["doc_id"], r["section"], r["n_tokens"]) for r in count_section_tokens(docs.repartition(3)).collect())
    assert found == sorted((min(i, 8), k, n) for i, t in enumerate(texts) for k, n in enumerate(lines_of(t or "")))


def test_a_million_blanks(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    sums = {r["doc_id"]: (r["n"], r["end"]) for r in count_section_tokens(docs).groupBy("doc_id").agg({"n_tokens": "sum", "end_byte": "max"}).toDF("doc_id", "n", "end").collect()}
    assert sums[1][1] == 1_000_002 and sums[2][1] == 1_000_000
    assert sums[1][0] == len(encode_text(ENCODING, "a" + " " * 1_000_000 + "b"))


def test_no_documents(spark):
    assert count_section_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
