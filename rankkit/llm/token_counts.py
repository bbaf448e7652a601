"""Count tokens of document sections from one encoding of the whole document.

Encoding each section alone would cut tokens that run over a border.  Here the
document is encoded once; every token has a span of bytes, and an interval join
of token spans with section spans tells whose it is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankkit.llm.words import chunks

#: How byte-level BPE vocabularies of this kind cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEWLINE = 0x0A
#: Runs of white space that are too long for the pattern's backtracking.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_text(encoding, text: str) -> list[int]:
    """The tokens of a text, however long its runs of white space are.

    The pattern takes such a run as one piece, but leaves its last character to a
    word that follows."""
    tokens, done = [], 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        tokens += encoding.encode_ordinary(text[done : gap.start()])
        tokens += encoding._encode_single_piece(text[gap.start() : end])
        done = end
    return tokens + encoding.encode_ordinary(text[done:])


def section_counts(raw: bytes, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and token count of each line, given the bytes of each token.

    A token that crosses a border belongs to the line of its middle byte, so to
    the side that holds more of it, and to the earlier one of equals."""
    start = np.concatenate([[0], np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == NEWLINE) + 1])
    end_of_token = np.cumsum(token_bytes)
    middle = end_of_token - token_bytes + (token_bytes - 1) // 2
    owner = np.searchsorted(start, middle, side="right") - 1
    return start, np.append(start[1:], len(raw)), np.bincount(owner, minlength=len(start))


def count_section_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every line of every document.

    ``vocabulary`` is a rank file that the driver reads and sends to the workers;
    by default the multilingual one in the folder TOKENIZER_DIR.  Returns a row
    for each line: the id, ``section`` (from 0), ``start_byte`` and ``end_byte`` in
    the document's UTF-8 text (a newline belongs to the line it ends), and
    ``n_tokens``.  A document's counts add up to the tokens of its whole text.
    Null and empty texts have one section without tokens.  Rows that repeat an id
    each bring their sections."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        sizes = np.zeros(max(ranks.value.values()) + 1, dtype=np.int64)
        sizes[list(ranks.value.values())] = [len(token) for token in ranks.value]
        for batch in chunks(batches, text_col):
            found = []
            for text in batch.column(text_col).to_pylist():
                text = text or ""
                tokens = np.asarray(encode_text(encoding, text), dtype=np.int64)
                found.append(section_counts(text.encode(), sizes[tokens]))
            per_row = np.array([len(f[0]) for f in found])
            start, end, count = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col).take(pa.array(np.repeat(np.arange(len(found)), per_row))),
                    pa.array(np.arange(len(start)) - np.repeat(np.cumsum(per_row) - per_row, per_row), pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(end, pa.int64()),
                    pa.array(count, pa.int64()),
                ],
                names=[id_col, "section", "start_byte", "end_byte", "n_tokens"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, section int, start_byte long, end_byte long, n_tokens long"
    )
