"""Identify languages by cross-parsing.

A suffix automaton of sample text in a language finds, from any place of a new
text, the longest match in the sample.  Parsing a text into such matches needs
few phrases if the sample is in its language.  The automata are laid out as
transition tables, so that many pieces of text are parsed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rankkit.llm.words import chunks, utf8_bytes

PIECE = 512
NEW_PHRASE = np.int32(1 << 30)

_PLAIN = np.full(256, 0x20, dtype=np.uint8)
_PLAIN[0x80:] = np.arange(0x80, 0x100)
_PLAIN[0x61:0x7B] = _PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


def suffix_automaton(codes: np.ndarray, letters: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``codes``.

    One row for each state, state 0 being the start; -1 where no match goes on."""
    step = np.full((2 * len(codes) + 1, letters), -1, dtype=np.int32)
    link, length, last, states = [-1], [0], 0, 1
    for code in codes.tolist():
        current, at, states = states, last, states + 1
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and step[at, code] < 0:
            step[at, code] = current
            at = link[at]
        if at >= 0:
            target = int(step[at, code])
            if length[target] != length[at] + 1:
                copy, states = states, states + 1
                step[copy] = step[target]
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and step[at, code] == target:
                    step[at, code] = copy
                    at = link[at]
                link[target] = target = copy
            link[current] = target
        last = current
    return step[:states]


@dataclass
class Model:
    """Languages, their transition tables one after another, and sample sizes."""

    languages: list
    code: np.ndarray
    letters: int
    table: np.ndarray
    start: np.ndarray
    size: np.ndarray


def build_model(samples: dict) -> Model:
    """A model of sample bytes by language."""
    languages = sorted(samples)
    plain = {k: _PLAIN[np.frombuffer(samples[k], dtype=np.uint8)] for k in languages}
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *plain.values()]))
    code = np.full(256, len(seen), dtype=np.int64)
    code[seen] = np.arange(len(seen))
    letters, tables, start = len(seen) + 1, [], [0]
    for k in languages:
        step = suffix_automaton(code[plain[k]], letters)
        # Where a match ends, the next phrase begins with the letter at hand.
        fresh = np.maximum(step[0], 0) | NEW_PHRASE
        step = np.where(step < 0, fresh, step)
        tables.append(step + np.int32(start[-1]))
        start.append(start[-1] + len(step))
    return Model(languages, code[_PLAIN], letters, np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32), np.array(start[:-1]), np.array([max(len(samples[k]), 2) for k in languages]))


def count_phrases(model: Model, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each text needs (rows) in each language (columns).

    Texts are parsed in pieces of 512 bytes; a phrase ends with its piece."""
    codes = model.code[raw]
    length = np.diff(offsets)
    pieces = -(-length // PIECE)
    text = np.repeat(np.arange(len(length)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = offsets[:-1][text] + number * PIECE
    size = np.minimum(PIECE, offsets[1:][text] - begin)
    order = np.argsort(-size, kind="stable")
    begin, active = begin[order], np.searchsorted(-size[order], -np.arange(PIECE), side="left")
    state = np.repeat(model.start[:, None], len(begin), axis=1)
    phrases = np.ones((len(model.start), len(begin)), dtype=np.int64)
    for i, k in enumerate(active):
        if not k:
            break
        to = model.table[state[:, :k] * model.letters + codes[begin[:k] + i]]
        phrases[:, :k] += to >> 30
        state[:, :k] = to & (NEW_PHRASE - 1)
    total = np.zeros((len(length), len(model.start)))
    np.add.at(total, text[order], phrases.T)
    return total


def language_samples(labelled: DataFrame, lang_col: str, text_col: str, sample_bytes: int, texts: int) -> dict:
    """Up to ``sample_bytes`` of text by language, from ``texts`` of its texts each.

    Copies of a text count once."""
    drawn = (
        labelled.select(F.col(lang_col).alias("lang"), F.substring(text_col, 1, sample_bytes).alias("text"))
        .where("lang is not null and length(text) > 0")
        .withColumn("draw", F.xxhash64("text"))
    )
    # Only hashes are made distinct; texts move once it is known which are wanted.
    by_hash = Window.partitionBy("lang").orderBy("draw")
    places = drawn.select("lang", "draw").distinct().withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= texts)
    rows = drawn.join(F.broadcast(places), ["lang", "draw"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    found: dict = {}
    for row in rows.select("lang", "text", "place").orderBy("lang", "place").toLocalIterator():
        found.setdefault(row["lang"], []).append(row["text"].encode())
    share = max(min(sample_bytes, 240_000 // max(len(found), 1)), 500)
    return {lang: b" ".join(t[: max(share // len(parts), 200)] for t in parts)[:share] for lang, parts in found.items()}


def identify_language(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_bytes: int = 24_000,
    sample_texts: int = 40,
) -> DataFrame:
    """The language in whose sample each text needs the fewest phrases.

    The model learns from at most ``sample_texts`` texts of each language in
    ``labelled``, and at most ``sample_bytes`` of them together (less with more
    than ten languages, so that the model keeps its size); texts are judged
    whole.  Phrases are weighed by the bits it takes to name one.  Returns a row
    for each row: the id, ``lang_pred`` (the first in order of names on a tie; ``und``
    if the text is null or has no letter, or if nothing was learned) and ``score``
    from 0 to 1, the language's part of the likelihood."""
    model = docs.sparkSession.sparkContext.broadcast(
        vars(build_model(language_samples(labelled, lang_col, text_col, sample_bytes, sample_texts)))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = Model(**model.value)
        for batch in chunks(batches, text_col):
            judged = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (len(m.languages) > 0)
            best, score = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
            if len(m.languages):
                bits = count_phrases(m, *utf8_bytes(batch.column(text_col))) * np.log2(m.size)
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            named = [m.languages[b] if ok else "und" for b, ok in zip(best, judged)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(named, pa.string()), pa.array(np.where(judged, score, 0.0))],
                names=[id_col, "lang_pred", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(id_col, text_col, has_letter).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
