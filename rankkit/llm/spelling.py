"""Group spelling variants: words that differ by one letter.

Read as multisets of letters, two such words are binary vectors with a Hamming
distance of at most two.  The letters are partitioned into four parts; two changes
leave at least two parts as they are, so enumerating every two parts gives
signatures of which such a pair always shares one.  Words with equal signatures meet
in an equijoin and are then compared letter by letter.

As one edit also leaves either the first or the last half of a word as it is, every
signature holds that half as well.  This loses no pair and keeps anagrams apart.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from rankkit.llm.exact_dedup import ascii_lower
from rankkit.llm.storage import written

RUN = r"[A-Za-zÀ-ÿ]+"
PARTS = 4
UNCHANGED = 2


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, A-Z lower-cased: (id, ``word``).

    A text without letters and a null text have none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(RUN), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def _letter_parts(words: DataFrame) -> list[str]:
    """The letters in parts that hold about the same number of a word's letters.

    Only one row per different letter reaches the driver."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    parts, load = [""] * PARTS, [0] * PARTS
    for row in letters.orderBy(F.desc("count"), "letter").collect():
        least = load.index(min(load))
        parts[least] += row["letter"]
        load[least] += row["count"]
    return parts


def _signatures(words: DataFrame, parts: list[str]) -> DataFrame:
    """Keys of each word (word, n).  A key also names the shorter length of the pair
    that it is for: the word's own (``own``) or one less."""
    everything = "".join(parts)
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    kept = [F.translate(letters, "".join(c for c in everything if c not in part), "") for part in parts]
    named = words.select("word", "n", F.length("word").alias("length"), F.array(*kept).alias("parts"))

    def keys(less: int) -> list[Column]:
        shorter = F.col("length") - less
        half = F.floor(shorter / 2).cast("int")
        halves = (F.substring("word", F.lit(1), half), F.substring("word", F.col("length") - half + 1, half))
        return [
            F.xxhash64(shorter, F.lit(end), F.lit(i), same, F.col("parts")[a], F.col("parts")[b])
            for end, same in enumerate(halves)
            for i, (a, b) in enumerate(combinations(range(PARTS), UNCHANGED))
        ]

    both = [F.struct(F.lit(less == 0).alias("own"), key.alias("key")) for less in (0, 1) for key in keys(less)]
    return named.select("word", "n", F.explode(F.array(*both)).alias("s")).select("s.key", "s.own", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words (word, n) with an edit distance of one: both
    directions, as (word, near, near_n)."""
    keyed = _signatures(words, _letter_parts(words))
    a, b = keyed.alias("a"), keyed.alias("b")
    found = (
        a.join(b, F.col("a.key") == F.col("b.key"))
        .where((F.col("a.word") < F.col("b.word")) & (F.col("a.own") | F.col("b.own")))
        .where(F.levenshtein("a.word", "b.word", 1) == 1)
        .select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y"))
        .distinct()
    )
    ways = F.array(F.struct(F.col("x"), F.col("y")), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))
    return found.select(F.explode(ways).alias("p")).select(
        F.col("p.x.word").alias("word"), F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word (word, form) leads to: (word, root).

    Each round doubles the steps taken.  Forms are ever more frequent, so no word
    leads back to itself."""
    reached = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("w"), F.col("root").alias("further"))
        step = written(reached.join(onward, F.col("root") == F.col("w"), "left"), "spelling-roots")
        reached = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.where("further is not null").isEmpty():
            return reached


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead rare spellings to the frequent ones they differ from by one letter.

    ``occurrences`` has a row for each time a word occurs.  Words count from
    ``min_length`` letters and ``min_count`` occurrences on.  Returns a row for each
    word: its count ``n``; ``form``, its most frequent near word (the first in code
    point order of equals) if that occurs at least ``ratio`` times as often, else
    null; ``root``, where forms lead in the end, or the word itself; ``n_near``, the
    number of near words; ``form_n``, the form's count.  Null words are left out, and
    other columns are not read."""
    word = F.col(word_col)
    words = written(
        occurrences.where(F.length(word) >= min_length).groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count),
        "spelling-words",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.less") >= ratio * F.col("n")
    formed = written(
        words.join(near, "word", "left").select(
            "word", "n",
            F.when(leads, F.col("best.near")).alias("form"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        ),
        "spelling-forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
