"""Quality rules as a table of thresholds, compiled into one projection.

Text statistics (length, symbols, stop words, repeated lines and passages) are Spark expressions over
the text alone. A rule names a ratio and the range it has to stay in; all rules are checked together
while the texts are read, without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import SPACE, text_of


@dataclass(frozen=True)
class Threshold:
    """A rule: statistic ``part`` divided by ``whole`` (or alone) lies between ``least`` and ``most``."""

    name: str
    part: str
    whole: str | None = None
    least: float | None = None
    most: float | None = None


#: Enough words, and no more than half of them in repeated passages.
BASE_THRESHOLDS = (
    Threshold("length", "n_words", least=50),
    Threshold("repeated_words", "n_repeat_words", "n_words", most=0.5),
)
#: Further rules, wide enough to leave ordinary prose alone.
TEXT_THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", least=2, most=20),
    Threshold("symbols", "n_symbols", "n_words", most=0.3),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.01),
)

#: Frequent function words of the languages in ``STOP_WORD_LANGUAGES``.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "a", "and", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to",
    "was", "with",
    "au", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "qui",
    "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "al", "con", "del", "el", "los", "no", "por", "se", "una", "y",
)


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
              "n_stop_words")


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the text statistics in ``STATISTICS``, all ``long``.

    Words are runs without ASCII white space. ``n_lines`` counts lines with a word, ``n_dup_lines`` those
    that equal an earlier one. ``n_repeat_words`` counts the words in 3-word passages found twice or more
    in the text, first occurrences included. ``n_stop_words`` is NULL unless the column ``lang`` names a
    language whose stop words are known, so prose in other languages is not judged by them. Each step's arrays are columns of their own, so they are
    computed once.
    """
    has_word = lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))
    parts = F.struct(F.array_remove(F.split(text_of(), SPACE), "").alias("words"),
                     F.filter(F.split(text_of(), "\n"), has_word).alias("lines"))
    words, lines, passages = (F.col(f"{name}.{c}") for c in ("words", "lines", "passages"))
    n = F.size(words)
    # Passages in order of their hash, each with its place: equal ones stand side by side.
    found = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), lambda i:
        F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                 i.alias("place")))))
    again = lambda p, i: ((p["hash"] == F.get(passages, i - 1)["hash"])
                          | (p["hash"] == F.get(passages, i + 1)["hash"]))
    covered = F.flatten(F.transform(F.filter(passages, again), lambda p: F.array(
        p["place"], p["place"] + 1, p["place"] + 2)))
    known = F.col("lang").isin(*STOP_WORD_LANGUAGES) if "lang" in docs.columns else F.lit(False)
    figures = {
        "n_words": n,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text_of(), F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)),
        "n_stop_words": F.when(known, F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))),
    }
    return (docs.withColumn(name, parts)
            .withColumn(name, F.struct(words.alias("words"), lines.alias("lines"), found.alias("passages")))
            .withColumn(name, F.struct(*[figures[c].cast("long").alias(c) for c in STATISTICS])))


def broken(thresholds: tuple[Threshold, ...], statistics: str) -> Column:
    """The names of the rules that a text breaks; a ratio of or over nothing breaks none."""
    names = []
    for t in thresholds:
        value = F.col(f"{statistics}.{t.part}").cast("double")
        if t.whole:
            value = F.try_divide(value, F.col(f"{statistics}.{t.whole}").cast("double"))
        outside = F.lit(False)
        if t.least is not None:
            outside = outside | (value < t.least)
        if t.most is not None:
            outside = outside | (value > t.most)
        names.append(F.when(outside, F.lit(t.name)))
    return F.array_compact(F.array(*names))


def check_quality(docs: DataFrame,
                  thresholds: tuple[Threshold, ...] = BASE_THRESHOLDS + TEXT_THRESHOLDS) -> DataFrame:
    """``doc_id``, the text statistics and ``broken`` (names of broken rules) of every row.

    NULL and empty texts have no words and so break the length rule. Repeated rows are judged each on
    its own, an empty table gives no rows, and columns other than ``lang`` are ignored.
    """
    measured = with_statistics(docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"]), "__statistics")
    # Filters on the result stay above an explode; further down they would repeat the work for every word.
    done = measured.select("doc_id", F.explode(F.array("__statistics")).alias("__statistics"))
    return done.select("doc_id", "__statistics.*", broken(thresholds, "__statistics").alias("broken"))


def keep_good(docs: DataFrame,
              thresholds: tuple[Threshold, ...] = BASE_THRESHOLDS + TEXT_THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that break no rule, with all their columns.

    Rows are dropped by exploding an empty array: a filter would be moved below the columns that hold the
    statistics' steps, and each step would then be computed again for every word.
    """
    good = F.size(broken(thresholds, "__statistics")) == 0
    return (with_statistics(docs, "__statistics")
            .select(*docs.columns, F.explode(F.when(good, F.array(F.lit(True)))).alias("__good"))
            .drop("__good"))
