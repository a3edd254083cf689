"""Quality rules: how far a document's make-up lies from that of its language.

Each document gets two histograms: characters by class, and words by common
word.  The references are the mean histograms of the documents of each
language.  A document is rejected when the Jensen-Shannon distance between its
histogram and the reference is too large, or when it fails the base rules: too
few words, or too large a share inside repeated eight-word windows.

The word limit follows from the reference: it lies just below the distance of a
text without any common word.

NULL and empty texts have no words and fail the base rules.  Documents without
a language form a group of their own; as it may mix languages, only the total
share of common words counts there.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.lake import materialize
from zonelake.llm.text import SPACES, free_name, words
from zonelake.sources.inputs import raw_table

#: Frequent words of English, French, German and Spanish prose.
COMMON_WORDS = (
    "the of and to a in is it that for on with as was at by an be this from or are "
    "de la le et les des en un du une que est dans qui par pour au sur pas avec "
    "der die und den von zu das mit sich auf für ist im nicht ein eine als auch "
    "el y los se del las con no su para es al lo como más"
).split()
#: Lower case, upper case, digits, spaces, sentence punctuation, other symbols.
CLASSES = 6
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Below these lengths a histogram is too noisy to judge a document by.
GUARD_CHARS = 200
GUARD_WORDS = 60
MAX_CLASS_DISTANCE = 0.3
#: The word limit of a language is the distance of a text that has this part of its common words.
LEAST_COMMON_PART = 0.05
#: Where common words are a smaller share than this, a good text of GUARD_WORDS
#: words may hold none, so the language's documents are not judged by them.
LEAST_COMMON_SHARE = 0.1

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
HISTOGRAMS = "classes array<double>, common array<double>"


def _class_table() -> np.ndarray:
    table = np.full(0x250, 5, np.uint8)
    for code in range(0x250):
        c = chr(code)
        if c.isupper():
            table[code] = 1
        elif c.isalpha():
            table[code] = 0
        elif c.isdigit():
            table[code] = 2
        elif c.isspace():
            table[code] = 3
        elif c in ".,;:!?'\"()-":
            table[code] = 4
    table[-1] = 0  # stands for every later code point: letters of other scripts
    return table


CLASS_OF = _class_table()
COMMON_KEYS = [w.encode() for w in COMMON_WORDS]


def _histograms(text: str, ids: dict[bytes, int], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.bincount(CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)], minlength=CLASSES)
    common = np.array([counts[ids[w]] if w in ids else 0 for w in COMMON_KEYS] + [0.0])
    common[-1] = counts.sum() - common.sum()
    return classes / max(1, classes.sum()), common / max(1, common.sum())


def _numbered(tokens: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    ids: dict[bytes, int] = {}
    return ids, np.fromiter((ids.setdefault(w, len(ids)) for w in tokens), np.int64, len(tokens))


def repeated_words(numbers: np.ndarray, width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words (a power of two) that occur twice or more.

    Windows are numbered exactly: equal windows are equal pairs of equal
    half-windows, starting from the words themselves.
    """
    if len(numbers) <= width:
        return 0
    step, window = 1, numbers
    while step < width:
        pairs = window[:-step] * (window.max() + 1) + window[step:]
        window = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    starts = np.flatnonzero(np.bincount(window)[window] > 1)
    edges = np.zeros(len(numbers) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_histograms(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Character-class and common-word shares of each text."""
    for series in texts:
        rows = []
        for text in series:
            ids, numbers = _numbered(words(text))
            rows.append(_histograms(text or "", ids, np.bincount(numbers, minlength=1)))
        yield pd.DataFrame(rows, columns=["classes", "common"])


def text_measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Word, symbol and repetition counts of each text, and its histograms."""
    for series in texts:
        rows = []
        for text in series:
            text = text or ""
            ids, numbers = _numbered(words(text))
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            rows.append((
                len(numbers), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, "#*$%&|<>")),
                len(lines) - len(set(lines)), repeated_words(numbers),
                *_histograms(text, ids, np.bincount(numbers, minlength=1))))
        yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                          "classes", "common"])


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two arrays that each sum to one."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)))


def common_total(shares: Column) -> Column:
    """The share of all common words, and that of the other words."""
    other = F.element_at(shares, -1)
    return F.array(1 - other, other)


def word_limit(reference: Column) -> Column:
    """Distance from the reference of a text with LEAST_COMMON_PART of its common words; 1 if they are too rare to judge by."""
    other = F.element_at(reference, -1)
    last = F.size(reference) - 1
    sparse = F.transform(reference, lambda x, i: LEAST_COMMON_PART * x + F.when(i == last, 1 - LEAST_COMMON_PART).otherwise(0.0))
    return F.when(1 - other >= LEAST_COMMON_SHARE, js_distance(sparse, reference)).otherwise(1.0)


def language_references(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Mean histograms and word limit of each language that has a text long enough; the language is empty where documents name none."""
    shares = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("language"),
                         pandas_udf(text_histograms, HISTOGRAMS)(F.col(text)).alias("h"),
                         F.length(F.col(text)).alias("n")).where(F.col("n") >= GUARD_CHARS)
    sizes = {"classes": CLASSES, "common": len(COMMON_WORDS) + 1}
    means = [F.array(*(F.avg(F.col("h")[name][i]) for i in range(size))).alias(f"ref_{name}") for name, size in sizes.items()]
    ref = F.col("ref_common")
    return (shares.groupBy("language").agg(*means)
            .withColumn("ref_common", F.when(F.col("language") == "", common_total(ref)).otherwise(ref))
            .withColumn("max_word_distance", word_limit(ref)))


def assess(docs: DataFrame, text: str = "text", lang: str = "lang", into: str = "quality") -> DataFrame:
    """Add one struct column: the measures, both distances, ``base_failed`` and ``kept``.

    The references are computed first, in a Spark job of their own, and stored:
    Spark then knows their size and joins any number of languages.
    """
    key = free_name("language", docs.columns)
    measured = free_name("measured", docs.columns)
    refs = materialize(language_references(docs, text, lang), "language-references").select(
        F.col("language").alias(key), F.struct("ref_classes", "ref_common", "max_word_distance").alias(f"{key}_reference"))
    joined = (docs.withColumn(measured, pandas_udf(text_measures, f"{MEASURES}, {HISTOGRAMS}")(F.col(text)))
              .withColumn(key, F.coalesce(F.col(lang).cast("string"), F.lit("")))
              .join(refs, key, "left"))
    m, ref = F.col(measured), F.col(f"{key}_reference")
    common = F.when(F.col(key) == "", common_total(m["common"])).otherwise(m["common"])
    class_distance = F.when(F.length(F.col(text)) >= GUARD_CHARS, js_distance(m["classes"], ref["ref_classes"]))
    word_distance = F.when(m["n_words"] >= GUARD_WORDS, js_distance(common, ref["ref_common"]))
    base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    near = (F.coalesce(class_distance, F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (
        F.coalesce(word_distance <= ref["max_word_distance"], F.lit(True)))
    names = [field.split()[0] for field in MEASURES.split(", ")]
    verdict = F.struct(*(m[n].alias(n) for n in names), class_distance.alias("class_distance"),
                       word_distance.alias("word_distance"), base_failed.alias("base_failed"),
                       (~base_failed & near).alias("kept"))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), verdict.alias(into))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass every rule, columns unchanged."""
    into = free_name("quality", docs.columns)
    return assess(docs, text, lang, into).where(F.col(into)["kept"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def quality_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return assess(raw_table(spark, root, "documents")).select("doc_id", "quality.*")
