"""Language-model scores of whole documents.

Token counts over all training documents give a unigram model (the base score),
the vocabulary of the recurrent model, and the probabilities of words outside
that vocabulary.  The recurrent model learns from all training documents too:
in each round, every task trains a copy on its own documents, and the copies
are averaged.  Texts are split into words once to count these and once to
number them; training and scoring read the numbers.  Four fifths of the documents, chosen by a checksum of the id,
are for training; all are scored.

A text is its words, A-Z lower-cased, and one end token.  NULL counts as empty.
Repeated rows are scored alike.  Without training documents every token is
unknown and gets the probability that the smoothing leaves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.lake import materialize
from zonelake.llm import gru
from zonelake.llm.text import lower_words
from zonelake.sources.inputs import raw_table

FOLDS, HELD_OUT = 5, 1
#: The end of a text among the words; no word holds a space.
END = " "
#: Counts of the most frequent words go to every task; those of all others are joined.
SHARED_WORDS = 200_000
#: Training rounds, each over its own share (in sixteenths) of the training documents.
ROUNDS = ((0, 1), (1, 4), (4, 16))
#: Copies of the model are averaged in this many groups first.
GROUPS = 16


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == HELD_OUT, F.lit(False))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch["text"]:
            counts.update(lower_words(text))
        yield pd.DataFrame({"word": [END, *(w.decode() for w in counts)], "n": [len(batch), *counts.values()]})


def token_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the texts (one column, ``text``)."""
    return texts.mapInPandas(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = SHARED_WORDS) -> list[tuple[str, int]]:
    """At most ``most`` words, none less frequent than a word left out, most frequent first.

    Words are first counted by size class, so that no task sends more than it has of them.
    """
    level = F.floor(F.log2("n") * 16)
    held, least = 0, None
    for size, n in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += n
        if held > most:
            break
        least = size
    chosen = counts.where(level >= least).collect() if least is not None else []
    return sorted(map(tuple, chosen), key=lambda pair: (-pair[1], pair[0]))


class Vocabulary:
    """The most frequent words with their counts, the recurrent model's among them, and the totals."""

    def __init__(self, rows: list[tuple[str, int]], tokens: int, distinct: int, ends: int):
        self.tokens, self.distinct, self.ends = tokens, distinct, ends
        words = [(w, n) for w, n in rows if w != END]
        self.number = {w.encode(): k for k, (w, _) in enumerate(words, 1)}
        own = [self.ends, *(n for _, n in words)]
        self.log_count = np.log10(np.array(own) + 0.5)
        inside = own[:gru.SIZE]
        self.counts = np.zeros(gru.SIZE + 1)
        self.counts[:len(inside)] = inside
        self.counts[gru.SIZE] = max(0, tokens - sum(inside))
        self.other_distinct = max(0, distinct - sum(n > 0 for n in inside))

    def numbers(self, tokens: list[bytes]) -> np.ndarray:
        """The number of each word; 0 for words whose counts are not shared."""
        return np.fromiter(map(self.number.get, tokens, repeat(0)), np.int64, len(tokens))

    @staticmethod
    def inputs(numbers: np.ndarray) -> np.ndarray:
        """The same for the recurrent model, which has one number for all words beyond its vocabulary."""
        return np.where((numbers == 0) | (numbers >= gru.SIZE), gru.SIZE, numbers).astype(np.uint16)


def _number(vocabulary) -> callable:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for batch in batches:
            inputs, sums, rare, times, ends = [], [], [], [], [0]
            for text in batch["text"]:
                tokens = lower_words(text.as_py())
                numbers = v.numbers(tokens)
                others = Counter(tokens[k] for k in np.flatnonzero(numbers == 0).tolist())
                rare += others
                times += others.values()
                ends.append(len(rare))
                shared = numbers[numbers > 0]
                beyond = shared[shared >= gru.SIZE]
                inputs.append(v.inputs(numbers).tobytes())
                sums.append((len(tokens) + 1, len(shared) + (v.ends > 0), v.log_count[shared].sum() + v.log_count[0],
                             v.log_count[beyond].sum(), len(tokens) - len(shared) + len(beyond)))
            n_tokens, n_shared, base, outer, n_other = zip(*sums) if sums else ([],) * 5
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], pa.array(inputs, pa.binary()), pa.array(n_tokens, pa.int64()), pa.array(n_shared, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(outer, pa.float64()), pa.array(n_other, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(rare, pa.string())), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
                ["row", "id", "words", "n_tokens", "n_shared", "base", "outer", "n_other", "rare", "times"])

    return number


def number_texts(texts: DataFrame, vocabulary) -> DataFrame:
    """Texts (``id``, ``text``) as the model's word numbers, with sums over the words whose counts are shared, and all other words."""
    columns = (f"row long, id {texts.schema['id'].dataType.simpleString()}, words binary, n_tokens long, n_shared long, "
               "base double, outer double, n_other long, rare array<string>, times array<long>")
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    return materialize(rows.mapInArrow(_number(vocabulary), columns), "numbered-texts")


def _train(weights) -> callable:
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer = gru.Trainer(gru.shaped(weights.value))
        for batch in batches:
            trainer.learn([np.frombuffer(words, np.uint16) for words in batch["words"]])
        if trainer.words:
            values = gru.flat(trainer.w).astype(np.float32)
            yield pd.DataFrame({"part": [TaskContext.get().partitionId() % GROUPS], "words": [trainer.words], "weights": [values.tobytes()]})

    return train


def _average(copies: pd.DataFrame) -> pd.DataFrame:
    """The mean of some copies, weighted by the words each has seen."""
    total, words = 0.0, int(copies["words"].sum())
    for n, values in zip(copies["words"], copies["weights"]):
        total = total + np.frombuffer(values, np.float32).astype(np.float64) * (n / words)
    return pd.DataFrame({"part": [0], "words": [words], "weights": [total.astype(np.float32).tobytes()]})


def train_model(texts: DataFrame, vocabulary) -> np.ndarray:
    """Weights learned from all numbered texts (columns ``words`` and ``share``, 0 to 15)."""
    weights = gru.flat(gru.first_weights(vocabulary.value.counts))
    schema = "part int, words long, weights binary"
    for low, high in ROUNDS:
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        copies = texts.where((F.col("share") >= low) & (F.col("share") < high)).select("words").mapInPandas(_train(shared), schema)
        means = copies.groupBy("part").applyInPandas(_average, schema).toPandas()
        if len(means):
            weights = np.frombuffer(_average(means)["weights"][0], np.float32)
    return weights


def _scores(weights) -> callable:
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = gru.shaped(weights.value)
        for series in batches:
            yield pd.Series(gru.score(model, [np.frombuffer(words, np.uint16) for words in series]))

    return score


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``held_out``, token counts, and the log10 probabilities ``base_score`` and ``score``."""
    context = docs.sparkSession.sparkContext
    named = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    training = named.where(~held_out(F.col("id")))
    counts = materialize(token_counts(training.select("text")), "token-counts")
    total = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
    top = frequent_words(counts)
    vocabulary = context.broadcast(Vocabulary(top, total[0] or 0, total[1], total[2] or 0))
    numbered = number_texts(named, vocabulary)
    shares = numbered.where(~held_out(F.col("id"))).select("words", F.pmod(F.xxhash64("id"), F.lit(16)).alias("share"))
    weights = context.broadcast(train_model(shares, vocabulary))

    rare = numbered.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    beyond = (rare.join(counts, "word", "left").groupBy("row")
              .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"),
                   F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known")))
    scored = numbered.select(
        "row", "id", "n_tokens", "n_shared", "base", "outer", "n_other", pandas_udf(_scores(weights), "double")("words").alias("inside"))
    v = vocabulary.value
    mass = float(np.log10(v.tokens + 0.5 * (v.distinct + 1)))
    other_mass = float(np.log10(v.counts[gru.SIZE] + 0.5 * (v.other_distinct + 1)))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(beyond, "row", "left").select(
        F.col("id").alias(doc_id), held_out(F.col("id")).alias("held_out"), "n_tokens",
        (F.col("n_shared") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(v.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("inside") + F.col("outer") + logs - F.col("n_other") * other_mass).alias("score"))


def language_model_query(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and recurrent log probabilities of every document."""
    return score_documents(raw_table(spark, root, "documents"))
