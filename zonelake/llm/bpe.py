"""BPE encoding and decoding by a depth-first walk over a trie of distinct words.

The encoding of a prefix ends in one token, and what stands before that token
is the encoding of a shorter prefix.  So each trie node keeps only its last
token, and words that share a prefix share its states.  Sorted words are the
depth-first order of their trie, which therefore needs no nodes in memory, just
the states on the path to the current word.

Works with vocabularies of whole words that end in ``</w>`` (tokenizers JSON
files with NFC, white-space and lower-case normalisation).  NULL and empty
texts give no tokens.  The strings of special tokens inside a text become those
tokens, as in the tokenizers library.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.sources.inputs import raw_table

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
NEVER = 1 << 60
#: Encodings of distinct words that a Python worker keeps, from task to task, before it starts anew.
CACHED_WORDS = 300_000
#: Pairs of tokens that it keeps likewise.
CACHED_PAIRS = 250_000


def byte_symbols() -> str:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all others follow from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256))


class Tail(NamedTuple):
    """What the end of a prefix tells about its last token."""

    text: str
    tokens: list[tuple[str, int]]
    last_tokens: list[tuple[str, int]]
    after: dict[str, Tail]


class WordEncoder:
    """Encodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        model = layout["model"]
        if model["end_of_word_suffix"] != END or any(t["normalized"] or t["lstrip"] or t["rstrip"] for t in layout["added_tokens"]):
            raise ValueError(f"{path} is not a word vocabulary of the supported layout")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.symbols = dict(enumerate(byte_symbols()))
        self.ranks: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[left, right] = rank
            self.parts.setdefault(left + right, (left, right, rank))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.reachable = {t for t in self.vocabulary if t not in self.parts}
        for token, (left, right, rank) in sorted(self.parts.items(), key=lambda item: item[1][2]):
            if left in self.reachable and right in self.reachable and self._follows(left, right, rank):
                self.reachable.add(token)
        stems = {t.removesuffix(END) for t in self.reachable}
        self.beginnings = {stem[:k] for stem in stems for k in range(len(stem) + 1)}
        self.tails: dict[str, Tail] = {}
        self.chunks: dict[str, str] = {}
        self.id_text = {t: str(n) for t, n in self.vocabulary.items()}
        self.text_of = {str(n): t for t, n in (self.vocabulary | self.special).items()}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that stand at one end of a token while it is built, each with the rank that ends it."""
        edge = [(token, NEVER)]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def _follows(self, left: str, right: str, own_rank: int = -1) -> bool:
        """Whether both tokens stay as they are side by side: no earlier merge joins the pieces at the boundary."""
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            rank = self.ranks.get((a, b), NEVER)
            if rank < a_ends and rank <= b_ends and rank != NEVER and rank != own_rank:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def follows(self, left: str, right: str) -> bool:
        """:meth:`_follows`, remembered."""
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self._follows(left, right)
        return found

    def _tail(self, text: str) -> Tail:
        """The longest end of ``text`` that begins a token, with the tokens that end it, longest first."""
        while text not in self.beginnings:
            text = text[1:]
        tail = self.tails.get(text)
        if tail is None:
            ends = [text[k:] for k in range(len(text))]
            tail = self.tails[text] = Tail(text, [(t, len(t)) for t in ends if t in self.reachable],
                                           [(t + END, len(t)) for t in ends if t + END in self.reachable], {})
        return tail

    def encode_words(self, words: Iterable[str]) -> dict[str, str]:
        """The ids of each distinct word's tokens, joined by spaces, by one walk over their trie."""
        spelled = {w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.symbols): w for w in words}
        # For each prefix on the path to the current word: its last token, where that starts, and its tail.
        states = [("", 0, self._tail(""))]
        path, found, id_text, pairs, follows = "", {}, self.id_text, self.pairs, self.follows
        for word in sorted(spelled):
            stem = word[:-1]
            shared = size = len(commonprefix((path, stem)))
            del states[shared + 1:]
            tail = states[shared][2]
            for character in word[shared:]:
                size += 1
                further = tail.after.get(character)
                if further is None:
                    further = tail.after[character] = self._tail(tail.text + character)
                tail = further
                for token, length in tail.tokens if size < len(word) else tail.last_tokens:
                    start = size - length
                    if not start:
                        break
                    before = states[start][0]
                    fits = pairs.get((before, token))
                    if fits or fits is None and follows(before, token):
                        break
                else:
                    raise ValueError(f"no token ends {word[:size]!r}")
                states.append((token, start, tail))
            states.pop()
            path = stem
            ids = [id_text[token]]
            while start:
                token, start, _ = states[start]
                ids.append(id_text[token])
            found[spelled[word]] = " ".join(ids[::-1])
        return found

    def _chunks_of(self, text: str) -> list[str]:
        """Runs without white space of the normalised text; special tokens stand alone."""
        found = []
        for part in self.special_at.split(text) if self.special_at and "<" in text else [text]:
            if part in self.special:
                found.append(part)
                continue
            part = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # Only the exact string is special: one that appears by lower-casing gets a space, which splitting drops.
            runs = regex.findall(r"\P{White_Space}+", part) if regex.search("[\x1c-\x1f]", part) else part.split()
            found += (f" {run}" if run in self.special else run for run in runs) if "<|" in part else runs
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
        """For each text: the number of tokens and their ids, joined by spaces."""
        split = [self._chunks_of(t) if t else [] for t in texts]
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        known = self.chunks
        fresh = set().union(*split) - known.keys()
        for special in fresh & self.special.keys():
            known[special] = str(self.special[special])
        # A chunk of ASCII letters is one word.
        plain = {chunk for chunk in fresh if chunk.isascii() and chunk.isalpha()}
        pieces = {chunk: self.pieces.findall(chunk) for chunk in fresh - plain - self.special.keys()}
        known.update(self.encode_words(plain.union(*pieces.values()) - known.keys()))
        known.update([(chunk, " ".join([known[piece] for piece in found])) for chunk, found in pieces.items()])
        for chunks in split:
            joined = " ".join(map(known.__getitem__, chunks))
            yield joined.count(" ") + bool(joined), joined

    def decode(self, ids: str) -> str:
        """The text of ids joined by spaces: token strings with a space between them, as this kind of vocabulary has no decoder."""
        return " ".join(map(self.text_of.__getitem__, ids.split(" "))) if ids else ""


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for many tasks of a Python worker; it stays, so garbage collection needn't look through it again."""
    encoder = WordEncoder(path)
    gc.freeze()
    return encoder


def _in_slices(texts: pd.Series, chars: int = 4_000_000) -> Iterator[list[str | None]]:
    """Parts of a batch that hold about so many characters, so that memory doesn't grow with the batch."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size > chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def encoded(text: Column, vocabulary: str) -> Column:
    """Struct of ``n_tokens`` and ``ids`` (joined by spaces) for a text column.

    Ids of whole texts take much memory beside the encoder, so here it goes when
    its task ends, and leaves the executor's memory to what runs next.
    """
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(vocabulary)
        for texts in batches:
            for part in _in_slices(texts, 1_000_000):
                yield pd.DataFrame(encoder.encode(part), columns=["n_tokens", "ids"])

    return pandas_udf(encode, "n_tokens long, ids string")(text)


def encoded_digests(text: Column, vocabulary: str) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of the ids and of the decoded text."""
    def digest(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for texts in batches:
            for part in _in_slices(texts):
                rows = [(n, digest(ids), digest(encoder.decode(ids))) for n, ids in encoder.encode(part)]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return pandas_udf(encode, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def tokenizer_file(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_query(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = raw_table(spark, root, "documents").select("doc_id", encoded_digests(F.col("text"), tokenizer_file()).alias("e"))
    return docs.select("doc_id", "e.*")
