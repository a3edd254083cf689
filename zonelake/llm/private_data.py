"""Personal data in texts: patterns, and a character tagger for what they miss.

The patterns find addresses, numbers and phones in their usual forms.  A
bidirectional LSTM with CRF transitions is trained on labelled windows of the
same documents, some rewritten into forms that the patterns miss.  It decodes
overlapping windows; each character takes its label from the window in which it
lies deepest, spans are read off the whole text, and a span is added if its
digits are valid for its kind and no pattern has found it.

A span is only added if it holds a digit or an at sign, plain or spelled out, so
only the windows around those are decoded.  NULL and empty texts hold nothing; repeated rows give equal results;
without any labelled window the patterns stand alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.llm.tagger import Tagger, symbols
from zonelake.sources.inputs import raw_table

KINDS = ("email", "ip", "card", "phone")
PATTERNS = (
    ("@", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")),
    (".", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")),
    ("", re.compile(r"[0-9]([\x20-]?[0-9])+")),
    ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
)
CLUE = re.compile(r"[0-9]+|@")
#: The at signs of an address, and what may follow them.
AT = r"(?:@|\(at\)|\[at\])"
HOST = r" ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+"
ADDRESS = re.compile(rf"[\w.%+-]+ ?{AT}{HOST}")
#: A whole address with a spelled sign, without spaces at plain dots.
SPELLED = re.compile(r"[\w.%+-]+ ?[(\[]at[)\]] ?[\w-]+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]+)+")
CLUE_OR_ADDRESS_END = re.compile(rf"[0-9]+|{AT}(?:{HOST})?")
WINDOW, STEP = 96, 48
#: The tagger is fitted on at most this many labelled windows.
TRAINING_WINDOWS = 1_500
Span = tuple[int, int, int]


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def valid(kind: int, found: str) -> bool:
    """Whether a match of a pattern counts."""
    digits = digits_of(found)
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    if kind == 2:
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all valid matches, by kind, then start."""
    if not CLUE.search(text):
        return []
    return [(kind, m.start(), m.end()) for kind, (sign, pattern) in enumerate(PATTERNS) if sign in text
            for m in pattern.finditer(text) if valid(kind, m[0])]


def plausible(kind: int, found: str) -> bool:
    """Whether a span of the tagger may be added: stricter than the patterns where form proves less."""
    digits = digits_of(found)
    if kind == 0:
        return ADDRESS.fullmatch(found) is not None
    if kind == 1:
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and valid(1, ".".join(parts)) and re.fullmatch(r"[0-9]+([\[(]?\.[\])]?[0-9]+){3}", found) is not None
    if kind == 2:
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 and re.fullmatch(r"\(?[0-9]{2,4}\)?([ .-][0-9]{2,4}){2,4}", found) is not None


def labels_of(spans: list[Span], start: int, length: int) -> np.ndarray:
    """0 outside, 2k+1 for the first character of a span of kind k, 2k+2 for the others."""
    labels = np.zeros(length, np.int64)
    for kind, low, high in spans:
        labels[max(0, low - start):max(0, high - start)] = 2 * kind + 2
        if 0 <= low - start < length:
            labels[low - start] = 2 * kind + 1
    return labels


def _window_starts(text: str, places: list[tuple[int, int]]) -> list[int]:
    """Starts of the windows in which any of the places lies, wholly or in part."""
    last = max(0, -(-(len(text) - WINDOW) // STEP))
    return sorted({k * STEP for low, high in places for k in range(max(0, low // STEP - 1), min(last, (high - 1) // STEP) + 1)})


def _candidates(text: str) -> list[tuple[int, int]]:
    """Digits, and at signs with all that may belong to their address: no span that is plausible lies elsewhere."""
    places = []
    for m in CLUE_OR_ADDRESS_END.finditer(text):
        low = m.start()
        if not "0" <= text[low] <= "9":
            low -= text[low - 1:low] == " "
            while low and (text[low - 1].isalnum() or text[low - 1] in "_.%+-"):
                low -= 1
        places.append((low, m.end()))
    return places


def _samples(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Windows with a clue, each with its labels as one digit per character."""
    for series in texts:
        found = []
        for text in series:
            text = text or ""
            spans = pattern_spans(text)
            found.append([{"piece": text[s:s + WINDOW], "labels": "".join(map(str, labels_of(spans, s, len(text[s:s + WINDOW]))))}
                          for s in _window_starts(text, [m.span() for m in CLUE.finditer(text)])])
        yield pd.Series(found, dtype=object)


def varied(piece: str, labels: np.ndarray) -> tuple[str, np.ndarray]:
    """The same window with its spans in forms that the patterns miss: no country code, dots between digit groups, spelled signs."""
    out, marks, at = [], [], 0
    for m in re.finditer(r"1(?:2)*|3(?:4)*|5(?:6)*|7(?:8)*", "".join(map(str, labels))):
        found, kind = piece[m.start():m.end()], (int(m[0][0]) - 1) // 2
        if kind == 0:
            found = found.replace("@", " (at) ")
        elif kind == 1:
            found = found.replace(".", "[.]")
        elif kind == 2 and len(found) == 16:
            found = ".".join(found[k:k + 4] for k in range(0, 16, 4))
        elif kind == 3:
            found = re.sub(r"^\+[0-9]{1,3} ", "", found)
        out += [piece[at:m.start()], found]
        marks += [labels[at:m.start()], labels_of([(kind, 0, len(found))], 0, len(found))]
        at = m.end()
    return "".join([*out, piece[at:]])[:WINDOW], np.concatenate([*marks, labels[at:]])[:WINDOW]


def train_tagger(docs: DataFrame, text: str = "text", windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger fitted on a bounded sample of windows, labelled by the patterns; None if there are none."""
    sampled = (docs.select(F.explode(pandas_udf(_samples, "array<struct<piece string, labels string>>")(F.col(f"`{text}`"))).alias("w"))
               .select("w.*").orderBy(F.xxhash64("piece"), "piece").limit(windows).collect())
    pairs = [(r.piece, np.array(list(r.labels), np.int64)) for r in sampled]
    pairs += [varied(piece, labels) for piece, labels in pairs if labels.any()]
    if not pairs:
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(np.array([symbols(piece, WINDOW) for piece, _ in pairs]),
               np.array([np.pad(labels, (0, WINDOW - len(labels))) for _, labels in pairs]))
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 512) -> list[list[Span]]:
    """Spans that the tagger reads off each whole text, before any check."""
    places = [(k, start) for k, text in enumerate(texts) for start in _window_starts(text, _candidates(text))]
    labels: dict[int, dict[int, int]] = {}
    for low in range(0, len(places), batch):
        mine = places[low:low + batch]
        decoded = tagger.decode(tagger.emissions(np.array([symbols(texts[k][s:s + WINDOW], WINDOW) for k, s in mine]).T)).T
        for (k, start), found in zip(mine, decoded):
            size, own = len(texts[k]), labels.setdefault(k, {})
            first = 0 if start == 0 else STEP // 2
            last = WINDOW if start + WINDOW >= size else WINDOW - STEP // 2
            for at in np.flatnonzero(found[first:last]).tolist():
                if start + first + at < size:
                    own[start + first + at] = int(found[first + at])
    result: list[list[Span]] = [[] for _ in texts]
    for k, own in labels.items():
        for at in sorted(own):
            kind, begins = (own[at] - 1) // 2, own[at] % 2 == 1
            spans = result[k]
            if spans and not begins and spans[-1][0] == kind and spans[-1][2] == at:
                spans[-1] = (kind, spans[-1][1], at + 1)
            else:
                spans.append((kind, at, at + 1))
    return result


def completed(text: str, spans: list[Span]) -> list[Span]:
    """The spans, those that touch a spelled-out address widened to the whole of it."""
    if not any(kind == 0 for kind, _, _ in spans):
        return spans
    whole = [(0, *m.span()) for low, high in _candidates(text) if (m := SPELLED.match(text, low, high))]
    return list(dict.fromkeys(next((w for w in whole if span[0] == 0 and w[1] < span[2] and span[1] < w[2]), span) for span in spans))


def find_private_data(texts: list[str | None], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text: the patterns' spans, and all spans, both by kind, then start."""
    whole = [t or "" for t in texts]
    more = tagged_spans(whole, tagger) if tagger else [[] for _ in whole]
    for text, candidates in zip(whole, more):
        base = pattern_spans(text)
        taken = sorted((low, high) for _, low, high in base)
        added = [(kind, low, high) for kind, low, high in completed(text, candidates)
                 if plausible(kind, text[low:high]) and not any(a < high and low < b for a, b in taken)]
        yield base, sorted(base + added)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{low}:{high}" for kind, low, high in spans)


def private_data(text: Column, tagger: Tagger | None) -> Column:
    """Struct of counts by kind, digest of the patterns' spans, and all spans."""
    shared = SparkSession.active().sparkContext.broadcast(tagger)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for base, spans in find_private_data(list(texts), shared.value):
                kinds = [kind for kind, _, _ in base]
                rows.append((*map(kinds.count, range(len(KINDS))), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return pandas_udf(find, ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")(text)


def private_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = raw_table(spark, root, "documents")
    found = private_data(F.col("text"), train_tagger(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
