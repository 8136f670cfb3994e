"""Toxicity: a weighted lexicon matched by Aho-Corasick in folded text.

Folding undoes the usual disguises: capital and full-width letters,
look-alike letters of other alphabets, digits and signs in place of letters,
and invisible characters.  A term matches at the start of a word, one of up to
three letters only a whole word.  Matches
inside an exception phrase don't count.  The score is the weight of all
matches in relation to the number of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import labelled

#: Digits and signs that stand in for letters, and look-alike Cyrillic and Greek letters.
LOOK_ALIKES = dict(zip("013457@$", "oieastas", strict=True)) | dict(zip("аеіјорсухѕԁһкмтвнαεικνορτυχ", "aeijopcyxsdhkmtbhaeiknoptux", strict=True))
INVISIBLE = "­​‌‍⁠﻿"
FOLD = (
    {ord(c): " " for c in "\t\n\r\v\f!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…–—¡¿"}
    | {0xFF21 + i: chr(97 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}
    | {ord(k): v for k, v in LOOK_ALIKES.items()} | dict.fromkeys(map(ord, INVISIBLE))
)
#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "sore loser", "pond scum", "stupid question")
STEM = range(4, 9)


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass
class Lexicon:
    """`terms` are word beginnings, or whole words of up to three letters, with weights; a text scores 0.5 at `cut` weight per word."""

    terms: dict[str, float]
    cut: float = 0.02
    exceptions: Iterable[str] = EXCEPTIONS
    _machine: object = field(default=None, repr=False)

    def machine(self) -> ahocorasick.Automaton:
        if self._machine is None:
            self._machine = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                n = len(fold(term))
                end = " " if n < STEM.start else ""
                self._machine.add_word(f" {fold(term)}{end}", (n, len(end), weight))
            for phrase in self.exceptions:
                self._machine.add_word(f" {fold(phrase)}", (len(fold(phrase)), 0, 0.0))
            self._machine.make_automaton()
        return self._machine

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_machine": None}

    def density(self, text: str | None) -> float:
        """Weight of the matched terms per word."""
        folded = f" {fold(text or '')} "
        found = [(last - end, (n, weight)) for last, (n, end, weight) in self.machine().iter(folded)] if self.terms else []
        safe = [(end - n, end) for end, (n, weight) in found if not weight]
        total = sum(w for end, (n, w) in found if w and not any(a <= end - n and end <= b for a, b in safe))
        return total / max(1, len(folded.split())) if total else 0.0

    def score(self, text: str | None) -> float:
        density = self.density(text)
        return density / (density + self.cut) if density else 0.0


def fit(texts: list[str], labels: np.ndarray, cover: int = 2) -> Lexicon:
    """Learn the word beginnings that mark toxic texts.

    Terms at least 20 times as frequent in toxic texts are taken one by one,
    each time the one that most toxic texts with fewer than `cover` terms hold,
    so that words of one much-copied text don't fill the lexicon.
    """
    toxic = Counter()
    clean = Counter()
    held: list[set[str]] = []
    for text, label in zip(texts, labels, strict=True):
        words = set(fold(text).split())
        stems = {w[:n] for w in words for n in STEM if len(w) >= n} | {w for w in words if len(w) < STEM.start}
        (toxic if label else clean).update(stems)
        if label:
            held.append(stems)
    positive, negative = max(1, len(held)), max(1, len(texts) - len(held))
    weight = {s: float(np.log((t + 0.5) / positive) - np.log((clean[s] + 0.5) / negative)) for s, t in toxic.items() if t >= 4}
    weight = {s: w for s, w in weight.items() if w >= 3}
    where: dict[str, list[int]] = {s: [] for s in weight}
    for i, stems in enumerate(held):
        for s in stems & weight.keys():
            where[s].append(i)
    need = np.full(len(held), cover)
    index = {s: np.array(i) for s, i in where.items()}
    terms: dict[str, float] = {}
    gains = {s: len(i) for s, i in index.items()}
    while gains:
        best = max(gains, key=lambda s: (gains[s], len(s), s))
        gain = int((need[index[best]] > 0).sum())
        if gain < gains[best]:  # gains only fall, so the first that holds is the largest
            gains[best] = gain
            continue
        if gain < max(3, 0.002 * positive):
            break
        nested = lambda a, b: len(a) >= STEM.start and b.startswith(a)
        if not any(nested(best, t) or nested(t, best) for t in terms):
            terms[best] = weight[best]
            need[index[best]] -= 1
        del gains[best]
    lexicon = Lexicon(terms)
    if terms:
        lexicon.cut = max(1e-6, labelled.best_cut(np.array([lexicon.density(t) for t in texts]), np.asarray(labels)))
    return lexicon


def _score(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [lexicon.score(t.as_py()) for t in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], [*batch.schema.names[:-1], "score"])


def toxicity(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in `keep` and a `score` from 0 to 1 for every row; 0.5 or more is toxic.

    A null or empty text scores 0.  Rows are scored one by one, so repeated
    rows score alike and other columns play no part.
    """
    chosen = docs.select(*keep, F.col(text_column).cast("string").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(lambda b: _score(lexicon, b), f"{schema}, score double")
