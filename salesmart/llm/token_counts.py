"""Token counts of whole texts, without keeping any tokens.

Tasks encode their texts in batches of about equal bytes and return lengths
only.  A text longer than a batch is cut where a space stands between two
letters: no token of the supported vocabularies reaches across such a place,
so the counts of the pieces add up to the count of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in one piece, and bytes of text that are encoded together.
PIECE = 1 << 16
BATCH = 1 << 19
BETWEEN_WORDS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
#: Words that show how a vocabulary marks the start of a word.
PROBES = [("the", "cat"), ("A", "b"), ("naïve", "Über"), ("many", "unforeseeable")]

Lengths = Callable[[list[str]], list[int]]


@lru_cache(maxsize=2)
def counter(path: str) -> tuple[Lengths, int | None]:
    """A function from texts to numbers of tokens, and how many characters to skip after a cut; None: never cut."""
    if path.endswith(".json"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lengths = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    elif path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        lengths = lambda texts: [len(e) for e in pieces.encode(texts, add_bos=False, add_eos=False, num_threads=1)]
    else:
        raise ValueError(f"neither a .json nor a .model file: {path}")
    whole = lengths([f"{a} {b}" for a, b in PROBES])
    for skip in (0, 1):
        cut = lengths([t for a, b in PROBES for t in (a, f" {b}"[skip:])])
        if whole == [a + b for a, b in zip(cut[::2], cut[1::2], strict=True)]:
            return lengths, skip
    return lengths, None


def pieces(text: str, skip: int | None, size: int = PIECE) -> Iterator[str]:
    """Cut a text between words into pieces of `size` characters or, where no space allows it, more."""
    start = 0
    while skip is not None and len(text) - start > size:
        cut = BETWEEN_WORDS.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start() + skip
    yield text[start:]


def count_column(column: pa.Array, path: str) -> np.ndarray:
    lengths, skip = counter(path)
    counts = np.zeros(len(column), np.int64)
    waiting, rows, held = [], [], 0

    def encode() -> None:
        np.add.at(counts, rows, lengths(waiting))

    for row, text in enumerate(column):
        for piece in pieces(text.as_py() or "", skip):
            waiting.append(piece)
            rows.append(row)
            held += len(piece.encode())
            if held >= BATCH:
                encode()
                waiting, rows, held = [], [], 0
    if waiting:
        encode()
    return counts


def _count(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.array(count_column(batch.column(batch.num_columns - 1), path))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], [*batch.schema.names[:-1], "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How many tokens each text has: the id, `n_bytes` in UTF-8 and `n_tokens`.

    `tokenizer` is a `.json` file of the tokenizers library or a `.model` file
    of sentencepiece that every executor can read.  No begin, end or other
    token is added; special strings inside a text count as the library takes
    them.  A null text is empty and has no tokens.  Repeated rows are counted
    each; other columns are left out.  A long text without a single space
    between letters is encoded in one piece.
    """
    text = F.col(text_column).cast("string")
    chosen = docs.select(F.col(id_column), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("_text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return chosen.mapInArrow(lambda b: _count(tokenizer, b), f"`{id_column}` {kind}, n_bytes long, n_tokens long")
