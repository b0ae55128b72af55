"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding sections on their own gives other tokens than the whole text has.
So a document is encoded once; the tokens' spans are joined with the
sections' spans, and a token that crosses a boundary belongs to the section
that holds its first byte.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies divide a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the rules above, which step back through it one by one.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def encoding(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, one that takes each text for white space, and each token's bytes."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    coder, spaces = (tiktoken.Encoding(name, pat_str=rule, mergeable_ranks=ranks, special_tokens={})
                     for name, rule in (("ranks", SPLIT), ("spaces", r"\s+")))
    return coder, spaces, sizes


def token_bytes(text: str, path: str) -> np.ndarray:
    """The number of bytes of each token of the whole text."""
    coder, spaces, sizes = encoding(path)
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last character goes with what follows, as in shorter runs.
        end = run.end() - (run.end() < len(text))
        parts += [coder.encode_to_numpy(text[at:run.start()]), spaces.encode_to_numpy(text[run.start():end])]
        at = end
    return sizes[np.concatenate([*parts, coder.encode_to_numpy(text[at:])])]


def section_tokens(text: str, separator: str, path: str) -> tuple[list[int], list[int], list[int]]:
    """First character, characters and tokens of each section; a separator ends the section before it."""
    sections = text.split(separator)
    ended = [s + separator for s in sections[:-1]] + sections[-1:]
    ends = np.cumsum([len(s.encode()) for s in ended])
    tokens = token_bytes(text, path)
    starts = np.cumsum(tokens) - tokens
    counts = np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(ended))
    lengths = np.array([len(s) for s in ended])
    return (np.cumsum(lengths) - lengths).tolist(), lengths.tolist(), counts.tolist()


def count_section_tokens(docs: DataFrame, separator: str = "\n", ranks_path: str | None = None,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every section of every document.

    Returns the id, ``section`` from 0, ``start`` and ``length`` in characters
    and ``tokens``.  Sections tile the text, so their tokens add up to those
    of the whole text; a section without the first byte of any token has 0.
    An empty text has one section of 0 tokens, a null text no row.  Repeated
    rows are counted each.  Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                columns = zip(*(section_tokens(t, separator, path) for t in batch["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], *(pa.array(column, pa.list_(pa.int64())) for column in columns)],
                    ["id", "start", "length", "tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    counted = texts.mapInArrow(scan, f"id {id_type}, start array<bigint>, length array<bigint>, tokens array<bigint>")
    sections = F.arrays_zip("start", "length", "tokens")
    return (counted.select(F.col("id").alias(id_col), F.posexplode(sections).alias("section", "s"))
            .select(id_col, "section", "s.start", "s.length", "s.tokens"))
