"""Find passages of benchmark items inside documents.

Every run of ``window`` consecutive words of a benchmark item is a pattern.
All patterns are searched at once in the manner of Wu and Manber: a table of
two-word blocks says how far the search may jump, a bucket per final block
selects the patterns that can end there, and a comparison confirms each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.llm.shared import stored, words_of

FOUND = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


class WindowTable:
    """Search tables for windows that all have the same number of words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, dict[tuple, set[str]]]] = {}

    def add(self, window: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block:end]
            self.shifts[block] = min(self.length - end, self.shifts.get(block, self.jump))
        heads = self.buckets.setdefault(window[-self.block:], {})
        items = heads.setdefault(window[:self.block], {}).setdefault(window, set())
        if item is not None:
            items.add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The end of each occurrence of a window, in order, and its items."""
        size, end, total = self.block, self.length, len(words)
        shift_of, jump = self.shifts.get, self.jump
        while end <= total:
            block = tuple(words[end - size:end])
            shift = shift_of(block, jump)
            if not shift:
                start = end - self.length
                candidates = self.buckets[block].get(tuple(words[start:start + size]))
                if candidates:
                    items = candidates.get(tuple(words[start:end]))
                    if items is not None:
                        yield end, items
                shift = 1
            end += shift


def window_tables(items: Iterable[tuple[str | None, str | None]], window: int) -> list[WindowTable]:
    """One table per window length; an item of fewer words is one window."""
    tables: dict[int, WindowTable] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, WindowTable(length))
            for start in range(len(words) - length + 1):
                table.add(words[start:start + length], item)
    return list(tables.values())


def search(words: list[bytes], tables: list[WindowTable]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of hit words (start, end) and the items found."""
    spans, items = [], set()
    for table in tables:
        for end, found in table.occurrences(words):
            spans.append((end - table.length, end))
            items |= found
    return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  words_per_pass: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where each document repeats a benchmark item.

    Returns one row per row of ``docs``: its id, ``n_words``, ``spans`` (word
    positions inside any occurrence, merged, end exclusive) and ``items`` (ids
    of the items found, as sorted strings).  A null or empty text has no
    words; an item without words matches nothing; an item with a null id
    still marks words but adds no id.  Other columns are ignored.

    The items are searched in blocks of about ``words_per_pass`` words, one
    narrow pass over the documents for each.  A pass is stored before the next
    begins, so memory does not grow with the benchmark and nothing is shuffled.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"),
                             F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    passes = max(1, ceil(size / words_per_pass))
    found = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    id_type = docs.schema[id_col].dataType.simpleString()
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        tables = docs.sparkSession.sparkContext.broadcast(
            window_tables(((r.item, r.text) for r in block.toLocalIterator()), window))
        last = number == passes - 1

        def scan(batches: Iterator[pa.RecordBatch], tables=tables, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, ids = [], [], []
                before = zip(batch["spans"].to_pylist(), batch["items"].to_pylist())
                for text, (old, known) in zip(batch["text"].to_pylist(), before):
                    words = words_of(text)
                    hit, items = search(words, tables.value)
                    if old:
                        hit = merged(hit + [(s["start"], s["end"]) for s in old])
                    counts.append(len(words))
                    spans.append([{"start": s, "end": e} for s, e in hit])
                    ids.append(sorted(items.union(known)))
                text = pa.nulls(len(batch), pa.string()) if last else batch["text"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), text, pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(ids, pa.list_(pa.string()))],
                    [id_col, "text", "n_words", "spans", "items"])

        found = found.mapInArrow(scan, f"`{id_col}` {id_type}, text string, {FOUND}")
        if not last:  # so that no task ever holds the tables of two passes
            found = stored(found, "passages")
    return found.drop("text")
