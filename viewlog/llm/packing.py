"""Pack tokenised documents into fixed-length training sequences.

Documents are cut into full sequences and one shorter rest.  The rests are
packed by their length histogram, longest first, each time into the pattern
of pieces with the most room; the few resulting patterns are
then joined back to the pieces by each piece's rank within its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from viewlog.llm.shared import stored

PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
#: str.split() takes these for white space; Unicode, and so the tokenizer, does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Below this, composing and lower-casing characters is what str.lower() does.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
SPECIAL = re.compile(r"<\|.*\|>")


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian 32-bit values.

    Reads a byte-pair tokenizer file whose pieces end in a word-end mark and
    never span white space.  Long words dominate the cost of encoding, so
    each distinct word is encoded once and its merges run in ``tiktoken``,
    where the mark is a line break.  Both libraries merge the pair of lowest
    rank first, so their ids are equal for every vocabulary whose tokens each
    encode to themselves.  Texts that hold one of the file's added tokens, such
    as an end-of-text mark, are encoded whole by the tokenizer, which
    recognises these also inside words.  Emptied when it holds ``limit`` words, so its
    memory is bounded.
    """

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        added = settings.get("added_tokens") or []
        self.added = [token["content"] for token in added if not token["normalized"]]
        self.added_normalized = [self.tokenizer.normalizer.normalize_str(token["content"])
                                 for token in added if token["normalized"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.end_pieces = partial(regex.compile(f"(?:{split})").sub, r"\g<0>\n")
        known = ranks(settings["model"])
        self.space = known[b" "]
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\n ]+\n| ", special_tokens={},
                                       mergeable_ranks=known).encode_to_numpy

    def learn(self, words: list[str]) -> None:
        """Encode new words together, with a space between one and the next."""
        joined = " ".join(words)
        joined = self.tokenizer.normalizer.normalize_str(joined) if BEYOND_LATIN.search(joined) else joined.lower()
        ids = self.merge(self.end_pieces(joined) + " ").astype("<u4")
        ends = np.flatnonzero(ids == self.space)
        data, at = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self[word] = data[at:end]
            at = end + 4

    def needs_tokenizer(self, text: str) -> bool:
        """Whether the ids of the text are not those of its words."""
        if SEPARATORS.search(text) or any(token in text for token in self.added):
            return True
        if not self.added_normalized:
            return False
        normal = self.tokenizer.normalizer.normalize_str(text)
        return any(token in normal for token in self.added_normalized)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the texts' distinct words fit in memory."""
        split = [text.split() for text in texts]
        new = set().union(*split).difference(self)
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set().union(*split)
        self.learn(list(new))
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                if self.needs_tokenizer(text) else b"".join(map(self.__getitem__, words))
                for text, words in zip(texts, split)]


def ranks(model: dict) -> dict[bytes, int]:
    """The vocabulary as bytes, a word end written as a line break."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters.values())}
    mark, out = model["end_of_word_suffix"], {}
    for token, number in model["vocab"].items():
        stem = token.removesuffix(mark)
        if all(c in letters for c in stem) and not SPECIAL.fullmatch(token):
            out.setdefault(bytes(letters[c] for c in stem) + b"\n" * (stem != token), number)
    return out


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def cut_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = 2048,
                  end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each document once and cut it into pieces of ``length`` tokens.

    The document's ids end with ``end_id``, so an empty or null text is one
    piece of one token.  Returns a row per piece: the id, ``start`` and
    ``length`` in tokens, ``ids_crc32`` of the piece's ids as little-endian
    32-bit values, and ``doc_tokens``, the document's length.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                rows, pieces = [], []
                for row, ids in enumerate(words.encode([t or "" for t in batch["text"].to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append(row)
                        pieces.append((start, len(piece) // 4, zlib.crc32(piece), total))
                columns = [pa.array(c, pa.int64()) for c in zip(*pieces)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns],
                                                 [id_col, "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(cut, f"`{id_col}` {id_type}, {PIECES}")


def packing_patterns(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that fill sequences, and how often each is used.

    Takes lengths longest first.  Each piece goes into the shortest pack, the
    open pattern with the most room; where even that has none for it, it opens
    a new one.
    """
    open_patterns: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], count: int, room: int) -> None:
        if not open_patterns[room]:
            insort(rooms, room)
        open_patterns[room].append((pattern, count))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            if not rooms or rooms[-1] < size:
                each = min(length // size, left)
                put((size,) * each, left // each, length - each * size)
                left %= each
                continue
            room = rooms[-1]
            pattern, count = open_patterns[room].pop()
            if not open_patterns[room]:
                rooms.pop()
            # These packs stay the shortest until their room is down to that of the next.
            even = (room - (rooms[-1] if rooms else 0)) // size
            each = max(1, min(even, left // count))
            used = min(count, left // each)
            put(pattern + (size,) * each, used, room - each * size)
            if count > used:
                put(pattern, count - used, room)
            left -= used * each
    return [entry for room in sorted(open_patterns) for entry in open_patterns[room]]


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = 2048,
                   end_id: int = 1, rows_per_part: int = 200_000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Assign every piece of every document to a place in a training sequence.

    Returns the columns of ``cut_documents`` with ``sequence_id`` and
    ``offset``; the pieces of a sequence lie gapless from offset 0.  Null and
    empty texts are documents of one token; repeated rows are packed as often
    as they occur; no documents give no rows.  Other columns are ignored.

    The driver holds only the histogram of lengths and the patterns, both
    bounded by ``length``.  Ranks within a length are counted in parts of
    about ``rows_per_part`` rows, so a length that most pieces share is not
    ranked in one task.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer_path, length, end_id, id_col, text_col), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, first_sequence = defaultdict(list), 0
    taken: dict[int, int] = defaultdict(int)
    for pattern, count in packing_patterns(histogram, length):
        offset = 0
        for size in dict.fromkeys(pattern):
            each = pattern.count(size)
            slots[size].append((taken[size], first_sequence, each, offset))
            taken[size] += each * count
            offset += each * size
        first_sequence += count
    parts = spark.createDataFrame(
        [(size, max(1, count // rows_per_part), slots[size]) for size, count in histogram.items()],
        "length bigint, parts bigint, slots array<struct<first:bigint,sequence:bigint,each:bigint,offset:bigint>>")
    key = ["length", "part"]
    dealt = (pieces.join(F.broadcast(parts.select("length", "parts")), "length")
             .withColumn("part", F.pmod(F.xxhash64(id_col, "start"), "parts")).drop("parts"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(key).count().select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(id_col, "start")) - 1
    slot = F.element_at(F.filter("slots", lambda s: s["first"] <= F.col("rank")), -1)
    return (dealt.withColumn("rank", rank).join(starts, key)
            .withColumn("rank", F.col("rank") + F.col("before"))
            .join(F.broadcast(parts.select("length", "slots")), "length")
            .withColumn("slot", slot).withColumn("rank", F.col("rank") - F.col("slot.first"))
            .select(id_col, "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("slot.sequence") + F.floor(F.col("rank") / F.col("slot.each"))).alias("sequence_id"),
                    (F.col("slot.offset") + F.pmod("rank", F.col("slot.each")) * F.col("length")).alias("offset")))
