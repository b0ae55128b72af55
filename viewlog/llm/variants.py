"""Groups of spelling variants: rare words one typing error away from a common one.

Two words within one edit share the first or the last half of the longer one,
so each word stands in two sorted lists, by its beginning and by its end.  A
range of a list whose words share a half is scanned once for all words that ask
for it: the rows of the edit matrix, three cells wide, are kept for the letters
that a word has in common with the one before, and words that begin with
letters already more than one edit away from every asker are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.shared import stored

#: Latin letters with those of Western European languages.
WORDS = "[A-Za-z\u00C0-\u00FF]+"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
PAIR = "word string, near string, near_n bigint"


def word_counts(docs: DataFrame, pattern: str = WORDS, held_words: int = 200_000, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A-Z are lower-cased.

    A task adds up the words of many texts before it passes them on, at most
    ``held_words`` different ones at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = re.compile(pattern).findall, Counter()

        def passed_on() -> pa.RecordBatch:
            lower = [word.lower() if word.isascii() else word.translate(LOWER) for word in held]
            return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(find(text.as_py()))
                if len(held) > held_words:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def code_points(strings: pa.Array) -> np.ndarray:
    """A row of code points per string, with zeros after its end."""
    held = np.array(strings.to_pylist(), dtype=np.str_)
    return held.view(np.uint32).reshape(len(held), -1)


def one_edit_apart(listed: np.ndarray, sizes: np.ndarray, ranges: np.ndarray, asked: np.ndarray, asked_sizes: np.ndarray,
                   asked_ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (asked, listed) of strings of one range that a single edit turns into each other.

    ``listed`` holds code points, sorted by range and string, without repeats
    and with one size per range; ``asked`` has strings of that size or one less.
    Goes letter by letter through all ranges together: words with a common
    beginning share its matrix row, and a row beyond one edit ends there, with all
    words that begin so.
    """
    width = listed.shape[1]
    differs = np.ones((len(listed), width + 1), bool)
    differs[1:, :-1] = listed[1:] != listed[:-1]
    # Letters in common with the word before; none, not even the range, is -1.
    common = np.where(np.append(True, ranges[1:] != ranges[:-1]), -1, differs.argmax(axis=1))
    # Column j holds letter j of every asker; none stands before the first and after the last.
    letters = np.zeros((len(asked), max(width, asked.shape[1]) + 2), np.uint32)
    letters[:, 1:asked.shape[1] + 1] = asked
    starts = np.flatnonzero(common < 0)
    node = np.searchsorted(ranges[starts], asked_ranges)
    known = (node < len(starts)) & (ranges[starts[np.minimum(node, len(starts) - 1)]] == asked_ranges)
    asker, node = np.flatnonzero(known), node[known]
    # The asker's letters so far may be one less than, as many as, or one more than the listed word's.
    rows = np.tile(np.array([[2], [0], [1]], np.int8), len(asker))
    found = []
    for depth in range(1, width + 1):
        longer = np.flatnonzero(common < depth)
        first = np.searchsorted(longer, np.append(starts, len(listed)))
        branches = np.diff(first)[node]
        origin = np.repeat(np.arange(len(node)), branches)
        offset = np.arange(len(origin)) - np.repeat(np.cumsum(branches) - branches, branches)
        asker, node, before, starts = asker[origin], first[node][origin] + offset, rows[:, origin], longer
        letter = listed[starts[node], depth - 1]
        rows = np.empty_like(before)
        rows[0] = np.minimum(before[0] + (letters[asker, depth - 1] != letter), before[1] + 1)
        rows[1] = np.minimum(np.minimum(before[1] + (letters[asker, depth] != letter), before[2] + 1), rows[0] + 1)
        rows[2] = np.minimum(before[2] + (letters[asker, depth + 1] != letter), rows[1] + 1)
        ended = sizes[starts[node]] == depth
        at = np.flatnonzero(ended)
        last = asked_sizes[asker[at]] - depth + 1
        hit = at[rows[last, at] == 1]
        found.append((asker[hit], starts[node[hit]]))
        going = np.flatnonzero(~ended & (rows.min(axis=0) <= 1))
        asker, node, rows = asker[going], node[going], rows[:, going]
        if not len(going):
            break
    return tuple(np.concatenate(side) for side in zip(*found))


def near_in_ranges(rows: pa.Table) -> pa.Table:
    """``word``, ``near`` and ``near_n`` of the near words in whole ranges of the sorted lists."""
    place = rows["place"].combine_chunks().dictionary_encode()
    ranges, rest = place.indices.to_numpy(), code_points(rows["rest"].combine_chunks())
    sizes = (rest != 0).sum(axis=1)
    listed, asked = (np.flatnonzero(rows[name].to_numpy() & (sizes > least)) for name, least in (("lists", 0), ("asks", -1)))
    if not len(listed) or not len(asked):
        return rows.slice(0, 0).select(["word", "word", "n"]).rename_columns(["word", "near", "near_n"])
    one, two = one_edit_apart(rest[listed], sizes[listed], ranges[listed], rest[asked], sizes[asked], ranges[asked])
    one, two = asked[one], listed[two]
    words = code_points(rows["word"].combine_chunks())
    lengths = (words != 0).sum(axis=1)
    # Equally long words ask for each other; the first letter that differs says which pair to keep.
    differs = words[one] != words[two]
    at = differs.argmax(axis=1)
    same = lengths[one] == lengths[two]
    kept = ~same | (words[one, at] < words[two, at])
    # A letter missing among equal ones may show at both ends; then the list by beginnings has the pair.
    by_end = np.char.startswith(np.array(place.dictionary.to_pylist(), np.str_), "end")[ranges[one]]
    kept &= same | ~by_end | (at < lengths[two] // 2)
    one, two = one[kept], two[kept]
    both, other = pa.array(np.concatenate((one, two))), pa.array(np.concatenate((two, one)))
    return pa.table({"word": rows["word"].take(both), "near": rows["word"].take(other), "near_n": rows["n"].take(other)})


def near_words(words: DataFrame, range_words: int = 4096) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways round.

    ``words`` has each ``word`` once, with ``n``.  Returns ``word``, ``near``
    and ``near_n``.  Ranges of more than ``range_words`` words are cut into
    blocks, every two of which meet in a scan of their own.
    """
    def entry(side: str, more: int) -> Column:
        """The word's place in the lists of words with ``more`` letters than it has."""
        length = F.length("word") + more
        half = F.floor(length / 2).cast("int")
        if side == "start":
            shared, rest = F.left("word", half), F.substring(F.col("word"), half + 1, length)
        else:
            shared, rest = F.right("word", length - half), F.reverse(F.left("word", half - more))
        return F.struct(F.concat_ws(" ", F.lit(side), length, shared).alias("range"), rest.alias("rest"),
                        F.lit(more == 0).alias("listed"))

    entries = words.select("word", "n", F.explode(F.array(
        *[entry(side, more) for side in ("start", "end") for more in (0, 1)])).alias("e")).select("word", "n", "e.*")
    large = entries.groupBy("range").count().where(F.col("count") > range_words)
    blocks = large.select("range", F.ceil(F.col("count") / range_words).alias("blocks"))
    dealt = entries.join(blocks, "range", "left").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    # In a range cut into blocks, a word is listed and asks in different scans.
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    name = lambda lists, asks: F.concat_ws(" ", "range", lists, asks)
    scan = lambda lists, asks, place: F.struct(lists.alias("lists"), asks.alias("asks"), place.alias("place"))
    yes, no = F.lit(True), F.lit(False)
    lists = F.when(F.col("listed"), F.transform(others, lambda b: scan(yes, no, name(F.col("block"), b))))
    asks = F.transform(others, lambda b: scan(no, yes, name(b, F.col("block"))))
    scans = (F.when(F.col("blocks").isNull(), F.array(scan(F.col("listed"), yes, F.col("range"))))
             .when(F.col("listed"), F.concat(lists, asks)).otherwise(asks))
    dealt = dealt.select("word", "n", "rest", F.explode(scans).alias("s")).select("s.*", "rest", "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            # The last range may go on in the next batch.
            whole = pc.index(held["place"], held["place"][-1]).as_py() if len(held) else 0
            if whole:
                yield from near_in_ranges(held.slice(0, whole)).to_batches()
                held = held.slice(whole)
        if held is not None and len(held):
            yield from near_in_ranges(held).to_batches()

    return dealt.repartition("place").sortWithinPartitions("place", "rest").mapInArrow(search, PAIR)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` ends; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10,
                      pattern: str = WORDS, text_col: str = "text") -> DataFrame:
    """Every word of the texts with the common word it may be a misspelling of.

    Takes words of ``least_letters`` or more that occur ``least_count`` times in
    all texts together.  Returns ``word``, ``n``, ``n_near`` (words one edit
    away), ``form`` (the commonest of these, if at least ``times`` as common;
    ties to the first in code-point order; else null), ``form_n`` and ``root``, where
    following forms ends, the word itself if it has none.  Null and empty texts
    have no words; repeated rows count each.  Other columns are ignored.
    """
    counted = word_counts(docs, pattern, text_col=text_col)
    words = stored(counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    commonest = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), commonest.alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")
    return (formed.join(last_forms(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
