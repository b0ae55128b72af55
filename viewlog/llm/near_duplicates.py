"""Near-copies of documents by weighted minwise hashing (ProbMinHash).

Each distinct five-word shingle of a text arrives as a Poisson process whose
rate is its weight; every arrival picks one register, which keeps the first
shingle that reaches it.  Two texts agree in a register with the probability
Jaccard similarity of their weighted shingles.  Texts that agree in a whole
band of registers are candidates, and their shingle sets are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.llm.components import connected_components
from viewlog.llm.shared import mixed, shingle_hashes, stored

#: Bits of a shingle's hash beside its text's number in one sort key.
HASH_BITS = 52


def distinct_shingles(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and number of occurrences of every distinct shingle."""
    hashes, counts = shingle_hashes(texts, width)
    number = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    keys = np.sort((number << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.array([], int)
    times = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), times


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that reaches each register of each text first.

    All shingles' next arrivals are drawn together; a shingle leaves once its
    arrival comes after every register of its text is taken.
    """
    taken = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    live, time = np.arange(len(text)), np.zeros(len(text))
    draw = 0
    while len(live):
        random = mixed(shingle[live] * np.uint64(0x2545F4914F6CDD1D) + np.uint64(draw))
        draw = (draw + 0x9E3779B97F4A7C15) % 2 ** 64
        time[live] -= np.log(((random >> np.uint64(11)) + 0.5) * 2.0 ** -53) / weight[live]
        slot = text[live] * registers + (mixed(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(taken, slot, time[live])
        won = taken[slot] == time[live]
        holder[slot[won]] = shingle[live[won]]
        some = np.unique(text[live])
        last = np.zeros(texts)
        last[some] = taken.reshape(texts, registers)[some].max(axis=1)
        live = live[time[live] < last[text[live]]]
    return holder.reshape(texts, registers)


def band_hashes(texts: list[str | None], width: int, bands: int, rows: int) -> list[list[int] | None]:
    """One hash per band of registers; None for a text without words."""
    text, shingle, times = distinct_shingles(texts, width)
    held = signatures(text, shingle, 1 + np.log(times), len(texts), bands * rows).reshape(-1, bands, rows)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), held.shape[:2]).copy()
    for row in range(rows):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + held[:, :, row])
    with_words = np.isin(np.arange(len(texts)), text)
    return [row if some else None for row, some in zip(total.view(np.int64).tolist(), with_words)]


def text_bands(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``text_key`` (equal only for equal texts) and ``bands`` of each document."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole.slice(first, 512)
                found = band_hashes(batch["text"].to_pylist(), width, bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["text_key"], pa.array(found, pa.list_(pa.int64()))],
                    ["id", "text_key", "bands"])

    keyed = docs.select("id", F.md5("text").alias("text_key"), "text")
    id_type = docs.schema["id"].dataType.simpleString()
    return keyed.mapInArrow(scan, f"id {id_type}, text_key string, bands array<bigint>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id`` and its distinct shingle hashes, sorted, as bytes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole.slice(first, 512)
                text, shingle, _ = distinct_shingles(batch["text"].to_pylist(), width)
                at = np.searchsorted(text, np.arange(len(batch) + 1))
                sets = [shingle[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(scan, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Jaccard similarity of the shingle sets of each pair (``id``, ``pivot``)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for one, two in zip(batch["shingles"], batch["others"]):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                common = len(np.intersect1d(one, two, assume_unique=True))
                found.append(common / (len(one) + len(two) - common))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["pivot"], pa.array(found, pa.float64())],
                                             ["id", "pivot", "similarity"])

    id_type = pairs.schema["id"].dataType.simpleString()
    joined = (pairs.join(sets, "id")
              .join(sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("others")), "pivot"))
    return (joined.select("id", "pivot", "shingles", "others")
            .mapInArrow(scan, f"id {id_type}, pivot {id_type}, similarity double"))


def links_in_block(rows: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """Positions of similar rows that connect the classes of a block, no more than needed."""
    classes, sides = rows["class"].to_pylist(), rows["side"].to_numpy()
    if len(set(classes)) < 2:
        return []
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    known, number = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    parent = {c: c for c in classes}

    def root(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    links, held = [], np.zeros(len(known), np.int64)
    for row, own in enumerate(sets):
        mine = number[first[row]:first[row] + len(own)]
        held[mine] = 1
        common = np.add.reduceat(held[number], first)
        held[mine] = 0
        similar = common >= threshold * (len(own) + sizes - common)
        if sides.min() != sides.max():
            similar &= sides != sides[row]
        for other in np.flatnonzero(similar[:row]):
            one, two = root(classes[row]), root(classes[other])
            if one != two:
                parent[one] = two
                links.append((row, int(other)))
    return links


def links_between_classes(members: DataFrame, sets: DataFrame, threshold: float, block: int = 256) -> DataFrame:
    """Links (``a``, ``b``) that connect the classes of each bucket wherever texts are similar.

    A bucket's members are dealt into blocks, and every two blocks meet in a
    group of bounded size, so no pair of texts is ever a row and no bucket is
    whole in one task.
    """
    blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias("blocks"))
    side = F.pmod(F.xxhash64("id"), F.col("blocks"))
    meeting = (members.join(blocks, "bucket").withColumn("side", side)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
               .join(sets, "id")
               .select("bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                       "side", "id", "class", "shingles"))

    def compare(rows: pa.Table) -> pa.Table:
        links = links_in_block(rows, threshold)
        return pa.table({name: rows["id"].take(pa.array([link[n] for link in links], pa.int64()))
                         for n, name in enumerate("ab")})

    id_type = members.schema["id"].dataType.simpleString()
    return meeting.groupBy("bucket", "low", "high").applyInArrow(compare, f"a {id_type}, b {id_type}")


def linked_classes(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` of the texts that similar pairs within buckets connect.

    ``members`` has a row (``bucket``, ``id``) per text and bucket.  First all
    members of a bucket are compared with its smallest id, which connects most
    copies.  Only buckets whose other members are still apart are then
    searched for further links, in blocks.
    """
    pivots = members.groupBy("bucket").agg(F.min("id").alias("pivot"))
    rest = members.join(pivots, "bucket").where(F.col("id") != F.col("pivot"))
    similar = with_similarity(rest.select("id", "pivot").distinct(), sets).where(F.col("similarity") >= threshold)
    links = stored(similar.select(F.col("id").alias("a"), F.col("pivot").alias("b")), "links")
    classes = connected_components(links).withColumnRenamed("node", "id")
    rest = rest.join(classes, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("class"))
    apart = rest.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = stored(rest.join(apart.select("bucket"), "bucket", "left_semi"), "members")
    return connected_components(links.union(links_between_classes(rest, sets, threshold)))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = 24,
                    rows: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-copies that each document belongs to.

    Returns a row per row of ``docs``: the id and ``class_id``, the smallest
    id of its class.  Texts are linked when the Jaccard similarity of their
    sets of ``width``-word shingles is at least ``threshold``; a class holds
    all texts that links connect.  Equal texts are one class, empty ones
    included; a null text is a class of its own.  A text of fewer words is
    one shingle.  An id that several rows carry stands for one document.
    Other columns are ignored.

    Shingles weigh 1 + ln(occurrences) while candidates are sought.  With 24
    bands of 6 registers, a pair of similarity 0.8 becomes a candidate with a
    probability of 0.999.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(text_bands(docs, width, bands, rows), "bands")
    texts = stored(found.where("text_key is not null").groupBy("text_key")
                   .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "texts")
    entries = texts.where("id is not null").select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(entries.join(shared, "bucket", "left_semi"), "members")
    chosen = docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    classes = linked_classes(members, stored(shingle_sets(chosen, width), "shingles"), threshold)
    classed = (texts.join(classes.withColumnRenamed("node", "id"), "id", "left")
               .select("text_key", F.coalesce("component", "id").alias("class_id")))
    return (found.select("id", "text_key").join(classed, "text_key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")))
