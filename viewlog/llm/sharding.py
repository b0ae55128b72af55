"""Even shards that keep linked documents together, by balanced label propagation.

Every linked document starts in a shard of its own accord.  In each round it
wishes to be where most documents are that share a link with it, itself
included.  The driver sees only how many wish to go from which shard to which,
and grants as many moves as leave no shard over its share.  Documents
without links then fill the places that are left, so that row counts differ by
one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlog.llm.shared import stored


def unit(*columns: Column | str) -> Column:
    """A number from 0 to below 1 by hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / (1 << 40)


def with_rank(rows: DataFrame, group: Column, parts: int) -> DataFrame:
    """``rows`` with their gapless ``rank`` from 0 within ``group``, by ``spot`` and ``key``.

    ``spot`` is spread evenly from 0 to 1, so it deals a group into parts that
    each fit a task; only the parts' sizes are summed up over the whole group.
    """
    rows = rows.withColumn("group", group).withColumn("part", F.floor(F.col("spot") * parts))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("group", "part").count()
              .select("group", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("group", "part").orderBy("spot", "key")) - 1
    return (rows.withColumn("within", within).join(starts, ["group", "part"])
            .withColumn("rank", F.col("within") + F.col("before")).drop("group", "part", "within", "before"))


def granted_shares(wishes: np.ndarray, held: np.ndarray, most: float) -> np.ndarray:
    """Share of the wishes from each shard (row) to each other (column) that may come true.

    Arrivals are scaled down until no shard ends above ``most`` rows, or above
    what it holds already; places that leave again count as free.
    """
    moves = wishes.astype(float)
    for _ in range(100):
        arriving = moves.sum(axis=0)
        over = held - moves.sum(axis=1) + arriving - most
        full = (over > 0.5) & (arriving > 0)
        if not full.any():
            break
        moves[:, full] *= np.maximum(0, 1 - over[full] / arriving[full])
    return np.divide(moves, wishes, out=np.zeros_like(moves), where=wishes > 0)


def propagate(state: DataFrame, shards: int, most: float, rounds: int) -> DataFrame:
    """``state`` (``key``, ``links``, ``spot``, ``shard``) after linked rows have drawn together.

    Each link is summed up to one count per shard before its rows see it, so no
    two linked documents are ever paired.  Ends when no more than one in a
    thousand rows moves.
    """
    state = stored(state, "shards")
    for number in range(rounds):
        held = np.zeros(shards)
        for shard, count in state.groupBy("shard").count().collect():
            held[shard] = count
        members = state.select("key", "shard", "spot", "links", F.explode("links").alias("link"))
        tally = members.groupBy("link").agg(*[F.count_if(F.col("shard") == s).alias(f"n{s}") for s in range(shards)])
        votes = members.join(tally, "link").groupBy("key", "shard", "spot", "links").agg(
            *[F.sum(f"n{s}").alias(f"n{s}") for s in range(shards)], F.min("link").alias("link"))
        # A full shard takes no more; all are open where none has room.
        is_open = held < most if (held < most).any() else held >= 0
        choices = [F.struct((F.col(f"n{s}") if is_open[s] else F.when(F.col("shard") == s, F.col(f"n{s}"))).alias("votes"),
                            F.xxhash64("link", F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
        wished = stored(votes.select("key", "links", "spot", "shard", F.greatest(*choices)["shard"].alias("wish")), "wishes")
        wishes = np.zeros((shards, shards))
        for source, target, count in wished.where("shard <> wish").groupBy("shard", "wish").count().collect():
            wishes[source, target] = count
        shares = granted_shares(wishes, held, most)
        if (shares * wishes).sum() <= 0.001 * held.sum():
            break
        share = F.get(F.array(*map(F.lit, shares.ravel().tolist())), F.col("shard") * shards + F.col("wish"))
        turn = F.pmod(F.col("spot") + number * 0.618, F.lit(1.0))
        state = wished.select("key", "links", "spot", F.when(turn < share, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return state


def shard_documents(docs: DataFrame, links: Column | None = None, shards: int = 16, rounds: int = 12, slack: float = 0.05,
                    rows_per_part: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Documents that share a value of ``links`` (an array of strings; by default
    the text itself) are kept together where room allows.  A group larger than
    a shard fills shards one after another.  Returns a row per row of ``docs``:
    the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``
    and ``slot``, gapless from 0 within the shard.  A null text has no bytes and
    no copies; an empty one is a text like others.  Null and repeated ids are
    placed row by row.  Other columns are ignored.

    While documents draw together, a shard may exceed its share by ``slack``;
    without it, full shards could hardly exchange any.
    """
    text = F.col(text_col)
    if links is None:
        links = F.array(F.md5(text))
    data = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + 1).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"),
        F.array_distinct(F.array_compact(links)).alias("links"), F.monotonically_increasing_id().alias("key")), "rows")
    total = rows.count()
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    parts = 1 + total // rows_per_part

    members = rows.select("key", F.explode("links").alias("link"))
    shared = members.groupBy("link").count().where("count > 1")
    # Groups move as one, but large ones row by row, as far as there is room.
    large = F.max("count") > max(100, total // shards // 20)
    linked = members.join(shared, "link").groupBy("key").agg(
        F.collect_set("link").alias("links"), F.when(large, unit("key")).otherwise(unit(F.min("link"))).alias("spot"))
    state = propagate(linked.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")),
                      shards, (1 + slack) * total / shards, rounds)

    limit = F.get(F.array(*map(F.lit, room.tolist())), F.col("shard"))
    settled = (with_rank(state.select("key", "spot", "shard"), F.col("shard"), parts)
               .select("key", "spot", F.when(F.col("rank") < limit, F.col("shard")).alias("shard"), F.col("rank").alias("slot")))
    placed = stored(rows.drop("links").join(settled, "key", "left"), "placed")
    taken = np.zeros(shards, int)
    for shard, count in placed.where("shard is not null").groupBy("shard").count().collect():
        taken[shard] = count
    free = room - taken
    gaps = F.array(*[F.struct(F.lit(int(first)).alias("first"), F.lit(s).alias("shard"), F.lit(int(taken[s])).alias("slot"))
                     for s, first in enumerate(np.cumsum(free) - free) if free[s]] or [F.lit(None)])
    rest = placed.where("shard is null").withColumn("spot", F.coalesce("spot", unit("key")))
    columns = [F.col("id").alias(id_col), "size", "text_crc32"]
    done = placed.where("shard is not null").select(*columns, "shard", F.col("slot").cast("bigint").alias("slot"))
    if not free.any():
        return done
    gap = F.element_at(F.filter(gaps, lambda g: g["first"] <= F.col("rank")), -1)
    filled = with_rank(rest, F.lit(0), parts).withColumn("gap", gap)
    return done.union(filled.select(*columns, "gap.shard",
                                    (F.col("gap.slot") + F.col("rank") - F.col("gap.first")).cast("bigint").alias("slot")))
