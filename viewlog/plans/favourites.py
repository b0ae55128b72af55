"""Films that members name as favourites on their profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.plans.base import USER

# Between two favourites, and also inside some titles.
COMMA = ", "


def _readings(places: Column) -> Column:
    """For each part of a text, how many parts the title that begins there has.

    ``places`` holds, per part in order, whether it is ``blank`` and the
    ``lengths`` of known titles that begin with it.  Read from the end, the best
    reading of the rest is known already: most parts in known titles, then
    fewest titles, then the longest first title.
    """
    def reading(in_known: Column, titles: Column, length: Column) -> Column:
        return F.struct(in_known.cast("int").alias("in_known"), titles.cast("int").alias("saved"), length.cast("int").alias("length"))

    def step(rest: Column, place: Column) -> Column:
        after = lambda length: F.element_at(rest, length)
        known = F.transform(place["lengths"], lambda n: reading(after(n)["in_known"] + n, after(n)["saved"] - 1, n))
        one = F.lit(1)
        alone = reading(after(one)["in_known"], after(one)["saved"] - F.when(place["blank"], 0).otherwise(1), one)
        return F.concat(F.array(F.array_max(F.concat(known, F.array(alone)))), rest)

    zero = F.lit(0)
    return F.transform(F.aggregate(F.reverse(places), F.array(reading(zero, zero, zero)), step), lambda r: r["length"])


def _titles(parts: Column, lengths: Column) -> Column:
    """The titles that a text's parts form, given each beginning title's number of parts."""
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("titles"))

    def step(state: Column, place: Column) -> Column:
        length = F.element_at(lengths, place)
        title = F.array_join(F.slice(parts, place, length), COMMA)
        taken = F.struct((place + length).alias("next"), F.concat(state["titles"], F.array(title)).alias("titles"))
        return F.when(state["next"] == place, taken).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.size(parts)), start, step, lambda state: state["titles"])


def film_fans(members: DataFrame, film_tables: list[DataFrame]) -> DataFrame:
    """How many members name each title among their favourites.

    Favourites are joined by commas, which titles may hold themselves, so
    neighbouring parts count as one title where ``film_tables`` know it.  Missing
    and empty texts name nothing.
    """
    known = reduce(DataFrame.union, [t.select(F.col("name").alias("title")) for t in film_tables]).where("title <> ''").distinct()
    # No run of parts longer than the longest known title can be one.
    most_parts = known.agg(F.max(F.size(F.split("title", COMMA)))).first()[0] or 1
    named = members.where(F.col("favorite_films").isNotNull()).select(USER, F.col("favorite_films").alias("text"))
    parts = F.split("text", COMMA)
    places = named.select("text").distinct().select("text", parts.alias("parts"), F.posexplode(parts).alias("place", "part"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(most_parts), F.size("parts") - F.col("place")))
    runs = (places.select("text", "place", "part", "parts", F.explode(lengths).alias("length"))
            .select("text", "place", "part", "length", F.array_join(F.slice("parts", F.col("place") + 1, F.col("length")), COMMA).alias("title")))
    found = (runs.join(known.withColumn("known", F.lit(True)), "title", "left").groupBy("text", "place")
             .agg((F.first("part") == "").alias("blank"), F.collect_list(F.when(F.col("known"), F.col("length"))).alias("lengths")))
    read = (found.groupBy("text").agg(F.array_sort(F.collect_list(F.struct("place", "blank", "lengths"))).alias("places"))
            .select("text", _readings(F.col("places")).alias("lengths"))
            .select("text", F.explode(F.array_distinct(_titles(parts, F.col("lengths")))).alias("title")).where("title <> ''"))
    fans = named.join(read, "text").select(USER, "title").distinct().groupBy("title").agg(F.count(F.lit(1)).alias("fans"))
    return (fans.join(known.withColumn("known", F.lit(True)), "title", "left")
            .select("title", F.coalesce("known", F.lit(False)).alias("known"), "fans"))
