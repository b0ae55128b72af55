"""The whole report: every section for every member and scope.

``build_report`` returns the manifest (section, scope, rows) of all
sections as one plan over shared condensed forms of the diary, which is
scanned once.  ``write_report``
publishes each section as its own table partitioned by scope, in a new
report version; a version becomes current only once all of its sections
are written, so a stopped run never leaves a half-written report current.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from viewlog.functions.exprs import ALL_TIME
from viewlog.plans import activity, library, ratings as rt, rewatch, summary
from viewlog.plans.base import USER, daily_with_undated, film_days, film_months, star_counts
from viewlog.session import COMPACT, scratch_path, stored, stored_by

Tables = dict[str, DataFrame]

# Condensed forms of the diary that a report's sections share.
LAYERS = {"days": daily_with_undated, "film_months": film_months, "stars": star_counts}

# What the sections read of the other tables.
LIBRARY = {"ratings": ["year", "rating"], "watched": ["date"], "watchlist": ["date"]}


def with_layers(tables: Tables) -> Tables:
    """``tables`` with the diary condensed once, in the grains that the sections need.

    The only scan of the diary counts its entries per member, day, film and
    rating; every layer comes from the stored result.  All tables are stored by
    member, so each is shuffled once and the sections group it where it lies.
    """
    by_member = tables["diary"].repartition(USER)
    films = stored_by(film_days(by_member), USER, "film-days")
    parts = {**{name: condense(films) for name, condense in LAYERS.items()},
             **{name: tables[name].select(USER, *columns) for name, columns in LIBRARY.items()}}
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        kept = list(pool.map(lambda part: stored_by(part[1], USER, part[0]), parts.items()))
    return {**tables, "film_days": films, **dict(zip(parts, kept))}


def _on(layer: str, section: Callable[[DataFrame], DataFrame]) -> Callable[[Tables], DataFrame]:
    """A section of the diary, taken from a layer where the tables have it."""
    return lambda t: section(t.get(layer, t["diary"]))


# Sections of the report, in page order, each computed from the tables.
SECTIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "header_stats": lambda t: summary.header_stats(t.get("film_days", t["diary"]), t.get("days")),
    "diary_rating_distribution": _on("stars", rt.diary_rating_distribution),
    "half_star_share": _on("stars", rt.half_star_share),
    "rating_proportions": _on("stars", lambda diary: rt.rating_proportions(rt.viewings(diary))),
    "rating_normal_curve": _on("stars", lambda diary: rt.rating_normal_curve(rt.viewings(diary))),
    "avg_rating_by_month": _on("days", rt.avg_rating_by_month),
    "avg_rating_by_watch_year": _on("days", rt.avg_rating_by_watch_year),
    "rated_by_release_year": lambda t: rt.rated_by_release_year(t["ratings"]),
    "avg_rating_by_release_year": lambda t: rt.avg_rating_by_release_year(t["ratings"]),
    "films_by_decade": lambda t: rt.films_by_decade(t["ratings"]),
    "avg_rating_by_decade": lambda t: rt.avg_rating_by_decade(t["ratings"]),
    "era_share": lambda t: rt.era_share(t["ratings"]),
    "films_per_year": _on("days", activity.films_per_year),
    "films_per_month": _on("days", activity.films_per_month),
    "films_per_week": _on("days", activity.films_per_week),
    "films_by_weekday": _on("days", activity.films_by_weekday),
    "films_per_day": _on("days", activity.films_per_day),
    "activity_calendar": _on("days", activity.activity_calendar),
    "activity_grid": _on("days", activity.activity_grid),
    "month_start_weeks": _on("days", activity.month_start_weeks),
    "milestones": lambda t: activity.milestones(t.get("film_days", t["diary"]), days=t.get("days")),
    "most_rewatched": _on("film_months", rewatch.most_rewatched),
    "rewatches_by_year": _on("film_months", rewatch.rewatches_by_year),
    "rewatches_by_month": _on("film_months", rewatch.rewatches_by_month),
    "watchlist_growth": lambda t: library.watchlist_growth(t["watchlist"], t["watched"]),
}

# Sections that have year scopes.
YEAR_SECTIONS = ["header_stats", "avg_rating_by_month", "films_per_month", "films_per_week",
                 "films_by_weekday", "films_per_day", "activity_calendar", "activity_grid",
                 "month_start_weeks", "milestones", "most_rewatched", "rewatches_by_month"]

# Tables with a row for every day, week or point, made from far fewer rows, and whole pages.
WRITTEN_IN_PLACE = ["activity_calendar", "activity_grid", "rating_normal_curve", "member_pages"]

MANIFEST_SCHEMA = "section string, scope string, rows bigint"

# Section tables written at the same time by one publish.
PARALLEL_WRITES = 6


def with_scope(df: DataFrame) -> DataFrame:
    """Sections without a scope column are filed under all time."""
    return df if "scope" in df.columns else df.withColumn("scope", F.lit(ALL_TIME))


def sections(tables: Tables, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The named sections (all by default), each with a ``scope`` column."""
    chosen = list(names) if names is not None else list(SECTIONS)
    return {name: with_scope(SECTIONS[name](tables)) for name in chosen}


def manifest(parts: dict[str, DataFrame]) -> DataFrame:
    """Row counts per section and scope, as one union plan."""
    counts = [df.groupBy("scope").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("section"), "scope", "rows")
              for name, df in parts.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_report(tables: Tables) -> DataFrame:
    """Manifest of every section for every member and scope; the diary is condensed when this is called."""
    return manifest(sections(with_layers(tables)))


def build_report_for_year(tables: Tables, year: int = 2025) -> DataFrame:
    """Manifest of one watch year's sections.

    ``rewatches_by_month`` looks at every year's entries for its flags; all other
    sections see that year only.
    """
    scope = str(year)
    days = [F.lit(f"{scope}-{day}").cast("date") for day in ("01-01", "12-31")]
    tables = with_layers(tables)
    narrowed = {name: rows.where(F.col("watched_date").between(*days)) if "watched_date" in rows.columns else rows
                for name, rows in tables.items()}
    found = {**sections(narrowed, [s for s in YEAR_SECTIONS if s != "rewatches_by_month"]),
             **sections(tables, ["rewatches_by_month"])}
    return manifest({name: found[name].where(F.col("scope") == scope) for name in YEAR_SECTIONS})


def restrict_users(tables: Tables, users: DataFrame) -> Tables:
    """Tables cut down to the given members (a semi join per table)."""
    return {name: df.join(users, USER, "left_semi") for name, df in tables.items()}


class ReportStore:
    """Versioned report tables under one root folder, refreshed by deltas.

    ``<root>/v<version>/<section>/scope=<scope>/`` holds a version's base
    tables; ``<root>/v<version>/_complete`` is written last and names the
    version.  The current version is the latest complete one.

    A refresh adds a delta layer to the current version:
    ``<root>/v<version>/delta-<t>/`` holds, for every section, only the rows
    of the refreshed members, plus ``_members`` (who was refreshed, even if
    a member now has no rows in a section) and a ``_complete`` mark written
    last.  Reading a section takes the base rows of members never refreshed
    and, for each refreshed member, the rows of their latest complete delta.
    Nothing is rewritten or deleted: an interrupted refresh leaves an
    incomplete delta that readers ignore, and :meth:`compact` folds the
    deltas into a new base version.

    :meth:`retire` removes the versions that this store object has written and
    since replaced.  A reader of :meth:`reading` holds a lease, a small file
    ``<root>/lease-<version>-<id>``, which keeps its version in place.  Versions of
    earlier runs are never removed; :meth:`superseded` lists them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, str] = {}
        self._written: list[str] = []

    def _path(self, name: str) -> tuple:
        """A path under the root and its file system, as Hadoop knows them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def superseded(self) -> list[str]:
        """Complete versions before the current one, oldest first."""
        return self._marks(f"{self.root}/v*/_complete")[:-1]

    @contextmanager
    def reading(self, seconds: int = 24 * 3600) -> Iterator[str]:
        """The current version, kept from removal until the block ends or the time is up."""
        while True:
            version = self._require(None)
            files, lease = self._path(f"lease-{version}-{uuid.uuid4().hex}-{int(time.time()) + seconds}")
            files.create(lease).close()
            # A version that was removed meanwhile has lost its mark first.
            if files.exists(self._path(f"v{version}/_complete")[1]):
                break
            files.delete(lease, False)
        try:
            yield version
        finally:
            files.delete(lease, False)

    def _leased(self, version: str) -> bool:
        files, pattern = self._path(f"lease-{version}-*")
        return any(int(found.getPath().getName().rpartition("-")[2]) > time.time() for found in files.globStatus(pattern) or [])

    def retire(self) -> list[str]:
        """Remove the replaced versions that this object wrote and nobody reads; returns them."""
        current, gone = self.current_version(), []
        for version in [v for v in self._written if v != current and not self._leased(v)]:
            files, mark = self._path(f"v{version}/_complete")
            files.delete(mark, True)
            if self._leased(version):  # a reader came in between
                self._mark_complete(self._version_path(version), version)
                continue
            files.delete(mark.getParent(), True)
            self._written.remove(version)
            gone.append(version)
        return gone

    def _version_path(self, version: str) -> str:
        return f"{self.root}/v{version}"

    def _marks(self, pattern: str) -> list[str]:
        try:
            marks = self.spark.read.text(pattern)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing complete yet
                return []
            raise
        return sorted(r["value"] for r in marks.distinct().collect())

    def current_version(self) -> str | None:
        versions = self._marks(f"{self.root}/v*/_complete")
        return versions[-1] if versions else None

    def deltas(self, version: str) -> list[str]:
        """Complete delta layers of a version, oldest first."""
        return self._marks(f"{self._version_path(version)}/delta-*/_complete")

    def _require(self, version: str | None) -> str:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no complete report under {self.root}")
        return version

    def section_path(self, section: str, version: str | None = None) -> str:
        return f"{self._version_path(self._require(version))}/{section}"

    def _read_table(self, path: str) -> DataFrame:
        """A written section table, with the schema stored beside it.

        The stored schema makes an empty table readable and keeps ``scope``
        text (partition values would otherwise be typed by inference).
        """
        known = self._schemas.get(path)
        if known is None:
            known = self.spark.read.text(f"{path}/_schema").first()["value"]
            self._schemas[path] = known
        fields = [f for f in StructType.fromJson(json.loads(known)).fields if f.name != "scope"]
        schema = StructType(fields + [StructField("scope", StringType())])
        return self.spark.read.schema(schema).parquet(path)

    def read(self, section: str, version: str | None = None) -> DataFrame:
        """A section as it stands: base rows overlaid with the deltas.

        ``scope`` is read back as text (partition values are untyped).
        """
        version = self._require(version)
        base = self._read_table(self.section_path(section, version))
        layers = self.deltas(version)
        if not layers:
            return base
        vpath = self._version_path(version)
        members = None
        rows = None
        for i, layer in enumerate(layers):
            m = self.spark.read.parquet(f"{vpath}/delta-{layer}/_members") \
                .select(USER, F.lit(i).alias("_layer"))
            r = self._read_table(f"{vpath}/delta-{layer}/{section}").withColumn("_layer", F.lit(i))
            members = m if members is None else members.unionByName(m)
            rows = r if rows is None else rows.unionByName(r)
        owner = members.groupBy(USER).agg(F.max("_layer").alias("_layer"))
        kept = base.join(owner.select(USER), USER, "left_anti")
        fresh = rows.join(owner, [USER, "_layer"], "left_semi").drop("_layer")
        return kept.unionByName(fresh.select(*kept.columns))

    def _write_all(self, base: str, parts: dict[str, DataFrame | Callable[[], DataFrame]],
                   parallel_jobs: int) -> None:
        def write(item) -> None:
            name, part = item
            df = part() if callable(part) else part
            # Few files per scope, however many tasks computed it; large scopes are divided.
            # Large tables are written where they are made, as shuffling them costs more than files.
            rows = df if name in WRITTEN_IN_PLACE else df.hint("rebalance", "scope")
            rows.write.options(**COMPACT).partitionBy("scope").parquet(f"{base}/{name}")
            (self.spark.createDataFrame([(df.schema.json(),)], "value string")
             .coalesce(1).write.text(f"{base}/{name}/_schema"))
            self._schemas[f"{base}/{name}"] = df.schema.json()

        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            list(pool.map(write, parts.items()))

    def _mark_complete(self, folder: str, value: str) -> None:
        (self.spark.createDataFrame([(value,)], "value string")
         .coalesce(1).write.text(f"{folder}/_complete"))

    def publish(self, parts: dict[str, DataFrame | Callable[[], DataFrame]],
                parallel_jobs: int = PARALLEL_WRITES) -> str:
        """Write every section as a new base version, then mark it complete.

        A part is a DataFrame or a function building one.  Sections are
        planned and written by up to ``parallel_jobs`` concurrent Spark jobs:
        most sections are small, and running their jobs side by side keeps
        the executors busy instead of waiting on one small job at a time.
        """
        version = f"{time.time_ns():020d}"
        base = self._version_path(version)
        self._write_all(base, parts, parallel_jobs)
        self._mark_complete(base, version)
        self._written.append(version)
        return version

    def publish_delta(self, parts: dict[str, DataFrame | Callable[[], DataFrame]],
                      members: DataFrame, parallel_jobs: int = PARALLEL_WRITES) -> str:
        """Add a delta layer with the given members' fresh rows to the current version."""
        version = self._require(None)
        layer = f"{time.time_ns():020d}"
        folder = f"{self._version_path(version)}/delta-{layer}"
        members.select(USER).distinct().write.parquet(f"{folder}/_members")
        self._write_all(folder, parts, parallel_jobs)
        self._mark_complete(folder, layer)
        return layer

    def compact(self, parallel_jobs: int = PARALLEL_WRITES) -> str:
        """Fold the current version's deltas into a new base version."""
        version = self._require(None)
        return self.publish({name: (lambda n=name: self.read(n, version)) for name in SECTIONS},
                            parallel_jobs)

    def manifest(self, version: str | None = None) -> DataFrame:
        """Row counts per section and scope, read back from the written files."""
        version = self._require(version)
        return manifest({name: self.read(name, version) for name in SECTIONS})


def _section_parts(tables: Tables) -> dict[str, Callable[[], DataFrame]]:
    """A function for each section, so that concurrent jobs also plan them."""
    layered = with_layers(tables)
    return {name: (lambda name=name: with_scope(SECTIONS[name](layered))) for name in SECTIONS}


def write_report(tables: Tables, store: ReportStore) -> DataFrame:
    """Publish every section (a new complete version) and return its manifest read back."""
    return store.manifest(store.publish(_section_parts(tables)))


def refresh_report(tables: Tables, changed_users: DataFrame, store: ReportStore) -> DataFrame:
    """Recompute the sections of ``changed_users`` only and add them as a delta.

    The changed members' rows are extracted from the tables once and all
    sections computed from them; only those results are written (with the
    list of members, so scopes a member no longer has disappear).  Every
    other member's rows stay as written.  Call :meth:`ReportStore.compact`
    from time to time to fold the deltas into a new base version.  Returns the manifest of the report as it now stands, read
    back from the files.
    """
    # Stored, so that Spark knows how few they are and need not shuffle the tables to join them.
    users = stored(changed_users.select(USER).distinct(), "changed-members")
    restricted = {}
    for name, rows in restrict_users(tables, users).items():
        path = scratch_path(store.spark, f"changed-{name}")
        rows.write.parquet(path)
        restricted[name] = store.spark.read.schema(rows.schema).parquet(path)

    store.publish_delta(_section_parts(restricted), users)
    return store.manifest()
