"""Linking incidents close in place and time: street episodes, cross-source pairs, components.

None of these compares all pairs. Candidate pairs come from an equi-join on blocking keys (the
street plus a time bucket, or a spatial grid cell plus a time bucket) that any linked pair must
share; the exact distance and time tests then run on those candidates only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions import columns as C
from roadlake.schema import FIELD_NAMES
from roadlake.session import shared_dir

EARTH_RADIUS_KM = 6371.0


def row_fingerprint() -> Column:
    """96-bit fingerprint of a whole row (64-bit xxHash and 32-bit Murmur3 of all 46 fields).

    Deduplicating on it shuffles a few bytes per row instead of every column; two different rows
    share a fingerprint with probability about n^2 / 2^97. Hashes skip NULLs, so the text of NULL
    flags is hashed too: it tells (30, NULL) from (NULL, 30).
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in FIELD_NAMES])
    cols = [nulls, *[F.col(c) for c in FIELD_NAMES]]
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the distinct whole rows of ``df``, plus their fingerprint ``fp``."""
    return df.select(*columns, row_fingerprint().alias("fp")).dropDuplicates(["fp"])


def incident_episodes(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Chains of incidents on one street with no quiet gap above ``gap_minutes`` between starts.

    Starts in one bucket of ``gap_minutes`` always belong together, so they are first counted per
    street and bucket, with a partial count in each task. Only buckets are then put in order, so a
    busy street costs as many rows as it has busy buckets.
    """
    keys = ["State", "County", "Street"]
    rows = distinct_rows(df.where(F.col("Street").isNotNull() & F.col("County").isNotNull() & F.col("State").isNotNull()),
                         [*keys, "Start_Time", "Severity"]).where(F.col("Start_Time").isNotNull())
    gap = gap_minutes * 60_000_000
    counts = [F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"),
              F.sum("incidents").alias("incidents"), F.max("max_severity").alias("max_severity")]
    starts = rows.select(*keys, F.floor(F.unix_micros("Start_Time") / gap).alias("bucket"), F.col("Start_Time").alias("first_start"),
                         F.col("Start_Time").alias("last_start"), F.lit(1).alias("incidents"), F.col("Severity").alias("max_severity"))
    buckets = starts.groupBy(*keys, "bucket").agg(*counts)
    order = Window.partitionBy(*keys).orderBy("bucket")
    quiet = F.unix_micros("first_start") - F.unix_micros(F.lag("last_start").over(order))
    numbered = buckets.withColumn("begins", (quiet.isNull() | (quiet > gap)).cast("int")).withColumn("episode", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "episode").agg(*counts).drop("episode")


def cross_source_duplicates(df: DataFrame, seconds: int = 60, km: float = 0.2) -> DataFrame:
    """Pairs of distinct rows from different sources on one street, close in time and place.

    Rows are keyed by street and a ``seconds``-wide time bucket; one side is repeated into the
    neighbouring buckets so every pair within ``seconds`` meets in exactly one join key. Each
    unordered pair is kept once by requiring the first row's Source to sort lower.
    """
    keys = ["State", "County", "Street"]
    rows = distinct_rows(
        df.where(F.col("Street").isNotNull() & F.col("County").isNotNull() & F.col("State").isNotNull()),
        [*keys, "Source", "Start_Time", "Start_Lat", "Start_Lng"],
    ).withColumn("_b", F.floor(F.unix_seconds("Start_Time") / seconds))
    left = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns])
    right = rows.withColumn("_b", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)))
    right = right.select(*[F.col(c).alias(f"b_{c}") for c in right.columns])
    cond = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in [*keys, "_b"]]
    pairs = left.join(right, cond).where(
        (F.col("a_Source") < F.col("b_Source"))
        & (F.abs(F.unix_micros("a_Start_Time") - F.unix_micros("b_Start_Time")) <= seconds * 1_000_000)
        & (
            C.great_circle_km(F.col("a_Start_Lat"), F.col("a_Start_Lng"), F.col("b_Start_Lat"), F.col("b_Start_Lng"), EARTH_RADIUS_KM)
            <= km
        )
    )
    pairs = pairs.select(
        C.event_date(F.least("a_Start_Time", "b_Start_Time")).alias("Date"),
        F.col("a_State").alias("State"),
        F.col("a_fp").alias("fa"),
        F.col("b_fp").alias("fb"),
    )
    members = pairs.select("Date", "State", F.explode(F.array("fa", "fb")).alias("fp"))
    per_group = pairs.groupBy("Date", "State").agg(F.count(F.lit(1)).alias("pairs"))
    in_pairs = members.groupBy("Date", "State").agg(F.count_distinct("fp").alias("rows_in_pairs"))
    return per_group.join(in_pairs, ["Date", "State"])


def _grid(axis: Column, cell_km: float, reach_km: float) -> Column:
    """Grid cells along one axis touched by [v - reach, v + reach]."""
    return F.sequence(F.floor((axis - reach_km) / cell_km), F.floor((axis + reach_km) / cell_km))


def close_pairs(points: DataFrame, minutes: int, km: float) -> DataFrame:
    """Edges (src, dst), src < dst, between points at most ``minutes`` apart and ``km`` apart.

    ``points`` has columns id (long), t (timestamp), lat and lng (degrees). Points are placed on
    the sphere in 3-D (x, y, z in km): points within ``km`` along the surface are within ``km``
    on every axis, so with cells of twice that size a point's neighbourhood box touches at most
    2 x 2 x 2 cells, and with time buckets of twice the time limit at most 2 buckets. Each point
    is joined once from its home cell against the at most 16 cells other points' boxes touch.
    """
    lat, lng = F.radians(F.col("lat").cast("double")), F.radians(F.col("lng").cast("double"))
    placed = points.select(
        "id",
        "t",
        (F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lng)).alias("x"),
        (F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lng)).alias("y"),
        (F.lit(EARTH_RADIUS_KM) * F.sin(lat)).alias("z"),
        "lat",
        "lng",
        (F.unix_seconds("t") / 60.0).alias("m"),
    )
    cell, span = 2.0 * km, 2.0 * minutes
    home = placed.select(
        F.col("id").alias("a"),
        F.col("t").alias("ta"),
        F.col("lat").alias("lat_a"),
        F.col("lng").alias("lng_a"),
        F.floor(F.col("x") / cell).alias("cx"),
        F.floor(F.col("y") / cell).alias("cy"),
        F.floor(F.col("z") / cell).alias("cz"),
        F.floor(F.col("m") / span).alias("ct"),
    )
    box = (
        placed.select(
            F.col("id").alias("b"),
            F.col("t").alias("tb"),
            F.col("lat").alias("lat_b"),
            F.col("lng").alias("lng_b"),
            F.explode(_grid(F.col("x"), cell, km)).alias("cx"),
            "y",
            "z",
            "m",
        )
        .select("*", F.explode(_grid(F.col("y"), cell, km)).alias("cy"))
        .select("*", F.explode(_grid(F.col("z"), cell, km)).alias("cz"))
        .select("*", F.explode(_grid(F.col("m"), span, float(minutes))).alias("ct"))
        .drop("y", "z", "m")
    )
    cand = home.join(box, ["cx", "cy", "cz", "ct"]).where(F.col("a") < F.col("b"))
    close = (F.abs(F.unix_micros("ta") - F.unix_micros("tb")) <= minutes * 60_000_000) & (
        C.great_circle_km(F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b"), EARTH_RADIUS_KM) <= km
    )
    return cand.where(close).select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return both.join(low, "src").where("dst > src and dst != m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` lead from larger to smaller ids."""
    low = edges.groupBy("src").agg(F.min("dst").alias("m"))
    across = edges.join(low, "src").where("dst != m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return across.unionByName(low.select("src", F.col("m").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(id, component) for every vertex of an edge list (src, dst), component = smallest id.

    Alternates the large-star and small-star rewrites (Kiveris et al., 2014), which converge in
    O(log^2 n) rounds to stars around each component's smallest vertex. Every round is
    checkpointed to the cluster's checkpoint folder, cutting the lineage so a lost executor
    recomputes one round, not the whole chain. A round that leaves the number of edges and a
    64-bit digest of them as they were is the last.
    """
    shared_dir(edges.sparkSession)  # names the checkpoint folder if none was set

    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        kept = df.checkpoint()
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())

    current, digest = settled(edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    for _ in range(max_rounds):
        current, after = settled(_small_star(_large_star(current)))
        if after == digest:
            break
        digest = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)


def incident_components(df: DataFrame, minutes: int = 30, km: float = 1.0) -> DataFrame:
    """Groups of incidents linked, directly or through chains, within ``minutes`` and ``km``."""
    rows = distinct_rows(
        df.where(F.col("Start_Lat").isNotNull() & F.col("Start_Lng").isNotNull()),
        ["Start_Time", "Start_Lat", "Start_Lng", "State"],
    )
    # Ids are fixed once by a reliable checkpoint, so a recomputed task cannot renumber vertices.
    numbered = rows.withColumn("id", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    vertices = numbered.checkpoint()
    numbered.unpersist()
    points = vertices.select("id", F.col("Start_Time").alias("t"), F.col("Start_Lat").alias("lat"), F.col("Start_Lng").alias("lng"))
    labels = connected_components(close_pairs(points, minutes, km))
    members = vertices.join(labels, "id")
    return members.groupBy("component").agg(
        F.min("Start_Time").alias("first_start"),
        F.max("Start_Time").alias("last_start"),
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("State").alias("states"),
    ).drop("component")
