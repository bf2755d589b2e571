"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.text import packed

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
BUCKETS = 4096
SEED = 20_240_301
#: Up to this many sources (about 50 MB) their table is sent to every executor; beyond it, it is shuffled.
BROADCAST_SOURCES = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
            max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's ``target`` size to a table of ``source`` and ``source_size``.

    Sources in code-point order (null last) take the weights in turn and split
    ``share`` times the total size by weight. No target exceeds ``max_copies``
    times its source; what that frees goes to the others by weight. This is a
    water level: in order of room per weight, a source is full while its room
    lies below the level that the rest would get. The table has one row per
    source, so it is small enough to be ordered in one task.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    rows = rows.withColumn("room", F.col("source_size") * float(max_copies))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - filled) / waiting
    rows = rows.withColumn("level", level)
    has_room = F.col("room") > F.col("level") * F.col("weight")
    open_level = F.first(F.when(has_room, F.col("level")), ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("room", F.coalesce(open_level * F.col("weight"), F.col("room")))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def merit(size: Column) -> Column:
    """How much a document is preferred within its source: 1 for one word, 1 more each time its length doubles."""
    return F.length(F.bin(F.greatest(size, F.lit(1)))).cast("double")


def levels(docs: DataFrame, sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add to each source the ``level`` at which its documents meet its target, and the words ``certain`` then.

    A document expects ``level`` times its :func:`merit` copies, ``max_copies``
    at most. There are few different merits, so the level is found from the
    words of each: again a water level, where the preferred documents are full
    first. ``certain`` counts the whole copies.
    """
    size = F.col("size")
    classes = docs.groupBy(F.col("source").alias("in_source"), merit(size).alias("merit")).agg(F.sum(size).alias("words"))
    rows = classes.join(sources, F.col("in_source").eqNullSafe(F.col("source"))).drop("in_source")
    by_merit = Window.partitionBy("source").orderBy(F.desc("merit"))
    filled = F.coalesce(F.sum(F.col("words") * max_copies).over(by_merit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum(F.col("words") * F.col("merit")).over(by_merit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", F.try_divide(F.col("target") - filled, waiting))
    has_room = F.col("level") * F.col("merit") < max_copies
    found = F.coalesce(F.max_by("level", F.when(has_room, F.col("merit"))),
                       F.when(F.col("target") > 0, float(max_copies)).otherwise(0.0))
    per_merit = F.collect_list(F.struct("merit", "words"))  # as many as a text's length has binary digits
    rows = rows.groupBy("source", "source_size", "target").agg(found.alias("level"), per_merit.alias("classes"))
    certain = F.aggregate("classes", F.lit(0).cast("long"), lambda total, c: total + c["words"] * F.floor(
        expected(F.col("level"), c["merit"], max_copies)))
    return rows.select("source", "source_size", "target", "level", certain.alias("certain"))


def expected(level: Column, preference: Column, max_copies: int | Column) -> Column:
    return F.least(level * preference, F.lit(max_copies).cast("double"))


def ranked(docs: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """Add each document's ``copies`` taken for certain and its Pareto ``rank`` for one more.

    The whole part of the copies that a document expects is certain; the
    fraction is its inclusion probability. The rank is the odds of a random
    number over the inclusion odds, mapped to [0, 1]; the random number is a
    hash of ``key``, so reruns agree.
    """
    copies = expected(F.col("level"), merit(F.col("size")), F.col("max_copies"))
    uniform = (F.shiftrightunsigned(F.xxhash64("seed", key), 11) + 0.5) / float(1 << 53)
    joined = docs.join(plan.withColumnRenamed("source", "plan_source"),
                       F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    rows = joined.withColumns({"copies": F.floor(copies), "chance": copies - F.floor(copies), "uniform": uniform})
    odds = F.col("uniform") * (1 - F.col("chance"))
    against = (1 - F.col("uniform")) * F.col("chance")
    return rows.withColumn("rank", F.when(F.col("chance") > 0, odds / (odds + against))).drop("uniform", "chance")


def cuts(docs: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """Add to each source the rank up to which its documents give one more copy.

    Ranks are counted in buckets first; only the bucket in which a source's
    words reach its target is then ordered, so no source is ever sorted as a
    whole. The cut lies where the sum of words comes nearest to the target.
    """
    rows = ranked(docs, plan, key).filter(F.col("rank").isNotNull())
    rows = rows.withColumns({"bucket": F.floor(F.col("rank") * BUCKETS),
                             "missing": F.col("target") - F.col("certain")})
    up_to = Window.partitionBy("source").orderBy("bucket")
    sums = rows.groupBy("source", "missing", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
    crossing = sums.filter((F.col("before") < F.col("missing")) & (F.col("before") + F.col("words") >= F.col("missing")))
    crossing = crossing.select(F.col("source").alias("cut_source"), F.col("bucket").alias("cut_bucket"), "before")
    near = rows.join(crossing, F.col("source").eqNullSafe(F.col("cut_source"))
                     & (F.col("bucket") == F.col("cut_bucket")))
    near = near.groupBy("source", "cut_bucket", "missing", "before", "rank").agg(F.sum("size").alias("words"))
    total = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
    near = near.withColumn("taken", total - F.col("words") / 2 <= F.col("missing"))
    edge = F.col("cut_bucket") / float(BUCKETS) - 2.0**-40
    found = near.groupBy(F.col("source").alias("cut_source")).agg(
        F.max(F.when(F.col("taken"), F.col("rank")).otherwise(edge)).alias("cut"))
    joined = plan.join(found, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    return joined.withColumn("cut", F.coalesce("cut", F.when(F.col("target") > F.col("certain"), 1.0).otherwise(-1.0)))


def per_source(table: DataFrame) -> DataFrame:
    """Store a table of one row per source, marked for broadcast if its row count allows.

    A join then leaves the documents where they are, so that a source with a
    third of them does not end up in one task.
    """
    table = stored(table, "sources")
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def plan(docs: DataFrame, key: str = "doc_id", weights: tuple = WEIGHTS, share: float = SHARE,
         max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """Targets, levels and cuts of all sources, from a table of ``key``, ``source`` and ``size``.

    ``docs`` is read several times: pass a stored table rather than one that
    still has to count words. Another ``seed`` draws another sample.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = levels(docs, targets(sizes, weights, share, max_copies), max_copies)
    goals = goals.withColumns({"max_copies": F.lit(max_copies), "seed": F.lit(seed)})
    return per_source(cuts(docs, per_source(goals), key))


def apply_plan(docs: DataFrame, made: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (copies times ``size``) to each document.

    ``docs`` has ``key``, ``source`` and ``size``; other columns pass through,
    except that those with the names of the new ones are replaced.
    Rows with the same key and source, null keys included, get the same number
    of copies. A source of size zero takes nothing.
    """
    rows = ranked(packed(docs, key, "source", "size"), made, key)
    copies = F.col("copies") + F.coalesce((F.col("rank") <= F.col("cut")).cast("long"), F.lit(0))
    rows = rows.withColumns({"copies": copies, "taken": copies * F.col("size")})
    added = ("source_size", "target", "copies", "taken")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added], *added)
