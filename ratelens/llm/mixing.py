"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of all words by its weight, at most ``max_epochs`` times its own
words; what a full source leaves is shared again by weight. A source's documents are taken
whole: first in complete epochs, then a fraction of them for the rest of the target. For
that fraction each document draws an exponential key divided by its quality weight, and the
smallest keys are taken until their words reach the rest (Efraimidis-Spirakis sampling).

Keys are hashes of the document, so runs agree. The prefix sum over a source's sorted keys
is taken in steps, sums of key ranges first and then single documents in the one small range
that reaches the target, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

#: Ranges of keys whose words are summed first; the one that reaches the target is cut again.
RANGES = 1 << 10


def n_words(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    parts = F.size(F.split(text, r"[\x20\x09-\x0D]+"))
    outer = F.when(text.rlike(r"\A[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]"), F.lit(0)).otherwise(parts - outer).cast("bigint")


def quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of characters that are no symbols or digits, squared."""
    odd = F.length(F.regexp_replace(text, r"[^0-9#*$%&|<>{}=_!]+", ""))
    share = 1 - odd / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(share * share, F.lit(0.1)))


def sampling_key(doc_id: Column, text: Column) -> Column:
    """A number from 0 to 1 that orders documents as exponential keys over quality do:
    1 - exp(-key) with key = -ln(u) / quality, u uniform by hash."""
    u = (F.pmod(F.xxhash64(doc_id, text, F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return 1 - F.pow(u, 1 / quality(text))


def rotating_weights(sizes: DataFrame) -> DataFrame:
    """``weight`` 1, 2, 3, 1, ... for the sources in order of their names, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def targets(weighted: DataFrame, max_epochs: int = 3) -> DataFrame:
    """``weighted`` (one row per source: source, source_size, weight) with its ``target``.

    With sources in order of how soon they are full, the words left at each, divided by the
    weights left, give the level at which the first source that is not full stands.
    """
    full = F.col("source_size") * F.lit(max_epochs).cast("double")
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = weighted.withColumn("_level", left / weights)
    level = F.when(full / F.col("weight") >= F.col("_level"), F.col("_level"))
    all_rows = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_level = F.first(level, ignorenulls=True).over(all_rows)
    target = F.least(full, F.coalesce(open_level * F.col("weight"), full))
    return leveled.withColumn("target", target).drop("_level")


def plan_mix(spark: SparkSession, docs: DataFrame, weights=rotating_weights, max_epochs: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, last_key``.

    A document belongs to the mix ``epochs`` times, and once more if its
    :func:`sampling_key` is at most ``last_key``. ``weights`` adds a ``weight`` column to a
    table of ``source, source_size``.
    """
    keyed = stored(spark, docs.select("source", n_words(F.col("text")).alias("size"),
                                      sampling_key(F.col("doc_id"), F.col("text")).alias("key")), "mix-keys")
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = targets(weights(sizes), max_epochs).withColumn("epochs", epochs.cast("bigint"))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    planned = stored(spark, planned.select("source", "source_size", "target", "epochs", rest.alias("rest")), "mix-targets")

    inside = keyed.join(planned.select(F.col("source").alias("of"), "rest", F.lit(0.0).alias("before")),
                        F.col("source").eqNullSafe(F.col("of")))
    for level in (1, 2):  # each level looks into the one range where the last one reached the target
        piece = F.floor(F.col("key") * RANGES ** level)
        sums = inside.groupBy("source", "rest", "before", piece.alias("range")).agg(F.sum("size").alias("words"))
        upto = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        edge = (sums.withColumn("upto", upto).where((F.col("upto") - F.col("words") < F.col("rest")) & (F.col("upto") >= F.col("rest")))
                .select(F.col("source").alias("of"), "range", "rest", (F.col("upto") - F.col("words")).alias("before")))
        edge = stored(spark, edge, "mix-edges")
        inside = keyed.join(edge, F.col("source").eqNullSafe(F.col("of")) & (piece == F.col("range")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    taken = F.col("before") + running - F.col("size") / 2 <= F.col("rest")
    last = (inside.withColumn("taken", taken).groupBy("source")
            .agg(F.max(F.when(F.col("taken"), F.col("key"))).alias("in_range"), F.min("key").alias("first_key")))
    # No document of the range fits: everything before the range is taken.
    last = last.select(F.col("source").alias("of"), F.coalesce("in_range", F.col("first_key") - 1e-15).alias("last_key"))
    return (planned.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "epochs",
                    F.coalesce("last_key", F.when(F.col("rest") > 0, 1.0).otherwise(-1.0)).alias("last_key")))


def mix_sources(spark: SparkSession, docs: DataFrame, weights=rotating_weights, max_epochs: int = 3) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, source and others, in ``row``) with its ``size`` in
    words, its source's ``source_size`` and ``target``, and the ``copies`` the mix takes.

    Texts without words have size 0 and no effect on the targets; a null source is a source
    of its own. Rows alike in doc_id and text are taken together.
    """
    plan = stored(spark, plan_mix(spark, docs, weights, max_epochs), "mix-plan")
    plan = plan.withColumnRenamed("source", "of")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    extra = (sampling_key(F.col("row.doc_id"), F.col("row.text")) <= F.col("last_key")).cast("bigint")
    return (rows.join(plan, F.col("row.source").eqNullSafe(F.col("of")))
            .select("row", n_words(F.col("row.text")).alias("size"), "source_size", "target",
                    (F.col("epochs") + extra).alias("copies")))


def mixed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    taken = mix_sources(spark, docs).where("copies > 0 and size > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
