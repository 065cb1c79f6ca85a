"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Documents keep the rates closest
in (bounded) relative entropy to one copy each under the constraint that the
words of each length band of a source, bands being powers of two, come to the
band's share of the target, so that a mix keeps each source's length profile.
The solution is an exponentially tilted rate

    rate(x) = M * exp(t * x / m) / (M - 1 + exp(t * x / m))

of a document of x words in a band of mean m, where M is the largest number
of copies.  The multipliers t solve a convex dual, one Newton step being one
aggregate over counts by source and length.  Rates then become whole copies:
cumulative rounding over lengths, a correction with ever shorter documents,
and a cut on a hash of doc_id that decides which documents of equal length
get the odd copy.  Everything after the count works on (source, length) rows,
so a source with a large share of all documents is summed before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.llm.staging import Staged, staged

#: Documents of one source and length are told apart by so many hash slices.
SLICES = 512
#: A table of rates is broadcast up to this many rows (some 30 bytes each).
BROADCAST_ROWS = 500_000
MAX_STEPS = 60
TOLERANCE = 1e-6


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, target) from rows (source, source_size).

    Sources in code point order, null last, take `weights` in turn.  They
    share the total by weight; no target exceeds `max_repeats` times its
    source, and what is cut off goes to the others by weight.  The targets
    are least(cap, level * weight) for the one level that uses the total.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    caps = sizes.select(
        "source", "source_size",
        (F.col("source_size") * F.lit(float(max_repeats))).alias("cap"),
        F.element_at(listed, (F.row_number().over(order) - 1) % len(weights) + 1).alias("weight"),
    )
    filled = Window.orderBy(F.expr("cap / weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = caps.select(
        "*",
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
         / F.sum("weight").over(onward)).alias("level"),
    )
    # Of sources that are full at the same level, the first one in the order knows the right level: the highest.
    reached = F.min(F.expr("CASE WHEN level <= cap / weight THEN struct(cap / weight AS at, -level AS level) END"))
    return levels.select(
        "source", "source_size", "cap", "weight", (-reached.over(everything)["level"]).alias("level")
    ).selectExpr("source", "source_size", "least(cap, coalesce(level * weight, cap)) AS target")


def _newton_step(lengths: DataFrame, tilts: DataFrame, most: int) -> DataFrame:
    """Tilts (source_id, band, mean, goal, tilt, miss) after one Newton step of the dual."""
    rate = f"{most} / (1 + {most - 1} * exp(-tilt * size / mean))"
    return (
        lengths.join(tilts.drop("miss"), ["source_id", "band"])
        .withColumn("rate", F.expr(rate))
        .groupBy("source_id", "band", "mean", "goal", "tilt")
        .agg(
            F.expr("sum(n * size * rate)").alias("words"),
            F.expr(f"sum(n * size * size / mean * rate * (1 - rate / {most}))").alias("slope"),
        )
        .selectExpr(
            "source_id", "band", "mean", "goal",
            "tilt - CASE WHEN slope > 0 THEN (words - goal) / slope ELSE 0 END AS tilt",
            "abs(words - goal) / goal AS miss",
        )
    )


def _tilted_rates(lengths: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(source_id, size, n, rate): the balanced rate of each length of a source."""
    # A source without words has no lengths and needs no share.
    share = targets.where("source_size > 0").selectExpr("source_id", "target / source_size AS share")
    bands = (
        lengths.groupBy("source_id", "band")
        .agg(F.expr("sum(n * size)").alias("words"), F.expr("sum(n * size) / sum(n)").alias("mean"))
        .join(share, "source_id")
    )
    inside = bands.where(f"share > 0 AND share < {most} * (1 - 1e-9)").selectExpr(
        # Half of the largest rate is the dual's inflection: Newton steps from there never overshoot.
        "source_id", "band", "mean", "words * share AS goal", f"ln({most - 1}D) AS tilt", "1D AS miss"
    )
    tilts = Staged(inside, "tilts")
    for _ in range(MAX_STEPS // 4):
        step = tilts.df
        for _ in range(4):
            step = _newton_step(lengths, step, most)
        done = tilts
        tilts = Staged(step, "tilts")
        done.drop()
        if (tilts.df.agg(F.max("miss")).first()[0] or 0) < TOLERANCE:
            break
    return (
        lengths.join(share, "source_id")
        .join(tilts.df.select("source_id", "band", "mean", "tilt"), ["source_id", "band"], "left")
        .selectExpr(
            "source_id", "size", "n",
            f"CASE WHEN tilt IS NOT NULL THEN {most} / (1 + {most - 1} * exp(-tilt * size / mean))"
            f" WHEN share > 0 THEN {most}D ELSE 0D END AS rate",
        )
    )


def _whole_copies(rates: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(source_id, size, n, copies): whole copies for all documents of a length together."""
    upto = Window.partitionBy("source_id").orderBy(F.desc("size"))
    rounded = rates.withColumn("due", F.sum(F.expr("n * rate")).over(upto)).selectExpr(
        "source_id", "size", "n",
        f"greatest(0, least({most} * n, floor(due + 0.5) - floor(due - n * rate + 0.5))) AS copies",
    )
    # Per band, the length with most room stands for the band; longer ones correct the rest first.
    room = rounded.groupBy("source_id", F.expr("floor(log2(size))").alias("band")).agg(
        F.sum(F.expr("size * copies")).alias("words"),
        F.max(F.expr(f"struct(n, size, copies AS down, {most} * n - copies AS up)")).alias("pick"),
    )
    fixes = (
        room.groupBy("source_id")
        .agg(F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("band", "pick")), False).alias("bands"))
        .join(targets.select("source_id", "target"), "source_id")
        .selectExpr(
            "source_id",
            """inline(aggregate(bands,
                 named_struct('rest', target - words, 'fixes', cast(array() AS array<struct<size: bigint, fix: bigint>>)),
                 (s, b) -> named_struct(
                   'rest', s.rest - b.pick.size * greatest(-b.pick.down, least(b.pick.up, cast(round(s.rest / b.pick.size) AS bigint))),
                   'fixes', concat(s.fixes, array(named_struct('size', b.pick.size, 'fix',
                     greatest(-b.pick.down, least(b.pick.up, cast(round(s.rest / b.pick.size) AS bigint))))))),
                 s -> s.fixes))""",
        )
    )
    return rounded.join(fixes, ["source_id", "size"], "left").selectExpr(
        "source_id", "size", "n", "copies + coalesce(fix, 0) AS copies"
    )


def copy_table(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, size, source_size, target, base, cut): how often to take documents.

    `sizes` has rows (doc_id, source, size).  A document is taken `base`
    times, once more if its `hash_slice` is below `cut`.  No document is taken
    more than `max_repeats` times; documents without words get base 1 and move
    no total.  An empty input gives an empty table.
    """
    if max_repeats < 2:
        raise ValueError("max_repeats must be at least 2")
    counts = staged(
        sizes.select("source", "size", hash_slice().alias("slice")).groupBy("source", "size", "slice").agg(
            F.count("*").alias("n")
        ),
        "sizes",
    )
    totals = counts.groupBy("source").agg(F.expr("sum(n * size)").alias("source_size"))
    targets = staged(
        source_targets(totals, weights, max_repeats).withColumn("source_id", source_id()), "targets"
    )
    sliced = counts.where("size > 0").select(source_id().alias("source_id"), "size", "slice", "n")
    lengths = staged(
        sliced.groupBy("source_id", "size").agg(F.sum("n").alias("n")).withColumn("band", F.expr("floor(log2(size))")),
        "lengths",
    )
    copies = _whole_copies(_tilted_rates(lengths, targets, max_repeats), targets, max_repeats).selectExpr(
        "source_id", "size", "copies div n AS base", "copies % n AS extra"
    )
    upto = Window.partitionBy("source_id", "size").orderBy("slice")
    cuts = (
        sliced.withColumn("upto", F.sum("n").over(upto))
        .join(copies, ["source_id", "size"])
        .groupBy("source_id", "size", "base")
        .agg(F.coalesce(F.max(F.expr("CASE WHEN upto <= extra THEN slice + 1 END")), F.lit(0)).alias("cut"))
    )
    empty = counts.where("size = 0").select(
        source_id().alias("source_id"), "size", F.lit(1).cast("long").alias("base"), F.lit(0).cast("long").alias("cut")
    ).distinct()
    return staged(
        cuts.unionByName(empty).join(targets, "source_id").select(
            "source", "source_id", "size", "source_size", "target", "base", "cut"
        ),
        "copies",
    )


def source_id() -> Column:
    """Join key of a source: like the name, but never null."""
    return F.expr("CASE WHEN source IS NULL THEN '0' ELSE concat('1', source) END")


def hash_slice() -> Column:
    return F.expr(f"pmod(xxhash64(doc_id), {SLICES})")


def with_copies(docs: DataFrame, table: DataFrame) -> DataFrame:
    """`docs` (doc_id, source, size, ...) with `copies`, `source_size` and `target` from `copy_table`.

    The table has one row per source and length; it is broadcast after its
    rows are counted, and joined by a shuffle beyond BROADCAST_ROWS.
    """
    rates = table.drop("source")
    if rates.count() <= BROADCAST_ROWS:
        rates = F.broadcast(rates)
    return (
        docs.withColumn("source_id", source_id())
        .join(rates, ["source_id", "size"])
        .withColumn("copies", F.col("base") + (hash_slice() < F.col("cut")).cast("int"))
        .drop("source_id", "base", "cut")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Rows of `docs` (doc_id, text, source and any others), each repeated as often as the mix takes it.

    Null texts and texts without words have no size, are taken once and count
    for nothing.  Null sources are one source, the last.  Rows with equal
    doc_id, source and size are taken equally often.
    """
    columns = docs.columns
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), "doc_id", "source",
                        word_count().alias("size"))
    table = copy_table(sized.select("doc_id", "source", "size"), weights, max_repeats)
    return (
        with_copies(sized, table)
        .where("copies > 0")
        .select("doc", F.expr("explode(sequence(1, cast(copies AS int)))").alias("copy"))
        .select("doc.*")
    )


def mixed_words(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per document what a mix takes of it: (doc_id, source, size, source_size, target, copies, taken)."""
    sizes = staged(docs.select("doc_id", "source", word_count().alias("size")), "documents")
    return with_copies(sizes, copy_table(sizes, weights, max_repeats)).selectExpr(
        "doc_id", "source", "size", "source_size", "target", "copies", "copies * size AS taken"
    )
