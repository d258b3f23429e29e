"""Mix the documents of several sources to target shares by a low-discrepancy schedule.

Each source gets a target number of words from its weight; no target passes a set multiple of
its source's words, and what that cuts off is shared out again by weight.  A source's
documents are shuffled (by hash, so reruns agree), laid end to end and cut into blocks of
equally many words.  Golden-ratio points, mapped through the cumulative shares of the
sources, then give every slot of the mix a source; the k-th slot of a source takes its k-th
block, starting over when all are used.  Any stretch of the mix so holds the sources close to
their shares.

Positions along a source come from running sums in two steps, within buckets of about
BUCKET_ROWS documents and over the buckets, so no task handles a whole source.

Defined results: null and blank texts have no words and are taken no times; a null source is
a source of its own, after the others; repeated rows count as documents of their own; an
empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm.expressions import words
from churnkit.session import work_dir

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
GOLDEN = 0.6180339887498949
# A source is cut into this many blocks, unless they would be longer than MAX_BLOCK words.
SOURCE_BLOCKS = 512
MAX_BLOCK = 4096
BUCKET_ROWS = 1024
# Cells of [0, 1) through which points find their source by an equality join.
CELLS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source with its number ``sid``, words, documents, target and block plan.

    ``sizes`` has columns source and size.  Sources in code-point order, null last, take the
    weights in turn.  Sources are filled in the order in which they reach their limit, so one
    pass over them finds the common level per weight at which the targets add up to the total.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                            F.count("*").alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("sid") % len(weights)).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "sid")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ranked = (by_source.withColumn("sid", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("level", left / F.sum("weight").over(after))
              .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight")))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "sid", "level"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK), F.ceil(F.col("source_size") / SOURCE_BLOCKS)))
    return (ranked.withColumn("target", F.when(F.col("full"), F.col("limit"))
                              .otherwise(level["level"] * F.col("weight")))
            .withColumn("block", block.cast("long"))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
            .withColumn("quota", F.least(F.round(F.col("target") / F.col("block")),
                                         F.col("blocks") * int(max_repeats)).cast("long"))
            .select("source", "sid", "docs", "source_size", "target", "block", "blocks", "quota"))


def running_position(df: DataFrame, bucket: str, order: Sequence[Column | str], weight: Column,
                     name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the earlier rows of the same ``sid``.

    Rows are ordered by ``bucket`` and within it by ``order``.
    """
    within = Window.partitionBy("sid", bucket).orderBy(*order)
    starts = df.groupBy("sid", bucket).agg(F.sum(weight).alias("_own")).select(
        "sid", bucket, (F.sum("_own").over(Window.partitionBy("sid").orderBy(bucket)) - F.col("_own"))
        .alias("_start"))
    local = F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - weight
    return (df.withColumn("_local", local).join(starts, ["sid", bucket])
            .withColumn(name, F.col("_start") + F.col("_local")).drop("_start", "_local", bucket))


def lay_out(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Give each document (columns source, size, doc_id) its word position ``at`` in its source."""
    plan = targets.withColumnRenamed("source", "_source")
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    buckets = F.ceil(F.col("docs") / BUCKET_ROWS)
    placed = (docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_key", shuffled)
              .withColumn("_bucket", F.floor(F.shiftrightunsigned("_key", 33) / float(1 << 31) * buckets)))
    return running_position(placed, "_bucket", ["_key", "doc_id", "size"], F.col("size"), "at").drop("_key")


def schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: slot, sid, the ``nth`` block of the source it takes, and in which ``pass``.

    A source whose points fall short of its quota by a few takes the rest in closing slots.
    """
    everything = Window.partitionBy()
    so_far = F.sum("quota").over(Window.orderBy("sid"))
    total = F.sum("quota").over(everything)
    shares = targets.where("quota > 0").select(
        "sid", "quota", "blocks", total.alias("slots"),
        ((so_far - F.col("quota")) / total).alias("low"), (so_far / total).alias("high"))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    spark = targets.sparkSession
    chunks = shares.agg(F.max("slots").alias("n")).where("n > 0").select(
        "n", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / BUCKET_ROWS))).alias("chunk"))
    points = (chunks.repartition(spark.sparkContext.defaultParallelism, "chunk")
              .select("n", "chunk", F.explode(F.sequence(F.lit(0), F.lit(BUCKET_ROWS - 1))).alias("i"))
              .withColumn("slot", F.col("chunk") * BUCKET_ROWS + F.col("i")).where("slot < n")
              .withColumn("point", F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(cells, "cell").where("point >= low and point < high")
             .select("slot", "sid", "quota", "blocks", "chunk"))
    ranked = running_position(drawn, "chunk", ["slot"], F.lit(1), "k").where("k < quota")
    counts = ranked.groupBy("sid").agg(F.count("*").alias("drawn"))
    rest = (shares.join(counts, "sid", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
            .where("drawn < quota")
            .select((F.col("slots") + F.col("sid")).alias("slot"), "sid", "blocks",
                    F.explode(F.sequence(F.col("drawn"), F.col("quota") - 1)).alias("k")))
    return ranked.select("slot", "sid", "blocks", "k").unionByName(rest).select(
        "slot", "sid", (F.col("k") % F.col("blocks")).alias("nth"), F.floor(F.col("k") / F.col("blocks")).alias("pass"))


def mix_sizes(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
              max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Words the mix takes from each document, repeats counted.

    ``docs`` has columns doc_id, source and size; the result adds source_size, target and taken.
    """
    targets = source_targets(docs, weights, total_share, max_repeats).checkpoint()
    placed = lay_out(docs, targets, seed)
    block = F.col("block")
    pieces = placed.withColumn("nth", F.explode(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block)))
        .otherwise(F.array(F.lit(-1).cast("long")))))
    times = schedule(targets).groupBy("sid", "nth").agg(F.count("*").alias("times"))
    overlap = (F.least(F.col("at") + F.col("size"), (F.col("nth") + 1) * block)
               - F.greatest(F.col("at"), F.col("nth") * block))
    # Equal rows without words stand at one position, so they are counted and repeated.
    first = F.col("nth") == F.greatest(F.floor(F.col("at") / block), F.lit(0))
    return (pieces.join(times, ["sid", "nth"], "left")
            .groupBy("doc_id", "source", "size", "source_size", "target", "at")
            .agg(F.coalesce(F.sum(F.when(F.col("nth") >= 0, overlap * F.col("times"))), F.lit(0)).alias("taken"),
                 F.greatest(F.count_if(F.col("nth") < 0), F.count_if(first & (F.col("size") > 0))).alias("_rows"))
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                  max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed documents in the order of the mix: a row for each time it takes a document.

    A document stands at the slot that takes the block in which it begins.
    The k-th slot of a source takes its k-th block, so a source is taken from its start, over
    and over, up to its quota; the document at which the quota ends is taken whole if at least
    half of it lies before the end, and else not.  Columns may have any names.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source",
                        F.size(words(F.col("text"))).cast("long").alias("size"))
    targets = source_targets(sized, weights, total_share, max_repeats).checkpoint()
    placed = lay_out(sized, targets, seed)
    full = F.floor(F.col("quota") / F.col("blocks"))
    end = (F.col("quota") % F.col("blocks")) * F.col("block")
    passes = full + F.when(2 * F.col("at") + F.col("size") <= 2 * end, 1).otherwise(0)
    slots = schedule(targets).select("slot", F.col("sid").alias("_sid"), "nth", "pass")
    taken = placed.where("size > 0").withColumn("passes", passes).where("passes > 0") \
        .withColumn("_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)))
    begins = ((F.col("sid") == F.col("_sid")) & (F.col("_pass") == F.col("pass"))
              & (F.floor(F.col("at") / F.col("block")) == F.col("nth")))
    return taken.join(slots, begins).orderBy("slot", "at", "doc_id").select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``, with its source's target."""
    work_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    return mix_sizes(docs).select("doc_id", "size", "source_size", "target", "taken")
