"""Mix documents of many sources so that each source contributes its target number of words.

A source whose target is ``m`` times its size gives every document ``floor(m)`` certain whole
copies. The rest of the target is drawn without replacement by Pareto order sampling, with chances in
proportion to the documents' words, so that long documents, which hold more context, come first:
a document with inclusion probability p and uniform random number U ranks by
``(U / (1 - U)) / (p / (1 - p))`` and the lowest ranks are taken until the words are reached.
Documents so long that their chance would pass 1 are certain. Random numbers are a fixed function
of the document id and the seed, so a rerun takes the same documents.

The cut in each source is found from sums per rank bucket, then exactly inside the one bucket that
holds it, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sandgrid.session import materialise, table_path

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Weights that sources receive in turn, in order of their names.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the whole mix as a share of the words of all documents.
MIX_SHARE = 1.5
#: No source, and so no document, is repeated more often than this.
MAX_COPIES = 2
#: Rank buckets per source; only the bucket with the cut is sorted.
RANK_BUCKETS = 4096
#: Size classes per doubling, of which one document each may help to fill the words still missing.
FILLING_CLASSES = 4


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A join key that keeps the null source apart from every named one, the empty name included."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(
    totals: DataFrame,
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Target words per source from ``totals(source, source_size)``, one row per source.

    Sources in code-point order, null last, receive ``weights`` in turn and share ``share`` times
    all words by weight. A target stops at ``max_copies`` times its source's words; the excess is
    shared by weight among the others until none is above. Adds ``target`` (double).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * max_copies
    # Sources reach their limit in the order of limit per weight. ``level`` is what one unit of
    # weight receives when all sources before this one stand at their limit.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * share
    levels = (
        totals.withColumn("weight", turn.cast("double"))
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("budget", budget)
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onwards))
        .withColumn("full", F.col("level") >= F.col("full_at"))
        .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
    )
    target = F.when(F.col("full"), limit.cast("double")).otherwise(F.col("shared") * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _chance_per_word(open_rows: DataFrame) -> DataFrame:
    """``key`` and ``per_word``: with chances of ``min(1, per_word * size)`` a source is expected to give its ``missing`` words.

    Going down the sizes, those above are taken as certain, until the chances of the rest stay within 1.
    There is one row per source and distinct size.
    """
    sizes = open_rows.groupBy("key", "size").agg(F.count("*").alias("n"), F.first("missing").alias("missing"))
    down = Window.partitionBy("key").orderBy(F.col("size").desc())
    up = Window.partitionBy("key").orderBy("size")
    certain = F.coalesce(F.sum(F.col("n") * F.col("size")).over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    squares = F.sum(F.col("n") * F.col("size").cast("double") * F.col("size")).over(up.rowsBetween(Window.unboundedPreceding, 0))
    solved = sizes.withColumn("per_word", (F.col("missing") - certain) / squares)
    return solved.filter("per_word * size <= 1").groupBy("key").agg(F.max_by("per_word", "size").alias("per_word"))


def mix_sources(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words), ``targets`` has ``source``,
    ``source_size`` and ``target``. Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size). Whole documents are taken; the words still
    missing after the last one that fits are filled with shorter ones, of decreasing size. Documents
    without words are never copied; equal ids share their random number. An empty input gives an
    empty result.
    """
    sized = sized.select("doc_id", "source", "size")
    keyed_targets = targets.select(_source_key(F.col("source")).alias("key"), "source_size", "target")
    multiple = F.col("target") / F.col("source_size")
    rows = (
        sized.withColumn("key", _source_key(F.col("source")))
        .join(keyed_targets, "key")
        .withColumn("certain", F.when(F.col("source_size") > 0, F.floor(multiple)).otherwise(0).cast("long"))
        .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size"))
    )
    per_word = materialise(_chance_per_word(rows.filter("missing > 0 and size > 0")), "mix-chances")
    rows = rows.join(per_word, "key", "left").withColumn("chance", F.least(F.col("per_word") * F.col("size"), F.lit(1.0)))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    odds = (uniform / (1 - uniform)) * ((1 - F.col("chance")) / F.col("chance"))
    open_rows = (F.col("chance") > 0) & (F.col("size") > 0)
    # odds / (1 + odds) keeps the order of the ranks and lies between 0 and 1.
    ranked = rows.withColumn("rank", F.when(open_rows, odds / (1 + odds))).withColumn(
        "bucket", F.least(F.floor(F.col("rank") * RANK_BUCKETS), F.lit(RANK_BUCKETS - 1))
    )

    per_bucket = ranked.filter("rank is not null").groupBy("key", "bucket").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    running = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
    cut_bucket = materialise(
        per_bucket.withColumn("upto", running)
        .filter("upto > missing")
        .groupBy("key")
        .agg(F.min("bucket").alias("cut"), F.min_by(F.col("upto") - F.col("words"), "bucket").alias("below")),
        "mix-cut",
    )

    inside = ranked.join(cut_bucket, "key").filter("bucket = cut")
    so_far = F.col("below") + F.sum("size").over(Window.partitionBy("key").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    taken_inside = inside.withColumn("upto", so_far).filter("upto <= missing")
    last = taken_inside.groupBy("key").agg(F.max(F.struct("rank", "doc_id")).alias("last"), F.max("upto").alias("reached"))
    cuts = materialise(
        cut_bucket.join(last, "key", "left").select("key", "cut", "last", F.coalesce("reached", "below").alias("reached")), "mix-last"
    )

    below_cut = F.col("cut").isNull() | (F.col("bucket") < F.col("cut"))
    at_cut = (F.col("bucket") == F.col("cut")) & (F.struct("rank", "doc_id") <= F.col("last"))
    drawn = F.col("rank").isNotNull() & (below_cut | F.coalesce(at_cut, F.lit(False)))
    marked = ranked.join(cuts, "key", "left").withColumn("drawn", drawn)
    gap = F.col("missing") - F.col("reached")
    size_class = F.floor(F.log2("size") * FILLING_CLASSES)
    fillers = (
        marked.withColumn("gap", gap)
        .filter("rank is not null and not drawn and size <= gap")
        .groupBy("key", "gap", size_class.alias("class"))
        .agg(F.min(F.struct("rank", "doc_id", "size")).alias("filler"))
        .groupBy("key", "gap")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("filler.size")).alias("order"), "filler"))).alias("fillers"))
    )
    # From the longest down, each one that still fits.
    start = F.struct(F.col("gap").alias("gap"), F.slice("fillers", 1, 0).alias("chosen"))

    def fill(state: Column, next_one: Column) -> Column:
        size = next_one["filler"]["size"]
        more = F.struct((state["gap"] - size).alias("gap"), F.concat(state["chosen"], F.array(next_one)).alias("chosen"))
        return F.when(size <= state["gap"], more).otherwise(state)

    chosen = fillers.select("key", F.explode(F.aggregate("fillers", start, fill)["chosen"]).alias("c"))
    closing = materialise(chosen.select("key", F.col("c.filler.rank").alias("rank"), F.lit(True).alias("fills")).distinct(), "mix-closing")
    copies = F.col("certain") + (F.col("drawn") | (F.col("fills").isNotNull() & ~F.col("drawn"))).cast("long")
    return (
        marked.join(closing, ["key", "rank"], "left")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """:func:`mix_sources` over documents with ``doc_id``, ``source`` and ``text``, at the default targets."""
    sized = materialise(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sized, materialise(source_targets(totals), "mix-targets"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies and words that the mix of all ``documents`` takes from each document."""
    mixed = mix_documents(spark.read.parquet(table_path(source_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
