"""Mix sources to target weights by Sainte-Laguë apportionment of equal token blocks.

Every source's documents stand in one seeded order and form a stream of words that
starts again at its end. The mix is made of shards with the same number of equal blocks.
The blocks of a shard go to the sources by highest quotients ``target / (2k - 1)``, and
each source's quota is taken from its stream. A source therefore needs only one cut: how
often its stream is used in full, and where the last pass ends. That cut is found from
sums over hash ranges, so no source, however large, is sorted or gathered in one task,
and applying it to the documents is one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SHARDS = 8
BLOCK_WORDS = 16
RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row per source with ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share the sum of
    all sizes by them. A target above ``repeats`` times its source's size stops there and
    the excess is shared again: sources are settled in order of size per weight, so the
    common level of the unsettled ones follows from running sums. The windows here hold
    one row per source.
    """
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (n % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(repeats)
    fill = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    rows = (
        sizes.withColumn("weight", w).withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("level", (total - F.coalesce(F.sum("cap").over(fill), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fill), F.lit(0.0))))
        .withColumn("full", F.col("ratio") <= F.col("level"))
    )
    free = F.min(F.when(~F.col("full"), F.struct("ratio", F.col("source").isNull(), "source", "level"))).over(everything)
    return rows.select("source", "source_size",
                       F.when(F.col("full"), F.col("cap")).otherwise(free["level"] * F.col("weight")).alias("target"))


def shard_quotas(targets: DataFrame, shards: int = SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``quota``: the blocks each source gives to every shard.

    A shard has ``round(sum of targets / shards / block_words)`` blocks. They go to the
    highest quotients ``target / (2k - 1)``. All but the last few are certain: a source
    surely keeps its share in blocks less its part of the rounding, so only quotients
    around that share are ranked, a few for each source on average.
    """
    everything = Window.partitionBy()
    total = F.sum("target").over(everything)
    count = F.count(F.lit(1)).over(everything)
    share = F.col("target") / F.greatest(total, F.lit(1e-9))
    spread = F.ceil(share * count) + 1
    base = targets.withColumn("blocks", F.round(total / shards / block_words)).withColumn(
        "ideal", F.round(share * F.col("blocks")).cast("long")).withColumn("spread", spread).withColumn(
        "sure", F.greatest(F.col("ideal") - F.col("spread"), F.lit(0)))
    open_blocks = F.col("blocks") - F.sum("sure").over(everything)
    seats = base.withColumn("open", open_blocks).where(F.col("target") > 0).select(
        "source", "target", "open",
        F.explode(F.sequence(F.col("sure") + 1, F.col("ideal") + F.col("spread"))).alias("k"))
    order = Window.orderBy((F.col("target") / (2 * F.col("k") - 1)).desc(), F.col("source").asc_nulls_last(), "k")
    won = seats.withColumn("place", F.row_number().over(order)).where("place <= open").groupBy("source").agg(
        F.count(F.lit(1)).alias("won")).withColumnRenamed("source", "_won_source")
    return base.join(won, F.col("source").eqNullSafe(F.col("_won_source")), "left").select(
        "source", "source_size", "target", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def stream_key(seed: int) -> Column:
    """Place of a document in its source's stream: a seeded hash of the whole row."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"), F.col("text"))


def _range_of(key: Column) -> Column:
    return F.shiftrightunsigned(key, 48)


def mix_plan(sized: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS,
             shards: int = SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per source: size, target, block quota, full passes and where the last pass ends.

    ``sized`` has ``source, size, place`` (see `stream_key`). Columns ``cut_range``,
    ``cut_place`` say where the last pass stops: documents before take part, the ones at
    ``cut_place`` give ``cut_words`` of their ``cut_size`` words. A first sum over hash
    ranges finds the range of the cut, and only that range's documents are ordered.
    """
    ranges = store(sized.groupBy("source", _range_of(F.col("place")).alias("range")).agg(
        F.sum("size").alias("words")), "mix-ranges")
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    quotas = shard_quotas(source_targets(sources, weights, repeats), shards, block_words)
    wanted = F.least(F.col("quota") * shards * block_words, F.col("source_size") * repeats)
    plan = store(quotas.withColumn("wanted", wanted.cast("long")).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("wanted") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("wanted") - F.col("passes") * F.col("source_size")), "mix-quotas")

    def first_past(rows: DataFrame, keys: list[str], by: str, start: Column) -> DataFrame:
        """The first row of each source at which the running words pass ``rest``."""
        run = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        before = start + F.coalesce(F.sum("words").over(run), F.lit(0))
        return rows.withColumn("before", before).where(
            (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))

    rest = plan.select(F.col("source").alias("_s"), "rest")
    cut_range = store(first_past(
        ranges.join(rest, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), ["source"], "range", F.lit(0)
    ).select(F.col("source").alias("_s"), F.col("range").alias("cut_range"), "before", "rest"), "mix-cut-ranges")
    in_range = sized.join(cut_range, F.col("source").eqNullSafe(F.col("_s")) & (
        _range_of(F.col("place")) == F.col("cut_range"))).groupBy(
        "source", "cut_range", "place", "rest", F.col("before").alias("start")).agg(F.sum("size").alias("words"))
    cuts = first_past(in_range, ["source"], "place", F.col("start")).select(
        F.col("source").alias("_s"), "cut_range", F.col("place").alias("cut_place"),
        (F.col("rest") - F.col("before")).alias("cut_words"), F.col("words").alias("cut_size"))
    return store(plan.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "rest"), "mix-plan")


def take_words(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size, target, taken`` to rows with ``source, size, place``.

    ``taken`` counts repeats: full passes, and the last pass up to its cut.
    """
    rows = docs.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    range_ = _range_of(F.col("place"))
    before = (range_ < F.col("cut_range")) | ((range_ == F.col("cut_range")) & (F.col("place") < F.col("cut_place")))
    last = F.when(before, F.col("size")).when(
        F.col("place") == F.col("cut_place"), F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size"))).otherwise(0)
    taken = F.col("passes") * F.col("size") + F.coalesce(last, F.lit(0))
    return rows.withColumn("taken", taken.cast("long")).drop(
        "_s", "quota", "wanted", "passes", "cut_range", "cut_place", "cut_words", "cut_size")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), stream_key(seed).alias("place"))


def mixed_words(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document.

    NULL texts have no words and give none; NULL is a source of its own. Equal rows share
    a cut in equal parts. Other columns are ignored; an empty table gives an empty result.
    Options are those of `mix_plan`.
    """
    sized = store(_sized(docs, seed), "mix-sizes")
    return take_words(sized, mix_plan(sized, seed, **options)).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, columns unchanged.

    The one document at a source's cut stays if at least half of it is taken. Documents
    without words are in no mix.
    """
    sized = store(_sized(docs, seed), "mix-sizes")
    plan = mix_plan(sized, seed, **options)
    row = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"),
                      stream_key(seed).alias("place"))
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return take_words(row, plan).withColumn("times", times).where("times > 0").select(
        F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")
