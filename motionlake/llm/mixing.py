"""Mix text sources to target weights with a low-discrepancy schedule of blocks.

Sizes are counted in words. Targets share out the corpus by weight; a source
gives at most ``MAX_EPOCHS`` times its own words, and what it cannot give is
shared among the others by weight. Each source's documents, in hashed order,
form one stream of words that is cut into blocks of equal length. Golden-ratio
points on [0, 1) fall on the sources in proportion to their targets, so any
stretch of the schedule is mixed nearly to the weights; the k-th slot of a
source takes its k-th block, again from the first block once all are used, and
its last slot stops at the target. Where the points give a source fewer slots
than it needs, the rest follow at the end of the schedule. Every row tells which
of its words stand in which slot, so the corpus can be put in the mixed order.

A null text has no words and is never taken. A null source is a source of its
own and comes last. Reruns agree: order depends on the rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.scratch import stored, written

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Longest block, and the least number of blocks in the smallest share.
BLOCK_WORDS = 16_384
BLOCKS_IN_SHARE = 16
#: Most slots that one row is exploded to at once.
STRETCH = 65_536
GOLDEN_RATIO = 0.6180339887498949

_WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text: runs of anything but the six ASCII white-space characters."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: str, into: str) -> DataFrame:
    """Sum of ``value`` over the group's rows before each row, by ``bucket`` and then ``order``.

    Only one bucket's rows are sorted together and only bucket sums are added
    up per group, so a group of any size stays divided. Keys are never null.
    """
    upto = Window.unboundedPreceding
    sums = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(upto, -1)
    offsets = written(sums.select(*group, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(upto, -1)
    placed = rows.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(offsets, [*group, bucket]).withColumn(into, F.col("_offset") + F.col("_within")).drop("_offset", "_within")


def _numbered(sources: DataFrame) -> DataFrame:
    """Sources numbered from 0 in code-point order, null last, in column ``sid``; ranges are sorted apart."""
    order, row = F.col("source").asc_nulls_last(), F.monotonically_increasing_id()
    parts = written(
        sources.repartitionByRange(order).sortWithinPartitions(order)
        .withColumn("_part", F.shiftright(row, 33)).withColumn("_at", row.bitwiseAND(F.lit((1 << 33) - 1)))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return parts.join(offsets, "_part").withColumn("sid", F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> tuple[DataFrame, float]:
    """``(source, source_size, sid, weight, target)`` and the words that one unit of weight receives.

    The common level rises until the targets, each stopped at ``max_epochs``
    times its source, add up to all words; every step reads one row of sums.
    """
    share = F.array(*map(F.lit, map(float, weights)))[(F.col("sid") % len(weights)).cast("int")]
    weighted = written(_numbered(sources).withColumn("weight", share))
    most, level = F.lit(float(max_epochs)) * F.col("source_size"), 0.0
    while True:
        above = F.col("weight") * level > most
        total, stopped, free = weighted.agg(
            F.sum("source_size"), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        higher = ((total or 0) - (stopped or 0.0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            return weighted.withColumn("target", F.least(F.col("weight") * level, most)), level
        level = higher


def _each(rows: DataFrame, low: str | Column, high: Column, into: str) -> DataFrame:
    """``rows`` once for every number from ``low`` to ``high``, which are made in stretches spread over all tasks."""
    stretches = rows.withColumns({"_high": high, "_from": F.explode(F.sequence(low, high, F.lit(STRETCH)))}).repartition("sid", "_from")
    last = F.least("_high", F.col("_from") + F.lit(STRETCH - 1))
    return stretches.withColumn(into, F.explode(F.sequence("_from", last))).drop("_high", "_from")


def schedule(needs: DataFrame) -> DataFrame:
    """``(slot, sid, rank)``: each golden-ratio point takes the source whose part of [0, 1) holds it.

    ``needs`` has ``sid`` and ``slots``, the number of blocks the source gives.
    """
    spark = needs.sparkSession
    needs = needs.where("slots > 0").withColumn("_all", F.lit(0)).withColumn("_chunk", F.floor(F.col("sid") / 4096))
    parts = written(running_total(needs, ["_all"], "_chunk", ["sid"], "slots", "first").select("sid", "slots", "first"))
    total = parts.agg(F.sum("slots")).first()[0] or 0
    place = F.pmod(F.col("id") * F.lit(GOLDEN_RATIO), F.lit(1.0)) * total
    # Each source owns ``slots`` whole steps out of ``total``, so a point finds its source by an equal step.
    points = spark.range(total).select(F.col("id").alias("slot"), F.floor(place).alias("step"))
    steps = _each(parts, "first", F.col("first") + F.col("slots") - 1, "step").select("sid", "step")
    hits = written(points.join(steps, "step").select("slot", "sid", F.floor(F.col("slot") / 65_536).alias("_chunk"), F.lit(1).alias("_one")))
    ranked = running_total(hits, ["sid"], "_chunk", ["slot"], "_one", "rank").select("slot", "sid", "rank")
    given = hits.groupBy("sid").agg(F.count(F.lit(1)).alias("given"))
    short = parts.join(given, "sid", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
    short = short.withColumns({"_all": F.lit(0), "_chunk": F.floor(F.col("sid") / 4096), "_lacks": F.col("slots") - F.col("given")})
    short = running_total(written(short), ["_all"], "_chunk", ["sid"], "_lacks", "_before")
    late = _each(short, "given", F.col("slots") - 1, "rank")
    late = late.select((F.lit(total) + F.col("_before") + F.col("rank") - F.col("given")).alias("slot"), "sid", "rank")
    return ranked.unionByName(late)


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """What the mix takes of each row: ``doc_id, text_hash, size, source, source_size, target, taken, parts``.

    ``text_hash`` tells rows of one ``doc_id`` apart. A row's words are taken
    from its start, so ``taken`` is some whole turns and at most one beginning.
    ``parts`` are its words in mixed order: ``n`` words from word ``first`` (from 0)
    stand in ``slot``, after the ``at`` words that the slot begins with.
    """
    sized = written(
        documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    )
    shares, level = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    shares = written(shares.withColumn("words", F.round("target").cast("long")))
    block = int(min(BLOCK_WORDS, max(1, level // BLOCKS_IN_SHARE)))

    known = shares.select(F.col("source").alias("_source"), "sid", "source_size", "target")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = F.xxhash64("doc_id", "text_hash")
    buckets = max(1, sized.count() // 20_000)
    rows = rows.withColumn("_order", order).withColumn("_bucket", F.pmod(F.shiftright("_order", 20), F.lit(buckets)))
    placed = written(running_total(rows, ["sid"], "_bucket", ["_order", "doc_id", "text_hash", "size"], "size", "start"))

    # Where a slot's block begins in the repeated stream tells how much of it the source still owes.
    blocks = F.ceil(F.col("source_size") / block)
    begins = F.floor(F.col("rank") / blocks) * F.col("source_size") + F.col("rank") % blocks * block
    length = F.least(F.lit(block), F.col("source_size") - F.col("rank") % blocks * block)
    turns = F.floor(F.col("words") / F.col("source_size"))
    needed = turns * blocks + F.ceil((F.col("words") - turns * F.col("source_size")) / block)
    slots = schedule(shares.where("words > 0").select("sid", needed.alias("slots"))).join(shares.select("sid", "source_size", "words"), "sid")
    slots = slots.select("slot", "sid", (F.col("rank") % blocks).alias("block"), F.least(F.col("words") - begins, length).alias("used")).where("used > 0")
    ends = F.col("start") + F.col("size") - 1
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(ends / block))))
    low = F.greatest(F.col("start") - F.col("block") * block, F.lit(0))
    high = F.least(ends + 1 - F.col("block") * block, F.col("used"))
    part = F.struct("slot", low.alias("at"), (F.col("block") * block + low - F.col("start")).alias("first"), (high - low).alias("n"))
    row = ["doc_id", "text_hash", "size", "source", "source_size", "target"]
    full = pieces.join(written(slots), ["sid", "block"], "left").groupBy(*row, "start").agg(
        F.array_sort(F.collect_list(F.when(F.col("slot").isNotNull() & (high > low), part))).alias("parts")
    )
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n"])
    full = full.select(*row, taken.alias("taken"), "parts")
    return full.unionByName(placed.where("size = 0").select(*row, F.lit(0).cast("long").alias("taken"), F.array().cast(full.schema["parts"].dataType).alias("parts")))


def repeat_as_taken(documents: DataFrame, **options) -> DataFrame:
    """Each document as often as the mix takes it, in mixed order, its last turn cut where its source reaches the target.

    A turn stands where its first word does.

    Rows alike in ``doc_id``, ``source`` and text are taken together, as one of
    them. ``n_chars`` follows the cut.
    """
    key = ["doc_id", "source", "text_hash"]
    # Written once: a second count of the rows could number them otherwise.
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()))
    taken = mix(documents, **options).where("taken > 0").groupBy(*key, "size").agg(
        F.sum("taken").alias("_taken"), F.flatten(F.collect_list(F.filter("parts", lambda p: p["first"] == 0))).alias("_begins")
    )
    taken = taken.select(F.struct(*key).alias("_key"), "size", "_taken", F.array_sort("_begins").alias("_begins"))
    firsts = rows.select(F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("_own"), "_row")
    firsts = firsts.groupBy("_own").agg(F.min("_row").alias("_row"))
    used = firsts.join(taken, F.col("_own").eqNullSafe(F.col("_key"))).select(
        "_row", "_begins", F.floor(F.col("_taken") / F.col("size")).alias("_turns"), (F.col("_taken") % F.col("size")).alias("_rest")
    )
    repeated = rows.join(written(used), "_row").select("*", F.posexplode("_begins").alias("_turn", "_begin"))
    with_gaps = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    beginning = F.array_join(F.slice(with_gaps, F.lit(1), F.col("_rest").cast("int")), "")
    is_cut = F.col("_turn") >= F.col("_turns")
    out = repeated.withColumn("text", F.when(is_cut, beginning).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(is_cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.orderBy("_begin.slot", "_begin.at").select(*documents.columns)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a 5 : 2 : 1 mix takes of each row of the ``documents`` table, and where they stand in it."""
    mixed = mix(spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "parts")
