"""Mix sources to target weights.

Every source's documents are dealt by a keyed hash into blocks of about equal
size. A source whose target exceeds its size is read several times; the last
time round, whole blocks are taken until the target is met, and the last
document is cut to fit. A splitting tree then deals exact numbers of each
source's blocks to the output shards: at each node the two halves draw their
blocks without replacement (multivariate hypergeometric), so every shard holds
an honest random share of the mix. Each shard is shuffled on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.llm.text import SPACE, WORD
from honeyflow.session import materialize
from honeyflow.sources.tables import read_table

WEIGHTS = (1, 2, 3)  # for the sources in order, repeating
MOST_REPEATS = 3
BLOCK_WORDS = 100_000
SHARD_BLOCKS = 50
SEED = 20_240_607
ADDED = ("size", "source_size", "target", "draws")  # columns of the plan


def targets(sizes: dict, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> dict:
    """Words to take of each source: all sources' words, shared by weight.

    ``sizes`` maps sources, in the order in which they take ``weights``, to
    their words. A target stops at ``most`` times its source's size; what is
    left over is shared again by weight until no target is above that.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    left, free, out = float(sum(sizes.values())), set(sizes), {}
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if each * weight[s] > most * sizes[s]}
        for s in full or free:
            out[s] = float(most * sizes[s]) if full else each * weight[s]
        left -= sum(out[s] for s in full)
        free = free - full if full else set()
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` blocks of each source to ``shards`` of equal size; one row per shard.

    Rows sum to the shards' sizes and columns to the quotas, exactly.
    """
    out = np.zeros((shards, len(quotas)), np.int64)
    ends = np.linspace(0, quotas.sum(), shards + 1).round().astype(np.int64)
    nodes = [(0, shards, quotas.astype(np.int64))]
    while nodes:
        at, to, own = nodes.pop()
        if to - at == 1:
            out[at] = own
            continue
        mid = (at + to) // 2
        left = np.zeros_like(own)
        need, rest = int(ends[mid] - ends[at]), int(own.sum())
        for i, n in enumerate(own.tolist()):  # one source after the other: each a hypergeometric draw
            rest -= n
            left[i] = _draw(rng, n, rest, need)
            need -= int(left[i])
        nodes += [(at, mid, left), (mid, to, own - left)]
    return out


def _draw(rng: np.random.Generator, good: int, bad: int, need: int) -> int:
    if not need or not good:
        return 0
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, need))
    share = good / (good + bad)  # numpy's limit; the normal limit is exact to less than a block here
    wide = np.sqrt(need * share * (1 - share) * (good + bad - need) / (good + bad - 1))
    return int(np.clip(round(rng.normal(need * share, wide)), max(0, need - bad), min(good, need)))


def _place(n: int | Column) -> Column:
    """Which of ``n`` blocks a row belongs to, from the upper bits of its key."""
    return F.floor(F.shiftrightunsigned("key", 32) * n / F.lit(2.0**32)).cast("long")


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``draws``.

    ``size`` counts a text's words (null: 0), ``source_size`` those of its
    source, and ``target`` the words that the mix takes of the source.
    ``draws`` lists each use of the row: its output ``shard`` and how many
    ``words`` of it are used, from its start. No row is used more often than
    ``MOST_REPEATS`` times. Sources take weights in code point order, null
    last. The plan depends only on the rows and ``seed``. Rows with equal id
    and text are used alike, so if one of them is cut to fit, all are.

    One row per source passes through the driver, and one per source and shard.
    Existing columns with the added names are replaced.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    slim = materialize(documents.select("source", key.alias("key"), size.alias("size")), "mix-sizes")

    sizes = {r.source: r.n for r in slim.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    wanted = targets({s: sizes[s] for s in order}, weights)
    rounds = [divmod(round(wanted[s]), sizes[s]) if sizes[s] else (0, 0) for s in order]
    rows = [(i, s, sizes[s], wanted[s], max(1, round(sizes[s] / BLOCK_WORDS)), rounds[i][1]) for i, s in enumerate(order)]
    sources = F.broadcast(spark.createDataFrame(rows, "nr int, source string, source_size long, target double, blocks long, rest long"))

    # Where each source's last, partial round ends.
    per_block = (slim.join(sources, slim.source.eqNullSafe(sources.source)).groupBy("nr", _place(F.col("blocks")).alias("block"))
                 .agg(F.sum("size").alias("words")))
    before = Window.partitionBy("nr").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut_blocks = (per_block.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).join(sources.drop("source"), "nr")
                  .withColumn("left", F.col("rest") - F.col("start")).where((F.col("left") > 0) & (F.col("left") <= F.col("words")))
                  .select("nr", "block", "left"))
    cut = {r.nr: r for r in cut_blocks.collect()}
    within = (slim.join(sources, slim.source.eqNullSafe(sources.source))
              .join(F.broadcast(spark.createDataFrame([(r.nr, r.block, r.left) for r in cut.values()], "_nr int, block long, left long")),
                    (F.col("nr") == F.col("_nr")) & (_place(F.col("blocks")) == F.col("block"))))
    so_far = Window.partitionBy("nr").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = {r.nr: r for r in within.withColumn("start", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
            .where((F.col("start") < F.col("left")) & (F.col("start") + F.col("size") >= F.col("left")))
            .select("nr", "key", (F.col("left") - F.col("start")).alias("words")).collect()}

    # Blocks to deal: every full round, and the blocks of the last one up to the cut.
    full = [n for n, _ in rounds]
    quotas = np.array([full[r[0]] * r[4] + (cut[r[0]].block + 1 if r[0] in cut else 0) for r in rows], np.int64)
    shards = max(1, round(int(quotas.sum()) / SHARD_BLOCKS))
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed))
    shards_of = materialize(_block_shards(spark, dealt, [r[4] for r in rows]), "mix-blocks")
    plan = [(i, full[i], cut[i].block if i in cut else -1, last[i].key if i in last else None, last[i].words if i in last else 0) for i in range(len(rows))]
    plan = F.broadcast(spark.createDataFrame(plan, "_nr int, rounds long, cut_block long, cut_key long, cut_words long"))

    rest = [c for c in documents.columns if c not in ADDED]
    placed = (documents.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), key.alias("key"), size.alias("size"))
              .join(sources, F.col("row.source").eqNullSafe(F.col("source"))).join(plan, F.col("nr") == F.col("_nr"))
              .withColumn("block", _place(F.col("blocks"))).join(shards_of, ["nr", "block"], "left"))
    early = (F.col("block") < F.col("cut_block")) | ((F.col("block") == F.col("cut_block")) & (F.col("key") < F.col("cut_key")))
    at_cut = (F.col("block") == F.col("cut_block")) & (F.col("key") == F.col("cut_key"))
    extra = F.when(early, F.col("size")).when(at_cut, F.col("cut_words")).otherwise(F.lit(0))
    uses = F.filter(F.concat(F.array_repeat("size", F.col("rounds").cast("int")), F.array(extra)), lambda w: w > 0)
    draws = F.transform(uses, lambda w, i: F.struct(F.get("shards", i).alias("shard"), w.alias("words")))
    return placed.select("row.*", "size", "source_size", "target", draws.alias("draws"))


def _block_shards(spark: SparkSession, dealt: np.ndarray, blocks: list[int]) -> DataFrame:
    """The shard of each use of a block: ``nr`` of its source, ``block`` and ``shards``, one for each round.

    The blocks of a source's rounds take places in a permuted order, and shards
    own ranges of places, as long as ``dealt`` says. The order is a full-cycle
    step through the places, undone here to find what stands at each.
    """
    shard, nr = np.nonzero(dealt)
    first = (np.cumsum(dealt, axis=0) - dealt)[shard, nr]
    ranges = spark.createDataFrame(pa.table({"nr": nr.astype(np.int32), "shard": shard.astype(np.int32), "first": first, "n": dealt[shard, nr]}))
    quotas = dealt.sum(axis=0).tolist()
    steps = [(i, pow(_coprime(q), -1, q), q, blocks[i]) for i, q in enumerate(quotas) if q]
    steps = F.broadcast(spark.createDataFrame(steps, "nr int, back long, quota long, blocks long"))
    place = F.pmod(F.pmod(F.col("spot") - F.pmod(F.xxhash64("nr"), F.col("quota")), F.col("quota")) * F.col("back"), F.col("quota"))
    uses = (ranges.join(steps, "nr").withColumn("spot", F.explode(F.sequence("first", F.expr("first + n - 1")))).withColumn("place", place)
            .select("nr", F.expr("place % blocks").alias("block"), F.struct(F.expr("place div blocks").alias("round"), "shard").alias("use")))
    return uses.groupBy("nr", "block").agg(F.transform(F.array_sort(F.collect_list("use")), lambda u: u["shard"]).alias("shards"))


def _coprime(n: int) -> int:
    """A prime that does not divide ``n``, so that steps of it visit every place before they return."""
    return next(p for p in (1_000_003, 998_244_353, 1_000_033, 999_983) if n % p)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The mix itself: a row for each use of a document, grouped by shard and shuffled within it.

    Returns the columns of ``documents``; a text that is cut to fit keeps its
    first words.
    """
    own = {c: f"_own_{c}" for c in ADDED if c in documents.columns}
    planned = plan_mix(documents.withColumnsRenamed(own), weights, seed)
    used = planned.select("*", F.posexplode("draws").alias("_use", "_draw"))
    after = F.split("text", SPACE, F.col("_draw.words").cast("int") + 1 + F.col("text").rlike(f"^{SPACE}").cast("int"))
    start = F.expr("left(text, length(text) - length(_rest))")
    text = F.when(F.col("_rest").isNotNull(), start).otherwise(F.col("text"))
    used = used.withColumn("_rest", F.when(F.col("_draw.words") < F.col("size"), F.element_at(after, -1)))
    order = F.xxhash64(F.lit(seed), "_use", "doc_id", "text")
    shuffled = (used.withColumns({"_shard": F.col("_draw.shard"), "_order": order}).withColumn("text", text)
                .repartition("_shard").sortWithinPartitions("_shard", "_order"))
    return shuffled.select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in documents.columns])


def mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    planned = plan_mix(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("draws.shard").alias("shards"))
