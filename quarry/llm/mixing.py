"""Mix sources to target weights by copying whole documents.

A source that is to give 1.3 times its size takes every document once and
30 percent of the documents once more. Pivotal rounding decides which: two
documents with fractional copies meet, and one passes its fraction to the
other at random until one of them is whole. Expected copies stay exact and,
because neighbours in size meet, so does the number of words almost. Duels run
inside small groups of similar documents; what each group leaves over meets in
the next round, so the rounds form a tree and no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import stored
from quarry.sources.tables import read_table

GROUP_ROWS = 100
MAX_COPIES = 2


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Words that each source is to give: ``source``, ``source_size`` and ``target``.

    Weights repeat over the sources in code-point order, null last. Together
    they give ``share`` times all words. No source gives more than twice its
    size; what it cannot give is shared among the others by weight. All
    sources below that limit give the same amount per weight, the level, which
    is the largest that any prefix of the sources, sorted by limit per weight,
    leaves for the rest.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    limits = totals.withColumn("weight", F.get(cycle, place % len(weights))).withColumn(
        "limit", F.col("source_size") * float(MAX_COPIES)
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    for_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return limits.withColumn("level", left / for_weight).select(
        "source", "source_size", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target")
    )


# One duel: the waiting unit a meets the next unit b. ``keep`` says whether a goes on with the
# remaining fraction; the other one is settled with no copy (sum below 1) or with one copy.
_DUELS = """
aggregate(
  slice(units, 2, size(units)),
  named_struct('waiting', units[0], 'settled', cast(array() as array<struct<doc_id: {id}, code: bigint, extra: int>>)),
  (acc, b) -> transform(
    array(named_struct(
      'a', acc.waiting, 'b', b, 'settled', acc.settled, 'sum', acc.waiting.p + b.p,
      'dice', (xxhash64({seed}, acc.waiting.doc_id, acc.waiting.code, b.doc_id, b.code) / 18446744073709551616D) + 0.5D)),
    d -> transform(
      array(named_struct('d', d, 'keep',
        if(d.sum < 1, d.dice * d.sum < d.a.p, d.dice * (2 - d.sum) >= 1 - d.b.p))),
      e -> named_struct(
        'waiting', named_struct(
          'size', if(e.keep, d.a.size, d.b.size), 'code', if(e.keep, d.a.code, d.b.code),
          'doc_id', if(e.keep, d.a.doc_id, d.b.doc_id), 'p', if(d.sum < 1, d.sum, d.sum - 1)),
        'settled', concat(d.settled, array(named_struct(
          'doc_id', if(e.keep, d.b.doc_id, d.a.doc_id), 'code', if(e.keep, d.b.code, d.a.code),
          'extra', if(d.sum < 1, 0, 1))))))[0])[0])
"""


def _rounded(units: DataFrame, seed: int) -> DataFrame:
    """Settle every unit (source, doc_id, code, size, p): ``doc_id``, ``code`` and ``extra`` (0 or 1).

    Units of one source and size class meet in groups of about a hundred, in
    order of size; groups are hashed anew each round until every class is down
    to one unit. Then the classes of a source meet, at most a few hundred units.
    """
    kind = units.schema["doc_id"].dataType.simpleString()
    duels = F.expr(_DUELS.format(id=kind, seed=seed))
    unit = F.struct("size", "code", "doc_id", "p")
    units = units.withColumn("class", F.floor(8 * F.log2(F.col("size") + 1)))
    settled, last = [], False
    while not last:
        groups = units.groupBy(F.col("source").alias("_source"), F.col("class").alias("_class")).agg(
            F.ceil(F.count("*") / GROUP_ROWS).alias("groups")
        )
        largest = groups.agg(F.max("groups")).first()[0]
        if largest is None:
            break
        spread = F.pmod(F.xxhash64("doc_id", "code", F.lit(len(settled))), F.col("groups"))
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class"))
        met = stored(
            units.join(groups, same)
            .select("source", "class", spread.alias("group"), unit.alias("unit"))
            .groupBy("source", "class", "group")
            .agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select("source", "class", duels.alias("end")),
            "duels",
        )
        settled.append(met.select(F.explode("end.settled").alias("s")).select("s.*"))
        units = met.select("source", "class", "end.waiting.*")
        last = largest == 1
    if not settled:
        return units.select("doc_id", "code", F.lit(0).alias("extra"))
    met = stored(
        units.groupBy("source").agg(F.sort_array(F.collect_list(unit)).alias("units")).select(duels.alias("end")),
        "duels",
    )
    settled.append(met.select(F.explode("end.settled").alias("s")).select("s.*"))
    dice = F.xxhash64(F.lit(seed), "doc_id", "code") / float(1 << 64) + 0.5
    settled.append(met.select("end.waiting.*").select("doc_id", "code", (dice < F.col("p")).cast("int").alias("extra")))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionAll(more)
    return out


def word_count(text: str = "text"):
    """Number of runs without white space in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _distinct_copies(docs: DataFrame, weights: Sequence[float], share: float, seed: int) -> DataFrame:
    """As ``copies``, with repeated rows as one row and their number in ``rows``."""
    sizes = stored(
        docs.select("doc_id", F.xxhash64("text", "source").alias("code"), "source", word_count().alias("size")), "sizes"
    )
    targets = stored(source_targets(sizes, weights, share), "targets")
    rows = sizes.groupBy(*sizes.columns).agg(F.count("*").alias("rows"))
    wanted = (
        rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("whole", F.floor("ratio"))
        .withColumn("p", F.col("ratio") - F.col("whole"))
        .drop("_source", "ratio")
    )
    extra = _rounded(wanted.where("p > 0").select("source", "doc_id", "code", (F.col("size") * F.col("rows")).alias("size"), "p"), seed)
    extra = extra.toDF("_id", "_code", "extra")
    return wanted.join(extra, wanted["doc_id"].eqNullSafe(extra["_id"]) & (wanted["code"] == extra["_code"]), "left").select(
        "doc_id", "code", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"), "rows"
    )


def copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, seed: int = 0) -> DataFrame:
    """How often the mix takes each row: ``doc_id``, ``code``, ``size``, ``source_size``, ``target``, ``copies``.

    ``code`` is a hash of text and source; rows that agree in it and in
    ``doc_id`` are repeated rows. Each of them appears, and all are taken alike.
    """
    found = _distinct_copies(docs, weights, share, seed)
    return found.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows")


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, seed: int = 0) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, columns unchanged."""
    taken = _distinct_copies(docs, weights, share, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("code").alias("_code"), F.col("copies").alias("_copies")
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select(row).withColumn("_key", F.xxhash64("_row.text", "_row.source"))
    return (
        rows.join(taken, F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_code")))
        .select("_row", F.explode(F.sequence(F.lit(1), "_copies")))
        .select("_row.*")
    )


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's target."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
