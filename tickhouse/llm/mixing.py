"""Mixing sources to target weights by pivotal dependent rounding.

Each source's target asks for a number of copies of its documents, usually
with a fraction. Instead of rounding every document by its own coin, fractions
are paired and one of a pair takes what it can from the other until one of
them is 0 or 1. So the number of copies taken stays within one of what was
asked for, and every document keeps its expected share.

Documents are taken whole, so one that is large for its source's target can upset
it. The large ones are therefore settled first, as far as the target has room for
them, and the rest of the target is spread over the source's other documents.

Pairs are formed in a tree: within small blocks of documents of like size,
then among what the blocks have left over, up to one remainder per source.
Blocks are small at every level, whatever the size of a source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickhouse.llm.expressions import let, split_words
from tickhouse.session import materialize

BLOCK = 64
# A document is large for its source from this part of the target on.
LARGE = 1 / 50


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                   max_copies: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` of the total size by them. A target stops at ``max_copies`` times
    its source's size; the excess goes to the others by weight. The table has
    one row per source, so it is ordered in one task."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighted = (sizes
                .withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)),
                                            ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
                .withColumn("cap", F.col("source_size") * max_copies)
                .withColumn("need", F.col("cap") / F.col("weight"))
                .withColumn("total", F.sum("source_size").over(everything) * share))
    before = F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # With sources in order of need, the first that the common level does not
    # fill up fixes the level for itself and all after it.
    levelled = weighted.withColumn("level", (F.col("total") - F.coalesce(before, F.lit(0.0))) / left)
    level = F.min(F.when(F.col("need") > F.col("level"), F.struct("need", "level"))).over(everything)["level"]
    return levelled.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"))


def _settle(a: Column, b: Column, seed: int) -> Column:
    """Move mass between two units until one is whole: the other is carried on."""
    total = a["part"] + b["part"]
    draw = F.pmod(F.xxhash64(F.lit(seed), a["id"], b["id"]), F.lit(1 << 53)) / F.lit(float(1 << 53))

    def outcome(carried: Column, done: Column, extra: Column, part: Column) -> Column:
        return F.struct(F.struct(carried["id"].alias("id"), carried["size"].alias("size"), part.alias("part")).alias("carried"),
                        F.struct(done["id"].alias("id"), done["size"].alias("size"), extra.alias("extra")).alias("done"))

    none, one = F.lit(0), F.lit(1)
    return F.when(total < 1, F.when(draw * total < a["part"], outcome(a, b, none, total))
                  .otherwise(outcome(b, a, none, total))) \
        .otherwise(F.when(draw * (2 - total) < 1 - b["part"], outcome(b, a, one, total - 1))
                   .otherwise(outcome(a, b, one, total - 1)))


def _round_block(units: Column, id_type: str, seed: int) -> Column:
    """Settle the units of a block in turn; one may be left with a fraction."""
    start = F.struct(units[0].alias("carried"),
                     F.array().cast(f"array<struct<id:{id_type},size:bigint,extra:int>>").alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, lambda acc, unit: let(
        _settle(acc["carried"], unit, seed),
        lambda x: F.struct(x["carried"].alias("carried"), F.concat(acc["done"], F.array(x["done"])).alias("done"))))


def dependent_rounding(units: DataFrame, seed: int = 17) -> DataFrame:
    """Round the fractions ``part`` of ``(source, id, size, part)`` to 0 or 1.

    Returns ``(source, id, size, extra)``, one row for each row. Per source the
    sum changes by less than one. Each unit is 1 with probability ``part``. The
    draws hang on the ids alone, so a repeated run gives the same result."""
    id_type = units.schema["id"].dataType.simpleString()
    level = (units.withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1))) * 4))
             .select("source", "class", F.struct("id", "size", F.col("part").cast("double").alias("part")).alias("unit")))
    blocks = level.groupBy("source", "class").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    # A null source is a source like any other, so the join is null-safe.
    level = (level.alias("l").join(blocks.alias("b"), F.col("l.source").eqNullSafe(F.col("b.source"))
                                   & (F.col("l.class") == F.col("b.class")))
             .select("l.source", "l.class", "unit", F.pmod(F.xxhash64("unit.id"), "blocks").alias("block")))
    settled = []
    keys = ["source", "class", "block"]
    while keys:
        in_order = F.transform(F.sort_array(F.collect_list(F.struct(
            (-F.col("unit.size")).alias("by"), F.xxhash64("unit.id").alias("tie"), "unit"))), lambda x: x["unit"])
        rounded = materialize(level.groupBy(*keys).agg(in_order.alias("units"))
                              .select(*keys, _round_block(F.col("units"), id_type, seed).alias("r")), "rounded-units")
        settled.append(rounded.select("source", F.explode("r.done").alias("u")).select("source", "u.*"))
        level = rounded.withColumn("unit", F.col("r.carried"))
        if keys == ["source"]:
            break
        if most > 1:
            most = -(-most // BLOCK)
            level = level.withColumn("block", F.floor(F.col("block") / BLOCK))
        else:
            keys = ["source"]
    draw = F.pmod(F.xxhash64(F.lit(seed), "unit.id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    out = level.select("source", "unit.id", "unit.size", (draw < F.col("unit.part")).cast("int").alias("extra"))
    for rows in settled:
        out = out.unionByName(rows)
    return out


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_copies: float = 3.0,
                seed: int = 17) -> DataFrame:
    """One row per document: ``(id_col, size, source_size, target, copies, taken)``.

    ``size`` counts words (0 for a null text), ``copies`` says how often the mix
    repeats the document and ``taken`` is their product. See ``source_targets``
    for the targets. Documents without words are never taken. Rows that share
    an id are separate documents. Other columns are not read."""
    sized = materialize(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                                    F.size(split_words(F.col(text_col))).cast("long").alias("size")), "document-sizes")
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, share, max_copies), "source-targets")
    units = _with_source(sized, targets).withColumn("large", F.col("size") > F.col("target") * LARGE).select(
        "source", "id", "size", "large")

    large = _round_copies(units.where("large"), targets.withColumn("rate", F.try_divide("target", "source_size")), seed)
    # Small ones first, extra copies are taken while the target has room for them.
    by_size = Window.partitionBy("source").orderBy("size", F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0)
    room = F.col("target") - F.sum(F.col("whole") * F.col("size")).over(Window.partitionBy("source"))
    fits = F.sum(F.col("extra") * F.col("size")).over(by_size) <= room
    large = materialize(_with_source(large, targets).select(
        "source", "id", "size", (F.col("whole") + F.when(fits, F.col("extra")).otherwise(0)).alias("copies")), "large-documents")

    settled = large.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.sum("size").alias("settled"))
    rate = F.try_divide(F.col("target") - F.coalesce("taken", F.lit(0)), F.col("source_size") - F.coalesce("settled", F.lit(0)))
    rates = materialize(_with_source(targets, settled, "left").select(
        "source", F.greatest(F.lit(0.0), F.least(F.lit(float(max_copies)), rate)).alias("rate")), "remaining-rates")
    small = _round_copies(units.where("not large"), rates, seed + 1).select(
        "source", "id", "size", (F.col("whole") + F.col("extra")).alias("copies"))
    return _with_source(large.unionByName(small), targets).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with what is known of their source; a null source is one like any other."""
    known = [F.col(f"s.{c}") for c in sources.columns if c != "source"]
    return rows.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")), how).select("d.*", *known)


def _round_copies(units: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """``(source, id, size, whole, extra)``: the copies that a source's ``rate``
    gives each of its documents for sure, and whether one gets one more."""
    # Within rounding error of a whole number of copies, nothing is left to round.
    asked = F.round("rate", 9)
    rates = rates.select("source", F.coalesce(F.floor(asked), F.lit(0)).alias("whole"), (asked - F.floor(asked)).alias("part"))
    rows = _with_source(units.select("source", "id", "size"), rates)
    open_ = F.coalesce((F.col("size") > 0) & (F.col("part") > 0), F.lit(False))
    extra = dependent_rounding(rows.where(open_).select("source", "id", "size", "part"), seed).unionByName(
        rows.where(~open_).select("source", "id", "size", F.lit(0).alias("extra")))
    return _with_source(extra, rates).withColumn("whole", F.when(F.col("size") > 0, F.col("whole")).otherwise(0))
