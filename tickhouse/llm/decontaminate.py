"""Benchmark decontamination by winnowing.

Of the k-gram hashes in every sliding window only the smallest is kept as a
fingerprint. Two texts that share ``span`` words share all hashes of one such
window and so a fingerprint: no shared span of that length is missed. Joined
fingerprints are then extended word by word to the whole shared run.

All steps are column expressions. Documents are read once; a filter of fixed
size, built from the benchmark, leaves out fingerprints that no benchmark item
has before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickhouse.llm.expressions import count_equal_run, let, lower_ascii, split_words
from tickhouse.session import materialize

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 7
FILTER_BITS = 1 << 20


def benchmark_words(text: Column) -> Column:
    return split_words(lower_ascii(text), NOT_A_WORD)


def _gram(words: Column, at: Column, length: Column | int) -> Column:
    return F.xxhash64(F.slice(words, at, length))


def _is_fingerprint(words: Column, at: Column, span: int) -> Column:
    """Whether the gram at a position has the smallest hash of some window."""
    window = span - GRAM + 1
    nearby = F.transform(F.sequence(F.greatest(F.lit(1), at - window + 1),
                                    F.greatest(at, F.least(F.size(words) - GRAM + 1, at + window - 1))),
                         lambda i: _gram(words, i, GRAM))
    return let(nearby, lambda hashes: F.when(
        F.size(hashes) >= window,
        F.exists(F.sequence(F.lit(1), F.size(hashes) - window + 1),
                 lambda i: F.array_min(F.slice(hashes, i, window)) == _gram(words, at, GRAM))).otherwise(False))


def _match(words: Column, at: Column, length: Column, span: int) -> Column:
    """A gram with the words around it that a shared span may take in."""
    start = F.greatest(F.lit(1), at - (span - GRAM))
    return F.struct(at.alias("at"), length.alias("length"), _gram(words, at, length).alias("hash"),
                    F.reverse(F.slice(words, start, at - start)).alias("before"),
                    F.slice(words, at, length).alias("gram"),
                    F.slice(words, at + length, span - GRAM).alias("after"))


def benchmark_fingerprints(benchmark: DataFrame, item_col: str, text_col: str, span: int) -> DataFrame:
    """Fingerprints of all items; an item shorter than ``span`` is one itself."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             benchmark_words(F.col(text_col)).alias("words")).where("size(words) > 0")
    words, size = F.col("words"), F.size("words")
    long = F.transform(F.filter(F.sequence(F.lit(1), F.greatest(size - GRAM + 1, F.lit(1))),
                                lambda i: _is_fingerprint(words, i, span)),
                       lambda i: _match(words, i, F.lit(GRAM), span))
    whole = F.array(_match(words, F.lit(1), size, span))
    return items.select("item", (size < span).alias("whole"),
                        F.explode(F.when(size < span, whole).otherwise(long)).alias("m")).select("item", "whole", "m.*")


def _filter_of(fingerprints: DataFrame) -> DataFrame:
    """One row: a bit for every hash value, modulo the number of bits."""
    cells = fingerprints.sparkSession.range(FILTER_BITS // 64).withColumnRenamed("id", "cell")
    bits = (fingerprints.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit"))
            .groupBy(F.floor(F.col("bit") / 64).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")))
    return (cells.join(bits, "cell", "left")
            .agg(F.sort_array(F.collect_list(F.struct("cell", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("c"))
            .select(F.col("c.bits")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", span: int = 13) -> DataFrame:
    """Per document: ``(id_col, n_words, n_hit, items)``.

    ``n_hit`` counts the words inside any run of ``span`` words that a benchmark
    item has too, ``items`` lists the items concerned, as sorted text. An item
    with fewer words counts where it occurs whole. Words are runs of ASCII
    letters in either case, digits and non-ASCII characters. A null text has no
    words; an item without words matches nothing. Rows that share an id share
    their hits. Other columns are not read."""
    index = materialize(benchmark_fingerprints(benchmark, item_col, item_text_col, span), "benchmark-fingerprints")
    short = index.where("whole").agg(F.collect_set("length").alias("lengths"))
    words, bits = F.col("words"), F.col("bits")

    def may_match(gram: Column) -> Column:
        bit = F.pmod(gram, F.lit(FILTER_BITS))
        return F.getbit(F.get(bits, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1

    def starts(length: Column | int) -> Column:
        return F.filter(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))),
                        lambda i: (F.size(words) >= length) & may_match(_gram(words, i, length)))

    parts = F.transform(F.filter(starts(GRAM), lambda i: _is_fingerprint(words, i, span)),
                        lambda i: _match(words, i, F.lit(GRAM), span))
    wholes = F.flatten(F.transform("lengths", lambda n: F.transform(starts(n), lambda i: _match(words, i, n, span))))
    read = (docs.select(F.col(id_col).alias("id"), benchmark_words(F.col(text_col)).alias("words"))
            .withColumns({"bits": _filter_of(index).scalar(), "lengths": short.scalar()})
            .select("id", F.size("words").cast("long").alias("n_words"), parts.alias("parts"), wholes.alias("wholes")))
    read = materialize(read, "document-fingerprints")

    found = (read.select("id", F.lit(False).alias("whole"), F.explode("parts").alias("d"))
             .unionByName(read.select("id", F.lit(True).alias("whole"), F.explode("wholes").alias("d")))
             .withColumns({"length": F.col("d.length"), "hash": F.col("d.hash")})
             .join(index.select("item", "whole", "length", "hash", *(F.col(c).alias(f"item_{c}")
                                                                    for c in ("before", "gram", "after"))),
                   ["whole", "length", "hash"])
             .where("d.gram = item_gram")
             .withColumn("left", F.when(F.col("whole"), 0).otherwise(
                 count_equal_run(F.col("d.before"), F.col("item_before"))))
             .withColumn("right", F.when(F.col("whole"), 0).otherwise(
                 count_equal_run(F.col("d.after"), F.col("item_after"))))
             .where(F.col("whole") | (F.col("left") + F.col("length") + F.col("right") >= span))
             .groupBy("id").agg(
                 F.collect_set(F.struct((F.col("d.at") - F.col("left")).alias("start"),
                                        (F.col("d.at") + F.col("length") + F.col("right")).alias("end"))).alias("runs"),
                 F.sort_array(F.collect_set("item")).alias("items")))
    covered = F.aggregate(
        F.sort_array("runs"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda acc, run: F.struct(
            (acc["n"] + F.greatest(run["end"] - F.greatest(run["start"], acc["reach"]), F.lit(0))).alias("n"),
            F.greatest(acc["reach"], run["end"]).alias("reach")))["n"].cast("long")
    return (read.select("id", "n_words").join(found.select("id", covered.alias("n_hit"), "items"), "id", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(percent: int = 5) -> Column:
    """Whether benchmark runs take at least ``percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
