"""Quality rules: counts of repetition and symbols, and how far a document's
character classes and common words diverge from those of its language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickhouse.llm.expressions import let, split_words
from tickhouse.session import materialize

COMMON_WORDS = 12
WINDOW = 5


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs again."""
    # Words are hashed first: joining numbers is far cheaper than slicing strings.
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: F.slice(
        F.transform(one, lambda h, i: F.xxhash64(h, *(F.get(one, i + k) for k in range(1, window)))),
        1, F.greatest(F.size(one) - window + 1, F.lit(1))))

    def covered(at: Column) -> Column:
        # Of each repeated start, the words up to the next one count.
        last = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(last, F.lit(0), lambda n, x: n + x)

    def repeated(found: Column) -> Column:
        # sort_array compares natively; array_sort would interpret an expression for each pair.
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"])
                                                | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(F.sort_array(F.transform(again, lambda x: x["i"])), covered))

    return F.when(F.size(words) <= window, 0).otherwise(let(hashes, repeated)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
               lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: let(F.aggregate(c, F.lit(0.0), lambda n, x: n + x),
                                     lambda n: F.transform(c, lambda x: F.when(n > 0, x / n).otherwise(0.0))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (base 2, 0 to 1) of two share arrays."""
    def part(x: Column, m: Column) -> Column:
        return F.when((x > 0) & (m > 0), x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda n, x: n + x) / 2, F.lit(0.0)))


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """``(lang, listed)``: the ``count`` words that the most documents of each
    language hold, of ``(lang, text)``. Function words lead, as few documents do
    without them; a document that repeats a word counts once."""
    held = F.explode(F.array_distinct(split_words(F.lower("text"))))
    number = materialize(docs.select("lang", held.alias("word")).groupBy("lang", "word").count(), "word-documents")
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return (number.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
            .groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("listed")))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  max_character_distance: float = 0.25, max_word_distance: float = 0.285, min_words: int = 50) -> DataFrame:
    """One row per document: counts, distances and the verdict ``kept``.

    The reference of a language is the mean shares over all its documents that
    pass the base rules. A document fails if it has fewer than 10 words, if
    over a fifth of its words lie in repeated five-word runs, or if a distance
    from its language's reference is above its limit. The word distance compares
    the shares of each common word and of all other words, so a text without
    common words is far from any prose. Distances are judged from ``min_words``
    words; shorter documents keep the base verdict. The common words of each
    language are those of its documents (see ``common_words``). Documents of a
    null language are compared among themselves. A null text has no words. Rows
    that share an id are judged one by one; other columns are not read."""
    text, words = F.col("text"), F.col("words")

    def without(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")

    common = let(split_words(F.lower(text)), lambda found: F.transform(
        "listed", lambda w: (F.size(found) - F.size(F.array_remove(found, w))).cast("double")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    listed = materialize(common_words(texts), "common-words")
    counted = texts.alias("d").join(listed.alias("c"), F.col("d.lang").eqNullSafe(F.col("c.lang")), "left") \
        .select("id", "d.lang", "text", F.coalesce("listed", F.array().cast("array<string>")).alias("listed")) \
        .withColumn("words", split_words(text)) \
        .select("id", "lang", F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                without(r"[#*$%&|<>]").alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
                repeated_window_words(words).alias("n_repeat_words"), F.length(text).alias("n_chars"),
                without(r"[a-z]+").alias("lower"), without(r"[A-Z]+").alias("upper"),
                without(r"[0-9]+").alias("digits"), without(r"[^\x00-\x7F]+").alias("accented"),
                common.alias("common"))
    other = F.col("word_chars") - F.col("lower") - F.col("upper") - F.col("digits") - F.col("accented") - F.col("n_symbols")
    counted = counted.select(
        "id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        _shares(F.array(*(x.cast("double") for x in (
            F.col("lower"), F.col("upper"), F.col("digits"), F.col("accented"), F.col("n_symbols"), other,
            F.col("n_chars") - F.col("word_chars"))))).alias("characters"),
        F.aggregate("common", F.lit(0.0), lambda n, x: n + x).alias("n_common"), "common")
    counted = counted.withColumn("common", _shares(F.concat(F.array(F.col("n_words") - F.col("n_common")), "common")))
    counted = materialize(counted, "quality-counts")

    def mean_shares(column: str, size: int) -> Column:
        return F.array(*(F.avg(F.get(column, F.lit(i))) for i in range(size)))

    judged = (F.col("n_words") >= min_words) & ~F.col("base_failed")
    reference = (counted.where(judged).groupBy("lang")
                 .agg(mean_shares("characters", 7).alias("ref_characters"),
                      mean_shares("common", 1 + COMMON_WORDS).alias("ref_common")))
    far = (F.col("n_words") >= min_words) & ((F.col("character_distance") > max_character_distance)
                                             | (F.col("word_distance") > max_word_distance))
    return (counted.alias("d").join(reference.alias("r"), F.col("d.lang").eqNullSafe(F.col("r.lang")), "left")
            .withColumns({"character_distance": jensen_shannon(F.col("characters"), F.col("ref_characters")),
                          "word_distance": jensen_shannon(F.col("common"), F.col("ref_common"))})
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
                    "character_distance", "word_distance", "n_common"))
