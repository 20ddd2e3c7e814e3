"""Quality rules: repetition and symbol counts, and distance from the language's norm.

Everything here is column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwright.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
# Character classes of the histogram: capitals, digits, punctuation, symbols. White space
# and all other characters, which are mostly small letters, follow.
CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[.,;:'\"()-]", SYMBOLS]
COMMON_WORDS = 16
COMMON_WORD_CHARS = 6
# A language needs this share of the documents for a reference of its own, so there are
# at most 1,000 references.
LANGUAGE_SHARE = 0.001
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.36


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words between ASCII white space. Plain replacing and splitting at one character
    is faster than a pattern."""
    for character in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_matches(text: Column, pattern: str) -> Column:
    """Number of characters that match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a run of `window` words found twice or more in the text.

    Each run is one long: the upper bits of its hash and its position. Sorted, runs with
    equal upper bits are neighbours; those few are compared by their whole hashes. Each
    position found then adds the words it covers up to the next one.
    """
    low = (1 << 31) - 1

    def run(w: Column, i: Column) -> Column:
        return F.xxhash64(*(F.get(w, i + k) for k in range(window)))

    def packed(w: Column) -> Column:
        runs = F.transform(
            w, lambda x, i: run(w, i).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))
        )
        return F.sort_array(F.slice(runs, 1, F.greatest(F.size(w) - (window - 1), F.lit(0))))

    def neighbours(runs: Column, same: Callable[[Column, Column], Column]) -> Column:
        # A missing neighbour compares as null, which the filter takes as false.
        return F.filter(
            runs, lambda x, j: same(F.get(runs, j + 1), x) | same(F.get(runs, j - 1), x)
        )

    def repeats(w: Column, runs: Column) -> Column:
        near = neighbours(runs, lambda x, y: F.shiftright(x, 31) == F.shiftright(y, 31))
        place = lambda x: x.bitwiseAND(F.lit(low)).cast("int")
        whole = F.transform(near, lambda x: F.struct(run(w, place(x)).alias("h"), place(x).alias("i")))
        found = let(F.sort_array(whole), lambda t: neighbours(t, lambda x, y: x["h"] == y["h"]))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        gap = lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window)))
        return F.aggregate(F.transform(at, gap), F.lit(0), lambda total, x: total + x)

    return let(words, lambda w: let(let(packed(w), lambda runs: repeats(w, runs)), covered))


def shares(counts: Column, total: Column) -> Column:
    """Counts as shares of a total, with the remainder as the last bin."""

    def of(found: Column) -> Column:
        rest = total - F.aggregate(found, F.lit(0), lambda a, x: a + x)
        bins = F.concat(found, F.array(rest))
        return F.transform(bins, lambda x: x / F.greatest(total, F.lit(1)))

    return let(counts, of)


def class_counts(text: Column, words: Column) -> Column:
    """Characters of each class, and white space. Small letters, most of any text, are
    taken out first, so only the rest is searched for every class."""
    spaces = F.length(text) - F.length(F.array_join(words, ""))
    rare = F.regexp_replace(text, rf"[\p{{Ll}}{SPACE}]+", "")
    return let(rare, lambda t: F.array(*(count_matches(t, c) for c in CLASSES), spaces))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, between 0 (equal) and 1 (disjoint)."""

    def term(x: Column, y: Column) -> Column:
        part = lambda v: F.when(v > 0, v * F.log2(2 * v / (x + y))).otherwise(F.lit(0.0))
        return part(x) + part(y)

    total = F.aggregate(F.zip_with(p, q, term), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def language_references(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(lang, classes, words, word_shares): the norm of each language, learnt from all rows.

    `classes` holds the mean share of each character class, `words` the short words
    with the highest mean share of a document's words. The row with a null language is
    learnt from all documents; rows with a null or rare language are held to it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    per_doc = docs.select(F.col(lang_col).alias("lang"), text.alias("text"), words_of(text).alias("words"))
    per_doc = per_doc.where(F.size("words") > 0)
    short = F.filter("words", lambda w: F.length(w) <= COMMON_WORD_CHARS)
    found = (
        per_doc.select("lang", (1 / F.size("words")).alias("part"), F.explode(short).alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum("part").alias("part"))
    )
    bins = len(CLASSES) + 2
    classes = per_doc.select(
        "lang", shares(class_counts(F.col("text"), F.col("words")), F.length("text")).alias("c")
    )
    norms = classes.groupBy("lang").agg(
        F.count("*").alias("n"), *(F.sum(F.col("c")[k]).alias(f"c{k}") for k in range(bins))
    )
    found, norms = stored(found, "words"), stored(norms, "classes")

    everything = lambda t: t.withColumn("lang", F.lit(None).cast("string"))
    named = lambda t: t.where("lang is not null")
    totals = named(norms).union(everything(norms)).groupBy("lang").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(f"c{k}") for k in range(bins))).alias("classes")
    )
    most = Window.partitionBy("lang").orderBy(F.desc("part"), "word")
    common = (
        named(found).union(everything(found)).groupBy("lang", "word").agg(F.sum("part").alias("part"))
        .withColumn("nth", F.row_number().over(most))
        .where(F.col("nth") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("nth", "word", "part"))).alias("common"))
    )
    least = F.lit(LANGUAGE_SHARE) * F.coalesce(norms.agg(F.sum("n")).scalar(), F.lit(0))
    return totals.join(common, totals["lang"].eqNullSafe(common["lang"])).where(
        totals["lang"].isNull() | (F.col("n") >= least)
    ).select(
        totals["lang"],
        F.transform("classes", lambda x: x / F.col("n")).alias("classes"),
        F.transform("common", lambda x: x["word"]).alias("words"),
        F.transform("common", lambda x: x["part"] / F.col("n")).alias("word_shares"),
    )


def quality_verdicts(
    docs: DataFrame,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """`docs` with a struct column `quality`: counts, distances and the verdict `kept`.

    A text fails the base rules with under 50 words, or when over half of its words lie
    in three-word runs that it repeats. The other texts are long enough for histograms
    of their character classes and common words, and fail when the Jensen-Shannon
    distance of either from the language's norm is above its limit.

    A null or empty text has no words and fails. All rows and columns are kept, repeated
    rows too; an existing column `quality` is replaced. An empty table gives an empty
    result.
    """
    # At most 1 / LANGUAGE_SHARE languages, and one row without a language.
    norms = stored(language_references(docs, text_col, lang_col), "norms").select(
        F.col("lang").alias("norm_lang"), F.struct("classes", "words", "word_shares").alias("norm")
    )
    general = norms.where("norm_lang is null").select("norm").scalar()
    of_lang = F.broadcast(norms.where("norm_lang is not null"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col(lang_col).alias("norm_lang"),
        text.alias("text"),
        words_of(text).alias("words"),
    ).select(
        "row",
        "norm_lang",
        "words",
        F.length("text").alias("n_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        class_counts(F.col("text"), F.col("words")).alias("classes"),
    )
    judged = counts.join(of_lang, "norm_lang", "left").withColumn(
        "norm", F.coalesce("norm", general)
    )

    words, norm = F.col("words"), F.col("norm")
    found = F.transform(norm["words"], lambda c: F.size(words) - F.size(F.array_remove(words, c)))
    other = 1 - F.aggregate(norm["word_shares"], F.lit(0.0), lambda a, x: a + x)
    class_distance = jensen_shannon(shares(F.col("classes"), F.col("n_chars")), norm["classes"])
    word_distance = jensen_shannon(
        shares(found, F.size(words)), F.concat(norm["word_shares"], F.array(other))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    checked = judged.select(
        "row",
        "n_words",
        "word_chars",
        F.col("classes")[CLASSES.index(SYMBOLS)].cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(~failed, class_distance).alias("class_distance"),
        F.when(~failed, word_distance).alias("word_distance"),
    )
    kept = (
        ~F.col("base_failed")
        & (F.col("class_distance") <= max_class_distance)
        & (F.col("word_distance") <= max_word_distance)
    )
    measures = [c for c in checked.columns if c != "row"]
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "quality"]
    return checked.select(*others, F.struct(*measures, kept.alias("kept")).alias("quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like text of their language, and what speaks against the rest?"""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return quality_verdicts(docs).select(
        "doc_id",
        *(
            F.col("quality")[c].alias(c)
            for c in [
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "class_distance", "word_distance",
            ]
        ),
    )
