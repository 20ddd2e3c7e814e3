r"""Personal identifiers: fixed forms first, then contexts learnt from them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form, and secrets such as access tokens by form and entropy. These seeds show which words tend to stand around an identifier: the word before
it, the two words before it, the word after it. A graph of such patterns and the
instances that stand in them is scored in turns: patterns by the
share of their instances that are trusted, instances by the patterns that lead to
them. Instances that reach a high score are identifiers in a form not listed here.

All steps are column expressions, joins and aggregations; only the tokens that hold a
digit or an @, with the words around them, leave the row they stand in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.quality import SPACE, let
from tagwright.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]
SECRET = len(KINDS)
LABELS = [*KINDS, "secret"]
# Possessive quantifiers and a start at the beginning of a run (or where the last match
# ended) find the same matches as the plain forms, in time linear in the text.
NAME = "A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:(?<![{NAME}])|\G)[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Runs of 20 or more letters and digits, both present. Ordinary names that look like this
# repeat few characters in a pattern; keys drawn at random have more bits a character.
SECRET_FORM = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{20,}+"
MIN_ENTROPY = 3.0
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Runs of tokens with a digit or an @, without the marks around them.
TOKEN = rf"[^{SPACE}0-9@]*+[0-9@][^{SPACE}]*+"
CANDIDATE = rf"(?<![^{SPACE}]){TOKEN}(?:\x20{TOKEN})*+"
# Private-use characters: one marks the cuts, the other replaces it in the texts.
MARK, OTHER = "\ue000", "\ue001"
SPAN = "struct<kind:int,start:int,end:int,text:string,before:string,after:string>"
# Characters of the text around a span that its patterns are taken from.
AROUND = 64
# A pattern counts once this many different trusted instances stand in it.
MIN_SUPPORT = 3
MIN_SCORE = 0.8
MIN_DIGITS = 6
TURNS = 3


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def valid(kind: str, text: Column) -> Column:
    """Does a match of a form hold as an identifier?"""
    count = F.length(digits(text))
    if kind == "ip":
        return text.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return count.between(13, 19) & F.call_function("luhn_check", digits(text))
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters of a text, in bits a character."""

    def bits(c: Column) -> Column:
        share = 1 - F.length(F.replace(text, c, F.lit(""))) / F.length(text)
        return -share * F.log2(share)

    characters = F.array_distinct(F.split(text, ""))
    return F.aggregate(F.transform(characters, bits), F.lit(0.0), lambda total, b: total + b)


def failed_form(text: Column) -> Column:
    """Numbers in the form of a card, an IP address or a phone that are none. No context
    makes them one."""
    card = text.rlike(r"^[^\p{L}0-9+]*[0-9](?:[\x20-]?[0-9]){12,18}[^\p{L}0-9]*$")
    return card | text.rlike(r"^[^\p{L}0-9+]*[0-9]+(?:\.[0-9]+){3}[^\p{L}0-9]*$")


def spans(text: Column, pattern: str, kind: int | None) -> Column:
    """All matches with their positions in characters and the text around them.

    Marks are set around the matches, the text is cut at the marks, and a running
    length over the parts gives the positions. A zero stands for each earlier match in
    the text before a span.
    """
    parts = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)
    label = F.lit(kind).cast("int")

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        span = F.struct(
            label.alias("kind"), seen["at"].alias("start"), end.alias("end"),
            part.alias("text"), seen["before"].alias("before"), F.lit("").alias("after"),
        )
        found = F.when(seen["inside"], F.concat(seen["found"], F.array(span))).otherwise(seen["found"])
        own = F.when(seen["inside"], F.lit(" 0 ")).otherwise(F.right(part, F.lit(AROUND)))
        before = F.right(F.concat(seen["before"], own), F.lit(AROUND))
        return F.struct(
            end.alias("at"), (~seen["inside"]).alias("inside"), before.alias("before"), found.alias("found")
        ).cast(f"struct<at:int,inside:boolean,before:string,found:array<{SPAN}>>")

    start = F.struct(
        F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.array().alias("found")
    ).cast(f"struct<at:int,inside:boolean,before:string,found:array<{SPAN}>>")

    def located(cut: Column) -> Column:
        # Matches are every second part.
        after = lambda k: F.left(F.get(cut, 2 * k + 2), F.lit(AROUND))
        return F.transform(
            F.aggregate(cut, start, step)["found"], lambda s, k: s.withField("after", after(k))
        )

    return F.when(text.rlike(pattern), let(parts, located)).otherwise(F.array().cast(f"array<{SPAN}>"))


def patterns_of(before: Column, after: Column) -> Column:
    """(place, words) of what stands around a span, in small letters: the word before it,
    the two words before it, the word after it, as far as they exist."""
    words = lambda text: F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")

    def found(w: Column) -> Column:
        last, last_two = F.get(w, F.size(w) - 1), F.concat_ws(" ", F.get(w, F.size(w) - 2), F.get(w, F.size(w) - 1))
        return F.array(
            F.struct(F.lit(1).alias("place"), last.alias("words")),
            F.struct(F.lit(2).alias("place"), F.when(F.size(w) >= 2, last_two).alias("words")),
            F.struct(F.lit(3).alias("place"), F.get(words(after), 0).alias("words")),
        )

    return F.filter(let(words(before), found), lambda p: p["words"].isNotNull())


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Id and text hash: rows that share an id but not the text stay apart."""
    return [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")]


def _located(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, base, other): spans by form; secrets and other runs that may be identifiers."""
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(MARK), F.lit(OTHER))
    rows = docs.select(*row_key(id_col, text_col), text.alias("text"))

    def by_form(kind: str) -> Column:
        found = spans(F.col("text"), FORMS[kind], KINDS.index(kind))
        return F.filter(found, lambda s: valid(kind, s["text"]))

    apart = lambda s, others: ~F.exists(others, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
    random = lambda s: entropy(s["text"]) >= MIN_ENTROPY
    keys = spans(F.col("text"), SECRET_FORM, SECRET)
    found = rows.select(
        "id",
        "text_hash",
        F.concat(*map(by_form, KINDS)).alias("base"),
        spans(F.col("text"), CANDIDATE, None).alias("runs"),
        keys.alias("keys"),
    ).withColumn("keys", F.filter("keys", lambda s: apart(s, "base") & random(s)))
    known = F.concat("base", "keys")
    other = F.filter("runs", lambda r: apart(r, known) & ~failed_form(r["text"]))
    return found.select("id", "text_hash", "base", F.concat("keys", other).alias("other"))


def _trusted(located: DataFrame) -> DataFrame:
    """(instance, kind) of the unlisted identifiers that patterns lead to."""
    rows = located.select(F.explode(F.concat("base", "other")).alias("s")).select(
        F.explode(patterns_of(F.col("s.before"), F.col("s.after"))).alias("pattern"),
        F.col("s.text").alias("instance"),
        F.col("s.kind"),
    )
    edges = stored(
        rows.groupBy("pattern", "instance").agg(F.min("kind").alias("kind")),
        "patterns",
    )
    seeds = edges.where("kind is not null").select("instance", "kind").distinct()
    seeds = seeds.withColumn("trust", F.lit(1.0))
    links = edges.select("pattern", "instance")
    totals = links.groupBy("pattern").agg(F.count("*").alias("n"))
    scores = seeds
    for _ in range(TURNS):
        patterns = (
            links.join(scores, "instance")
            .groupBy("pattern", "kind")
            .agg(F.sum("trust").alias("support"))
            .where(F.col("support") >= MIN_SUPPORT)
            .join(totals, "pattern")
            .select("pattern", "kind", (F.col("support") / (F.col("n") + 0.5)).alias("share"))
        )
        # An instance is doubted only as far as every pattern around it is. Patterns of
        # different places overlap in their words, so only the surest place counts.
        doubt = F.exp(F.sum(F.log(1 - F.col("share"))))
        led = (
            links.join(patterns, "pattern")
            .groupBy("instance", "kind", "pattern.place")
            .agg((1 - doubt).alias("trust"))
            .groupBy("instance", "kind")
            .agg(F.max("trust").alias("trust"))
            .join(seeds.select("instance"), "instance", "left_anti")
        )
        scores = stored(seeds.unionByName(led), "trust")
    best = F.max(F.struct("trust", (-F.col("kind")).alias("k")))
    return (
        scores.join(seeds.select("instance"), "instance", "left_anti")
        .where(F.col("trust") >= MIN_SCORE)
        .groupBy("instance")
        .agg((-best["k"]).alias("kind"))
    )


def find_identifiers(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text_hash, base, found) for every row of `docs`.

    `base` holds the spans found by form and `found` secrets and those that contexts led
    to, each with kind (an index into LABELS), start, end and text; positions count characters
    and the end is exclusive. Spans in `found` never overlap those in `base`.
    A null or empty text has no spans. Repeated rows come back repeated; other columns
    are not read; an empty table gives an empty result.
    """
    located = stored(_located(docs, id_col, text_col), "located")
    possible = located.select("id", "text_hash", F.explode("other").alias("s")).where(
        F.col("s.kind").isNotNull() | F.col("s.text").contains("@") | (F.length(digits(F.col("s.text"))) >= MIN_DIGITS)
    )
    trusted = _trusted(located)
    found = (
        possible.select("id", "text_hash", F.col("s.text").alias("instance"), "s")
        .join(trusted, "instance", "left")
        .withColumn("kind", F.coalesce("s.kind", "kind"))
        .where("kind is not null")
        .groupBy("id", "text_hash")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.struct("kind", F.col("s.start").alias("start"), F.col("s.end").alias("end"), F.col("s.text").alias("text"))
                )
            ).alias("found")
        )
    )
    rows = located.select("id", "text_hash", F.transform("base", lambda s: s.dropFields("before", "after")).alias("base"))
    same = rows["id"].eqNullSafe(found["id"]) & (rows["text_hash"] == found["text_hash"])
    none = F.slice("base", 1, 0)
    return rows.join(found, same, "left").select(
        rows["id"].alias(id_col), rows["text_hash"], "base", F.coalesce("found", none).alias("found")
    )


def mask_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every identifier in its text replaced by its kind, as in `[EMAIL]`.

    Where spans overlap, the first one's label stands for the stretch they cover. All
    rows and columns are kept; null texts stay null.
    """
    spotted = find_identifiers(docs, id_col, text_col).where(F.size("base") + F.size("found") > 0)
    spotted = spotted.select(
        F.col(id_col).alias("_id"),
        F.col("text_hash").alias("_hash"),
        F.array_sort(
            F.transform(F.concat("base", "found"), lambda s: F.struct(s["start"], s["end"], s["kind"]))
        ).alias("_spans"),
    ).distinct()
    labels = F.array(*(F.lit(f"[{k.upper()}]") for k in LABELS))
    text = F.col("_text")

    def step(seen: Column, s: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, s["start"] - seen["at"])
        new = F.concat(seen["out"], gap, F.get(labels, s["kind"]))
        return F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(s["start"] >= seen["at"], new).otherwise(seen["out"]).alias("out"),
        ).cast("struct<at:int,out:string>")

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast("struct<at:int,out:string>")
    finish = lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))
    masked = F.when(F.col("_spans").isNull(), text).otherwise(F.aggregate("_spans", start, step, finish))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_own"))
    same = F.col("_row")[id_col].eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_hash"))
    joined = rows.join(spotted, same, "left")
    return joined.select(
        *(masked.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns)
    )


def spans_as_text(found: Column) -> Column:
    """`kind:start:end` of each span by kind, then start, joined by commas."""
    names = F.array(*map(F.lit, LABELS))
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do documents name e-mail and IP addresses, cards, phones and secrets?"""
    found = find_identifiers(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(spans_as_text(F.col("base")), 256).alias("base_sha256"),
        spans_as_text(F.concat("base", "found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["kind"] == SECRET)).cast("long").alias("n_secret"),
    )
