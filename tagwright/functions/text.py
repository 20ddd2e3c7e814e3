"""Text cleaning as column expressions.

Cleaning runs in seven steps: lower-case, strip symbols, split on whitespace,
drop stop words, map synonyms, reduce nouns to their base form, and join the
words again. Every step is a built-in Spark expression, so cleaning is one
narrow stage inside whole-stage code generation: no Python worker and no
shuffle. `WordLists.from_tables` turns the word lists into lookup tables that
travel with the plan; a token costs one hash and one short comparison, whether a
list has a hundred entries or a million.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: tab to carriage return, the
# four information separators, space, NEL, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space. Java's \s knows only six.
WHITESPACE = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Noun suffix rules, tried once each: (suffix of the word, replacement).
NOUN_SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(text: Column | str) -> Column:
    """Unicode full lower-casing. The two letters that Turkish maps differently are
    replaced first, so the result doesn't depend on the locale of the JVM."""
    dotted = F.replace(_col(text), F.lit("\u0130"), F.lit("i\u0307"))
    return F.lower(F.translate(dotted, "I", "i"))


def strip_special_chars(text: Column | str) -> Column:
    """Delete every character that is not a letter, a digit or whitespace."""
    return F.regexp_replace(_col(text), rf"[^\p{{L}}\p{{N}}{WHITESPACE}]", "")


def tokenize(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; never an empty token."""
    return F.regexp_extract_all(_col(text), F.lit(f"[^{WHITESPACE}]+"), 0)


class Lookup:
    """A string map as a column expression: an array of small maps, chosen by checksum."""

    def __init__(self, mapping: dict[str, str]):
        self.size = len(mapping) or 1
        slots: list[dict] = [{} for _ in range(self.size)]
        for key, value in mapping.items():
            slots[zlib.crc32(key.encode()) % self.size][key] = value
        # One JSON text becomes one constant of the plan, however many entries it has.
        self.table = F.from_json(F.lit(json.dumps(slots, ensure_ascii=False)), "array<map<string,string>>")

    def get(self, word: Column) -> Column:
        """The value of a word, or null."""
        slot = F.get(self.table, (F.crc32(word) % self.size).cast("int"))
        return F.try_element_at(slot, word)


def remove_stop_words(tokens: Column | str, stop_words) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats."""
    if not stop_words:
        return _col(tokens)
    found = Lookup(dict.fromkeys(stop_words, ""))
    return F.filter(_col(tokens), lambda w: found.get(w).isNull())


def map_tokens(tokens: Column | str, mapping: dict[str, str]) -> Column:
    """Replace each token found in `mapping` by its value, in one pass."""
    if not mapping:
        return _col(tokens)
    found = Lookup(mapping)
    return F.transform(_col(tokens), lambda w: F.coalesce(found.get(w), w))


def rejoin_tokens(tokens: Column | str) -> Column:
    """Join tokens with single spaces; an empty array gives ''."""
    return F.array_join(_col(tokens), " ")


def lemma_table(nouns: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Derive (form, lemma) for every word whose noun base form differs from it.

    A word's candidates are the word itself plus either its irregular lemmas
    (when it is an exception form) or the results of the suffix rules. Of the
    candidates in the noun lexicon the shortest wins, ties to the smaller
    string. Running the rules backwards from each lexicon entry yields every
    word a rule can reach, so the table is finite and complete.
    """
    lemma = F.col("lemma")
    produced = []
    for suffix, replacement in NOUN_SUFFIX_RULES:
        stem = F.expr(f"substring(lemma, 1, length(lemma) - {len(replacement)})")
        produced.append(
            F.when(lemma.endswith(replacement), F.concat(stem, F.lit(suffix)))
        )
    by_rule = (
        nouns.select(lemma, F.explode(F.array(*produced)).alias("form"))
        .where(F.col("form").isNotNull())
        .join(exceptions.select("form").distinct(), "form", "left_anti")
    )
    itself = nouns.select(lemma.alias("form"), lemma)
    irregular = exceptions.join(nouns.select("lemma"), "lemma", "left_semi").select(
        "form", "lemma"
    )
    candidates = by_rule.select("form", "lemma").unionByName(itself).unionByName(irregular)
    best = candidates.groupBy("form").agg(
        F.min(F.struct(F.length("lemma").alias("n"), lemma)).alias("best")
    )
    return best.select("form", F.col("best.lemma").alias("lemma")).where(
        F.col("form") != F.col("lemma")
    )


@dataclass(frozen=True)
class WordLists:
    """The cleaning word lists as lookup values.

    stop_words: words removed after splitting.
    synonyms: whole-token replacements, applied once.
    lemmas: word -> noun base form, only where the two differ.
    """

    stop_words: tuple = ()
    synonyms: dict = field(default_factory=dict)
    lemmas: dict = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls,
        stop_words: DataFrame,
        synonyms: DataFrame,
        nouns: DataFrame,
        exceptions: DataFrame,
    ) -> "WordLists":
        """Load the lists. They are dictionaries of a language and don't grow with the data."""
        stops = stop_words.select("word").distinct().collect()
        syn = synonyms.select("word", "replacement").collect()
        lem = lemma_table(nouns, exceptions).collect()
        return cls(
            stop_words=tuple(sorted(r.word for r in stops)),
            synonyms={r.word: r.replacement for r in syn},
            lemmas={r.form: r.lemma for r in lem},
        )

    def after_stop_words(self) -> dict:
        """Synonym then lemma, composed into one token map."""
        out = {}
        for word, replacement in self.synonyms.items():
            out[word] = self.lemmas.get(replacement, replacement)
        for form, lemma in self.lemmas.items():
            if form not in self.synonyms:
                out[form] = lemma
        return {k: v for k, v in out.items() if k != v}


def clean_tokens(text: Column | str, lists: WordLists) -> Column:
    """The cleaned tokens of a text column (steps one to six)."""
    tokens = tokenize(strip_special_chars(lowercase(text)))
    tokens = remove_stop_words(tokens, lists.stop_words)
    return map_tokens(tokens, lists.after_stop_words())


def clean_text(text: Column | str, lists: WordLists) -> Column:
    """Clean free text for modelling; null stays null."""
    return rejoin_tokens(clean_tokens(text, lists))


TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text: Column | str) -> Column:
    """Modelling terms: runs of two or more letters, digits or '_' after lower-casing."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0)


def split_on_spaces(text: Column | str) -> Column:
    """Words of a cleaned text: split on single spaces, '' gives no words."""
    t = _col(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))


__all__ = [
    "Lookup",
    "WHITESPACE",
    "NOUN_SUFFIX_RULES",
    "WordLists",
    "clean_text",
    "clean_tokens",
    "lemma_table",
    "lowercase",
    "map_tokens",
    "rejoin_tokens",
    "remove_stop_words",
    "split_on_spaces",
    "strip_special_chars",
    "terms",
    "tokenize",
]
