from pyspark.sql import functions as F

from tagwright.functions import text as T

CLEANING = [
    ("The salaries are LOW!", "salary low"),
    ("Managers don't listen", "manager dont listen"),
    ("Café work-life", "café worklife"),
    ("not good, not good", "good good"),
    ("a_b 24/7", "ab 247"),
    ("children boxes class running", "child box class running"),
    ("wages", "salary"),
    ("cans", "can"),
    ("It is.", ""),
]


def test_cleaning_examples(spark, fixture_lists):
    df = spark.createDataFrame(CLEANING, "text string, expected string")
    got = df.select(T.clean_text("text", fixture_lists).alias("got"), "expected").collect()
    assert [(r.got, r.expected) for r in got] == [(e, e) for _, e in CLEANING]


def test_null_stays_null(spark, fixture_lists):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(T.clean_text("text", fixture_lists).alias("c")).first().c is None


def test_whitespace_matches_python(spark):
    chars = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    text = "a" + "a".join(chars) + "a"
    df = spark.createDataFrame([(text,)], "t string")
    tokens = df.select(T.tokenize("t").alias("k")).first().k
    assert tokens == text.split()
    # emoji and combining marks go, letters of any script and digits stay
    odd = "x́y 😀 日本 Ωμέγα ٣"
    got = spark.createDataFrame([(odd,)], "t string").select(T.strip_special_chars("t").alias("s")).first().s
    assert got == "xy  日本 Ωμέγα ٣"


def test_tokenize_empty_and_blank(spark):
    df = spark.createDataFrame([("",), ("   \t\n",)], "t string")
    assert [r.k for r in df.select(T.tokenize("t").alias("k")).collect()] == [[], []]


def test_lemma_rules(spark):
    nouns = spark.createDataFrame([(w,) for w in ["bus", "bu", "leaf", "leave", "salary", "woman", "can"]], "lemma string")
    exceptions = spark.createDataFrame([("leaves", "leaf"), ("leaves", "leave")], "form string, lemma string")
    lemmas = {r.form: r.lemma for r in T.lemma_table(nouns, exceptions).collect()}
    assert lemmas["buses"] == "bus"
    assert lemmas["bus"] == "bu"
    assert lemmas["leaves"] == "leaf"
    assert lemmas["salaries"] == "salary"
    assert lemmas["women"] == "woman"
    assert lemmas["cans"] == "can"
    assert "running" not in lemmas


def test_synonyms_apply_once(spark):
    df = spark.createDataFrame([(["coffees", "drinks", "tea"],)], "t array<string>")
    mapping = {"coffees": "drinks", "drinks": "beverages"}
    assert df.select(T.map_tokens("t", mapping).alias("m")).first().m == ["drinks", "beverages", "tea"]


def test_word_lists_of_any_size(spark, shipped_stop_words):
    """150,000 nouns with a plural each."""
    nouns = spark.range(150_000).select(F.concat(F.lit("w"), F.col("id").cast("string"), F.lit("b")).alias("lemma"))
    none = spark.createDataFrame([], "word string, replacement string")
    lists = T.WordLists.from_tables(shipped_stop_words, none, nouns, none.toDF("form", "lemma"))
    assert len(lists.lemmas) == 150_000
    df = spark.range(0, 300_000, 7).select(F.expr("concat('The W', id, 'bs, w', id, 'b')").alias("t"), "id")
    for row in df.select("id", T.clean_text("t", lists).alias("c")).collect():
        k = row.id
        assert row.c == (f"w{k}b w{k}b" if k < 150_000 else f"w{k}bs w{k}b")


def test_lowercase_in_any_locale(spark):
    text = "INFO İstanbul IŞIK ΣΑΣ É"
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    try:
        locale.setDefault(locale.forLanguageTag("tr"))
        df = spark.createDataFrame([(text,)], "t string")
        assert df.select(T.lowercase("t").alias("l")).first().l == text.lower()
    finally:
        locale.setDefault(before)
