"""Properties over generated inputs: exact split sizes, preserved label totals,
unit-length TF-IDF rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagwright.operators import features
from tagwright.operators import responses as R

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(data=st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "", "d e"]), st.sampled_from(["Pay", "Staff"]),
              st.one_of(st.none(), st.integers(min_value=0, max_value=3))),
    min_size=1, max_size=30))
def test_consolidation_keeps_label_totals(spark, data):
    rows = [(1, i, t, [(lab, v)]) for i, (t, lab, v) in enumerate(data)]
    coded = spark.createDataFrame(
        rows, "file_id bigint, row_no bigint, response string, marks array<struct<label:string,value:bigint>>"
    )
    labels = sorted({lab for _, lab, _ in data})
    wide = R.consolidate(coded, labels)
    long = R.explode_values(wide, labels, ["response"])
    got = {r.label: r.total for r in long.groupBy("label").agg(F.sum("value").alias("total")).collect()}
    for lab in labels:
        assert got[lab] == sum(v for t, lb, v in data if lb == lab and v is not None and t != "")


@SETTINGS
@given(texts=st.lists(st.text(alphabet="ab c_1é!", min_size=0, max_size=12), min_size=1, max_size=12, unique=True))
def test_tfidf_rows_have_unit_length(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "response string")
    counts = features.term_counts(df)
    vocab = features.top_vocabulary(counts, 3)
    idf = features.idf_weights(counts, vocab, len(texts))
    norms = features.tfidf(counts, idf).groupBy("response").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(abs(r.n - 1.0) < 1e-9 for r in norms)
