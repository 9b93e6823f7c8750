"""Property tests of query cleaning against the Python model of the rule."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.functions.text import clean_query, has_query_word
from tests import model

# Characters that exercise every branch of the rule: ASCII letters and digits,
# each kind of whitespace, punctuation, accented and non-Latin letters,
# no-break and ideographic spaces, emoji and combining marks.
ALPHABET = st.sampled_from(list("aAbBzZ09 \t\n\x0b\f\r-!'#.,é日\xa0　\U0001F600́"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=40))
def test_cleaning_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "q string")
    rows = df.select(clean_query("q").alias("c"), clean_query(clean_query("q")).alias("cc"),
                     has_query_word("q").alias("keep")).collect()
    for value, row in zip(values, rows):
        want = model.clean(value)
        assert row.c == want
        assert row.cc == want
        assert row.keep == (want != "")
        words = want.split(" ") if want else []
        assert len(words) == len(set(words))
        assert all(w.isascii() and w.isalnum() and w == w.lower() for w in words)


def test_null_query_stays_null(spark):
    df = spark.createDataFrame([(None,)], "q string")
    assert df.select(clean_query("q").alias("c")).collect()[0].c is None
    assert df.where(F.coalesce(has_query_word("q"), F.lit(False))).count() == 0
