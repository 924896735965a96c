"""Properties of validation over generated rows (odd values included)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldgate import validate

ENTRIES = [("office", ["notEmpty"]), ("age", ["notNull"]), ("name", ["notEmpty", "notNull"])]

# generated made-up rows, odd values included
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["", " ", "Ana", "ANA", "Ána", "x" * 50])),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=200)),
        st.one_of(st.none(), st.sampled_from(["", "RIO", "rio ", "  "])),
    ),
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_split_laws(spark, data):
    df = spark.createDataFrame(data, "name string, age bigint, office string").repartition(3)
    res = validate(df, ENTRIES)
    ok = [tuple(r) for r in res.ok.collect()]
    ko = res.ko.collect()
    assert Counter(ok) + Counter(tuple(r)[:3] for r in ko) == Counter(data)
    assert all(len(r["failed_validations"]) >= 1 for r in ko)
    assert validate(res.ok, ENTRIES).ko.count() == 0
    one = validate(df.coalesce(1), ENTRIES)

    def key(r):
        return tuple(r)[:3] + tuple(tuple(e) for e in r["failed_validations"])

    assert Counter(map(key, one.ko.collect())) == Counter(map(key, ko))
    assert Counter(map(tuple, one.ok.collect())) == Counter(ok)
