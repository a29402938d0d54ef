import pytest

from ranklane.operators import monitoring as mon


@pytest.mark.parametrize(
    "counts,expected",
    [([10, 10, 10, 10], 0.0), ([], 0.0), ([0, 0, 0], 0.0), ([0, 0, 0, 0, 100], 0.8), ([1, 1, 1, 97], 0.72)],
)
def test_gini_vectors(spark, counts, expected):
    df = spark.createDataFrame([(f"i{i}", c) for i, c in enumerate(counts)], "item_id string, served long")
    got = mon.gini_of_counts(df).first()["gini"]
    assert got == pytest.approx(expected, abs=1e-9)
