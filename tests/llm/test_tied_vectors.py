"""Many different vectors of one direction: the smallest keys are the nearest."""

from tillwise.llm.vector_search import nearest


def test_ties_go_to_the_smallest_keys(spark):
    rows = [(i, [2.0 ** (i * 7 % 60 - 30) * x for x in (1.0, 2.0, -3.0, 0.5)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id = 50")).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank)] == [0, 1, 2, 3, 4]
