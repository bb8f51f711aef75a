"""The NULL-spreading left join returns exactly what a plain left join returns."""

from __future__ import annotations

from spokewise.operators.joins import left_join_nullable


def test_null_keys_match_nothing_even_when_their_id_equals_a_key(spark):
    # the rental "p1" has no payment; its own id equals a payment id on purpose
    left = spark.createDataFrame([("p1", None), ("h2", "p1"), ("h3", "zz"), ("h4", None)],
                                 "history_id string, payment_id string")
    right = spark.createDataFrame([("p1", 10), (None, 99)], "key string, total bigint")
    got = sorted(tuple(r) for r in left_join_nullable(left, right, "payment_id", "key", "history_id")
                 .select("history_id", "payment_id", "total").collect())
    plain = sorted(tuple(r) for r in left.join(right, left.payment_id == right.key, "left")
                   .select("history_id", "payment_id", "total").collect())
    assert got == plain == [("h2", "p1", 10), ("h3", "zz", None), ("h4", None, None), ("p1", None, None)]
