"""Join helpers that keep the rental fact table evenly spread.

A left join on a nullable key sends every NULL-keyed row to the same shuffle
partition (all NULLs hash alike) although none of them can match.  More than half
of all rentals carry no payment, so :func:`left_join_nullable` joins on a pair
``(key is null, coalesce(key, row id))``: NULL-keyed rows then spread by their own
id and still match nothing, because every right-side pair has ``false`` first.
The result is the same as a plain left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       spread_by: str) -> DataFrame:
    """``left LEFT JOIN right ON left.left_key = right.right_key``, NULL keys spread.

    ``right_key`` must not be a column of ``left`` (rename first); ``spread_by`` is a
    non-NULL, well-spread column of ``left`` such as its primary key.  The right
    key column is dropped from the result.
    """
    lk, lnull = "__jk_l", "__jn_l"
    rk, rnull = "__jk_r", "__jn_r"
    l2 = left.withColumns({
        lnull: F.col(left_key).isNull(),
        lk: F.coalesce(F.col(left_key).cast("string"), F.col(spread_by).cast("string")),
    })
    r2 = (right.where(F.col(right_key).isNotNull())
          .withColumns({rnull: F.lit(False), rk: F.col(right_key).cast("string")})
          .drop(right_key))
    joined = l2.join(r2, (F.col(lnull) == F.col(rnull)) & (F.col(lk) == F.col(rk)), "left")
    return joined.drop(lk, lnull, rk, rnull)
