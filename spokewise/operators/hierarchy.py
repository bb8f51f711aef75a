"""Walks over the payment hierarchy: roots and depths, whole-tree rollups, cycles, closures.

Every payment has at most one parent: the existing payment whose id equals its
``parent_id`` exactly.  Nothing in the data forbids cycles (a payment naming
itself, two naming each other), so every walk here ends on any input.

All walks are loops of distributed joins; no group or chain is collected to the
driver or to one task.  Each round's result is written to the session's shared
scratch folder and read back.  That cuts the lineage (a lost executor recomputes one
round, not the whole walk), keeps plans small, and gives Spark real sizes, by which it
chooses between broadcast and shuffle joins.

* Roots and depths use pointer jumping: each unresolved payment holds a pointer
  and a step count and, every round, jumps to its pointer's pointer, so a chain of
  length d resolves in about log2(d) rounds.  A payment resolves when its pointer
  reaches a resolved one.  A round in which nothing resolves proves that all
  payments left lie on or below a cycle, and the walk stops.
* Cycle members among those leftovers are found by repeatedly taking the image
  under a doubling pointer until it stops shrinking; cycle sizes come from
  propagating the smallest id around each loop, again by doubling.
* Delete requests find the nearest request at or above each payment by pointer jumping, then
  go from request to request in jumps that double.
* :func:`payments_below` walks down one level per round, anti-joining pairs already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.fines import wide_default
from spokewise.session import stored


def parent_links(payments: DataFrame) -> DataFrame:
    """(id, parent): ``parent`` is ``parent_id`` when it names an existing payment, else NULL.

    Base payments have no parent to look up.  They skip the join, in which their NULL
    keys would all meet in one partition.
    """
    ids = payments.select(F.col("id").alias("parent_id"), F.lit(True).alias("__exists"))
    linked = (payments.where(F.col("parent_id").isNotNull()).select("id", "parent_id")
              .join(ids, "parent_id", "left")
              .select("id", F.when(F.col("__exists"), F.col("parent_id")).alias("parent")))
    return linked.unionByName(payments.where(F.col("parent_id").isNull())
                              .select("id", F.col("parent_id").alias("parent")))


def _round(df: DataFrame) -> DataFrame:
    return stored(df, "payment-walk")


def resolve_roots(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pointer-jump every payment to its root.

    Returns ``(resolved, pending)``: resolved rows are (id, root, depth); pending
    rows (id) are the payments on or below a cycle, which reach no root.
    """
    links = _round(links)
    resolved = [links.where(F.col("parent").isNull())
                .select("id", F.col("id").alias("target"), F.lit(0).cast("bigint").alias("steps"))]
    pending = _round(links.where(F.col("parent").isNotNull())
                          .select("id", F.col("parent").alias("target"),
                                  F.lit(1).cast("bigint").alias("steps")))
    remaining = pending.count()
    while remaining:
        done = resolved[0]
        for part in resolved[1:]:
            done = done.unionByName(part)
        state = (done.withColumn("__resolved", F.lit(True))
                 .unionByName(pending.withColumn("__resolved", F.lit(False))))
        look = state.select(F.col("id").alias("target"), F.col("__resolved").alias("t_resolved"),
                            F.col("target").alias("t_target"), F.col("steps").alias("t_steps"))
        # after the first rounds few payments are pending: cut the lookup table down
        # to their targets first instead of shuffling the whole state every round
        look = look.join(pending.select("target"), "target", "left_semi")
        moved = _round(pending.join(look, "target", "inner")
                            .select("id", "t_resolved", F.col("t_target").alias("target"),
                                    (F.col("steps") + F.col("t_steps")).alias("steps")))
        newly = moved.where(F.col("t_resolved")).drop("t_resolved")
        still = moved.where(~F.col("t_resolved")).drop("t_resolved")
        left = still.count()
        if left == remaining:
            break
        resolved.append(newly)
        pending, remaining = still, left
    done = resolved[0]
    for part in resolved[1:]:
        done = done.unionByName(part)
    roots = done.select("id", F.col("target").alias("root"), F.col("steps").alias("depth"))
    # when nothing is pending the set is simply empty
    return roots, pending.select("id")


def payment_tree(payments: DataFrame) -> DataFrame:
    """Every payment's root and depth; both NULL on or below a cycle."""
    roots, looped = resolve_roots(parent_links(payments))
    return (roots.select(F.col("id").alias("payment_id"), F.col("root").alias("root_id"), "depth")
            .unionByName(looped.select(F.col("id").alias("payment_id"),
                                       F.lit(None).cast("string").alias("root_id"),
                                       F.lit(None).cast("bigint").alias("depth"))))


def deep_fine_rollup(payments: DataFrame) -> DataFrame:
    """Fines of each whole tree (root plus all payments below it, each counted once).

    Payments on or below a cycle reach no root and count nowhere.  The sum by root
    is partially aggregated map-side, so one huge tree does not load one task.
    """
    roots, _ = resolve_roots(parent_links(payments))
    fines = payments.select("id", wide_default("overtime_fine").alias("ot"),
                            wide_default("defect_fine").alias("df"))
    return (roots.join(fines, "id", "inner").groupBy(F.col("root").alias("root_id"))
            .agg(F.sum("ot").alias("overtime_fine"), F.sum("df").alias("defect_fine"),
                 F.count(F.lit(1)).alias("payments"))
            .select("root_id", "overtime_fine", "defect_fine",
                    (F.col("overtime_fine") + F.col("defect_fine")).alias("total_fine"), "payments"))


def cycle_members(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """(id, label, cycle_size) for the payments lying on a cycle; ``label`` is its smallest id.

    ``candidates`` (id) must be closed under the parent link, as the pending set
    of :func:`resolve_roots` is; every candidate then has a parent.
    """
    step = _round(links.join(candidates, "id", "left_semi")
                       .select("id", F.col("parent").alias("ptr")))
    image = _round(candidates.select("id").distinct())
    size = image.count()
    while size:
        # image <- ptr(image); ptr <- ptr o ptr (the pointer doubles its reach)
        nxt = _round(image.join(step, "id", "inner").select(F.col("ptr").alias("id")).distinct())
        step = _round(step.alias("a").join(step.alias("b"), F.col("a.ptr") == F.col("b.id"))
                           .select(F.col("a.id").alias("id"), F.col("b.ptr").alias("ptr")))
        new_size = nxt.count()
        image = nxt
        if new_size == size:
            break
        size = new_size
    if not size:
        return image.select("id", F.col("id").alias("label"), F.lit(None).cast("bigint").alias("cycle_size"))
    # label each loop with its smallest id by doubling windows along the loop
    state = _round(links.join(image, "id", "left_semi")
                        .select("id", F.col("parent").alias("ptr"), F.col("id").alias("label")))
    while True:
        look = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("p2"),
                            F.col("label").alias("l2"))
        nxt = _round(state.join(look, "ptr", "inner")
                          .select("id", F.col("p2").alias("ptr"), F.least("label", "l2").alias("label"),
                                  (F.col("label") != F.least("label", "l2")).alias("changed")))
        changed = nxt.where("changed").count()
        state = nxt.drop("changed")
        if not changed:
            break
    sizes = state.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_size"))
    return state.join(sizes, "label").select("id", "label", "cycle_size")


def find_payment_cycles(payments: DataFrame) -> DataFrame:
    """Payments whose parent chain returns to themselves, with the loop's size."""
    links = parent_links(payments)
    _, looped = resolve_roots(links)
    return cycle_members(links, looped).select(F.col("id").alias("payment_id"), "cycle_size")


def tree_integrity(payments: DataFrame) -> DataFrame:
    """Where each payment's chain of parents ends, summed up per end.

    Returns head_id, state, payments and damaged_adjustments.  A chain ends at a base payment
    (sound), at a payment whose parent does not exist (missing_parent) or in a loop, which
    its smallest id stands for.  Cutting each loop above that payment turns everything on
    and below it into a tree, which a second walk resolves.
    """
    links = _round(parent_links(payments))
    roots, looped = resolve_roots(links)
    heads = cycle_members(links, looped).where(F.col("id") == F.col("label")).select("id", F.lit(True).alias("__head"))
    cut = (links.join(looped, "id", "left_semi").join(heads, "id", "left")
           .select("id", F.when(F.col("__head").isNull(), F.col("parent")).alias("parent")))
    loops, _ = resolve_roots(cut)
    tops = payments.select(F.col("id").alias("root"), F.when(F.col("parent_id").isNull(), "sound")
                           .otherwise("missing_parent").alias("state"))
    ends = (roots.groupBy("root").agg(F.count(F.lit(1)).alias("payments")).join(tops, "root")
            .unionByName(loops.groupBy("root").agg(F.count(F.lit(1)).alias("payments")).withColumn("state", F.lit("loop"))))
    return ends.select(F.col("root").alias("head_id"), "state", "payments",
                       F.when(F.col("state") == "sound", 0).otherwise(F.col("payments")).cast("bigint")
                       .alias("damaged_adjustments"))


def nearest_requests(requested: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nearest requested payment at or above each payment, and above each request.

    Returns (request, member) for every payment at or below a request, and (request, next) for
    every request below another one.  Cutting the parent links of the requested payments makes
    each of them the root of what lies between it and the next requests below, so pointer
    jumping finds them in about log2(depth) rounds.  A request on a loop may have itself above.
    """
    asked = requested.where(F.col("request").isNotNull()).select(F.col("request").alias("id"), F.lit(True).alias("asked")).distinct()
    links = _round(parent_links(payments).join(asked, "id", "left"))
    roots, _ = resolve_roots(links.select("id", F.when(F.col("asked").isNull(), F.col("parent")).alias("parent")))
    members = _round(roots.join(asked.select(F.col("id").alias("root")), "root", "left_semi")
                     .select(F.col("root").alias("request"), F.col("id").alias("member")))
    above = _round(links.where(F.col("asked") & F.col("parent").isNotNull()).select("id", F.col("parent").alias("member"))
                   .join(members, "member").select(F.col("id").alias("request"), F.col("request").alias("next")))
    return members, above


def _twice(jumps: DataFrame) -> DataFrame:
    """Jumps (request, next) of twice the length."""
    return _round(jumps.withColumnRenamed("next", "middle").join(
        jumps.select(F.col("request").alias("middle"), "next"), "middle").select("request", "next"))


def requests_above(requests: DataFrame, above: DataFrame) -> DataFrame:
    """(request, upper): every request with itself and all requests above it, each once.

    The reach of each request doubles every round, so nested requests and loops end quickly.
    """
    reached = _round(requests.select("request", F.col("request").alias("upper")).distinct())
    size, jumps = reached.count(), above
    while True:
        further = jumps.join(reached.select(F.col("request").alias("next"), "upper"), "next").select("request", "upper")
        reached = _round(reached.unionByName(further).distinct())
        previous, size = size, reached.count()
        if size == previous:
            return reached
        jumps = _twice(jumps)


def with_requests_above(marked: DataFrame, above: DataFrame) -> DataFrame:
    """The ``marked`` requests (request) and all requests above any of them, each once."""
    marked = _round(marked.select("request").distinct())
    size, jumps = marked.count(), above
    while size:
        marked = _round(marked.unionByName(jumps.join(marked, "request").select(F.col("next").alias("request"))).distinct())
        previous, size = size, marked.count()
        if size == previous:
            break
        jumps = _twice(jumps)
    return marked


def request_closures(requested: DataFrame, payments: DataFrame) -> DataFrame:
    """(request, member): every payment at or below each requested payment.

    ``requested`` has one column ``request``; only values equal to an existing
    payment id start a closure.  A loop adds each payment once.
    """
    members, above = nearest_requests(requested, payments)
    pairs = requests_above(members.select("request"), above)
    return members.join(pairs, "request").select(F.col("upper").alias("request"), "member")


def payments_below(named: DataFrame, payments: DataFrame) -> DataFrame:
    """(request, member): every payment that a request names, and all below these, each once.

    ``named`` holds (request, member); a request may name several payments.
    """
    ids = payments.select(F.col("id").alias("member"))
    start = named.where(F.col("request").isNotNull() & F.col("member").isNotNull()).distinct()
    frontier = _round(start.join(ids, "member", "left_semi").select("request", "member"))
    kids = payments.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("member"), F.col("id").alias("child"))
    seen = [frontier]
    size = frontier.count()
    while size:
        everything = seen[0]
        for part in seen[1:]:
            everything = everything.unionByName(part)
        # a small frontier is broadcast and the child index streams past it without a
        # shuffle, so even a parent with a third of all payments as children loads no
        # single task; a large one takes a shuffle join that adaptive execution splits
        step = (frontier.join(kids, "member", "inner")
                .select("request", F.col("child").alias("member")).distinct()
                .join(everything, ["request", "member"], "left_anti"))
        frontier = _round(step)
        seen.append(frontier)
        size = frontier.count()
    out = seen[0]
    for part in seen[1:]:
        out = out.unionByName(part)
    return out


def _rentals_by_payment(histories: DataFrame) -> DataFrame:
    return histories.where(F.col("payment_id").isNotNull()).select(
        F.col("id").alias("history_id"), F.col("payment_id").alias("member"))


def delete_blockers(requested: DataFrame, payments: DataFrame, histories: DataFrame) -> DataFrame:
    """(request, member, history_id) for rentals whose payment lies at or below a requested one.

    The requested trees are few compared with rentals, so Spark can broadcast them
    and stream the rental table once without shuffling it.
    """
    members, above = nearest_requests(requested, payments)
    pairs = requests_above(members.select("request"), above)
    return (_rentals_by_payment(histories).join(members, "member").join(pairs, "request")
            .select(F.col("upper").alias("request"), "member", "history_id"))


def removable_payments(requested: DataFrame, payments: DataFrame, histories: DataFrame) -> DataFrame:
    """payment_id of the payments at or below a request that no rental blocks.

    What blocks a request blocks all requests above it too.  A payment thus goes if and only if
    the nearest request at or above it is free.
    """
    members, above = nearest_requests(requested, payments)
    used = members.join(_rentals_by_payment(histories), "member", "left_semi").select("request")
    return (members.join(with_requests_above(used, above), "request", "left_anti")
            .select(F.col("member").alias("payment_id")))


# Reference SQL (DuckDB): the same walks written as recursive queries that carry the
# path walked so far, so a loop stops when it would revisit a payment.
_LINKS_SQL = """
links AS (
  SELECT p.id, CASE WHEN q.id IS NOT NULL THEN p.parent_id END AS parent
  FROM payments p LEFT JOIN payments q ON q.id = p.parent_id
),
walk(start, node, steps, path) AS (
  SELECT id, id, 0, [id] FROM links
  UNION ALL
  SELECT w.start, l.parent, w.steps + 1, list_append(w.path, l.parent)
  FROM walk w JOIN links l ON l.id = w.node
  WHERE l.parent IS NOT NULL AND NOT list_contains(w.path, l.parent)
),
tree AS (
  SELECT k.id AS payment_id, e.node AS root_id, CAST(e.steps AS BIGINT) AS depth
  FROM links k LEFT JOIN (
    SELECT w.start, w.node, w.steps FROM walk w JOIN links l ON l.id = w.node WHERE l.parent IS NULL
  ) e ON e.start = k.id
)
"""

PAYMENT_TREE_SQL = f"WITH RECURSIVE {_LINKS_SQL} SELECT payment_id, root_id, depth FROM tree"

DEEP_FINE_ROLLUP_SQL = f"""
WITH RECURSIVE {_LINKS_SQL}
SELECT t.root_id,
       CAST(sum(coalesce(p.overtime_fine, 0)) AS BIGINT) AS overtime_fine,
       CAST(sum(coalesce(p.defect_fine, 0)) AS BIGINT) AS defect_fine,
       CAST(sum(coalesce(p.overtime_fine, 0)) + sum(coalesce(p.defect_fine, 0)) AS BIGINT) AS total_fine,
       count(*) AS payments
FROM tree t JOIN payments p ON p.id = t.payment_id
WHERE t.root_id IS NOT NULL
GROUP BY t.root_id
"""

TREE_INTEGRITY_SQL = """
WITH RECURSIVE walk(start, node, path) AS (
  SELECT id, id, [id] FROM payments
  UNION ALL
  SELECT w.start, p.parent_id, list_append(w.path, p.parent_id)
  FROM walk w JOIN payments p ON p.id = w.node JOIN payments q ON q.id = p.parent_id
  WHERE NOT list_contains(w.path, p.parent_id)
),
ends AS (
  SELECT w.start, p.parent_id, w.node, list_position(w.path, p.parent_id) AS back, w.path
  FROM walk w JOIN payments p ON p.id = w.node
  QUALIFY row_number() OVER (PARTITION BY w.start ORDER BY len(w.path) DESC) = 1
),
heads AS (
  SELECT CASE WHEN back > 0 THEN list_min(path[back:]) ELSE node END AS head_id,
         CASE WHEN back > 0 THEN 'loop' WHEN parent_id IS NULL THEN 'sound' ELSE 'missing_parent' END AS state
  FROM ends
)
SELECT head_id, state, count(*) AS payments, CASE WHEN state = 'sound' THEN 0 ELSE count(*) END AS damaged_adjustments
FROM heads GROUP BY head_id, state
"""

FIND_PAYMENT_CYCLES_SQL = """
WITH RECURSIVE links AS (
  SELECT p.id, CASE WHEN q.id IS NOT NULL THEN p.parent_id END AS parent
  FROM payments p LEFT JOIN payments q ON q.id = p.parent_id
),
walk(start, node, steps, path) AS (
  SELECT id, parent, 1, [parent] FROM links WHERE parent IS NOT NULL
  UNION ALL
  SELECT w.start, l.parent, w.steps + 1, list_append(w.path, l.parent)
  FROM walk w JOIN links l ON l.id = w.node
  WHERE w.node <> w.start AND l.parent IS NOT NULL AND NOT list_contains(w.path, l.parent)
)
SELECT start AS payment_id, CAST(min(steps) AS BIGINT) AS cycle_size FROM walk WHERE node = start GROUP BY start
"""
