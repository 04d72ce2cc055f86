"""The reporting hierarchy: levels, headcounts and unreachable employees.

Levels come from pointer jumping (log-depth rounds); headcounts fold
bottom-up one level at a time.  Each round is checkpointed so lineage stays
short however deep the tree is, and no step materialises ancestor paths,
so work grows with the number of employees, not with depth times size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def climb_to_anchors(nodes: DataFrame, anchor_kind: Column) -> DataFrame:
    """Distance from every node up to the anchor its manager chain ends at.

    ``nodes`` holds (id, manager_id) plus any columns ``anchor_kind`` needs;
    ``anchor_kind`` names the kind of anchor a node is (NULL for ordinary
    nodes).  Pointer jumping: each round every unresolved node jumps to its
    target's target, doubling the distance covered, so a chain of depth d
    resolves in about log2(d) rounds instead of d.  Once every node within
    2^k steps of an anchor is resolved, a round that resolves nothing proves
    the rest never reach one (they lie on or under a cycle).  Returns
    (id, kind, dist) for resolved nodes; anchors have dist 0.
    """
    checkpoint_root(nodes.sparkSession)
    state = nodes.select("id", anchor_kind.alias("kind"),
                         F.when(anchor_kind.isNull(), F.col("manager_id")).alias("jump"),
                         F.when(anchor_kind.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist")).checkpoint()
    settled_count = state.where(F.col("kind").isNotNull()).count()
    while True:
        targets = state.select(F.col("id").alias("jump"), F.col("kind").alias("_t_kind"),
                               F.col("jump").alias("_t_jump"), F.col("dist").alias("_t_dist"))
        stepped = state.where(F.col("kind").isNull()).join(targets, "jump", "inner")
        resolved_now = F.col("_t_kind").isNotNull()
        moved = stepped.select("id", F.col("_t_kind").alias("kind"),
                               F.when(resolved_now, F.lit(None)).otherwise(F.col("_t_jump")).alias("jump"),
                               (F.col("dist") + F.col("_t_dist")).alias("dist"))
        state = state.where(F.col("kind").isNotNull()).unionByName(moved).checkpoint()
        now_settled = state.where(F.col("kind").isNotNull()).count()
        if now_settled == settled_count:
            return state.where(F.col("kind").isNotNull()).select("id", "kind", "dist")
        settled_count = now_settled


def hierarchy_levels(employees: DataFrame) -> DataFrame:
    """Reachable employees with their level (roots, with NULL manager, are level 1)."""
    anchors = climb_to_anchors(employees.select("id", "manager_id"),
                               F.when(F.col("manager_id").isNull(), F.lit("root")))
    levels = anchors.where(F.col("kind") == "root").select("id", (F.col("dist") + 1).cast("int").alias("level"))
    return employees.join(levels, "id", "inner").select("id", "name", "manager_id", "level")


def hierarchy_headcount(employees: DataFrame) -> DataFrame:
    """Direct and total reports of every reachable employee.

    After round k an employee's count covers the 2**k levels from their own
    down; each round adds the counts of those 2**k levels below, so the number
    of rounds grows with the logarithm of the depth.
    """
    levels = hierarchy_levels(employees).select("id", "manager_id", "level").checkpoint()
    direct = levels.groupBy(F.col("manager_id").alias("id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    covered = levels.select("id", F.lit(1).cast("bigint").alias("people"))
    above = levels.where(F.col("manager_id").isNotNull()).select("id", F.col("manager_id").alias("above")).checkpoint()
    while not above.isEmpty():
        more = above.join(covered, "id").groupBy(F.col("above").alias("id")).agg(F.sum("people").alias("_more"))
        covered = (covered.join(more, "id", "left")
                   .select("id", (F.col("people") + F.coalesce("_more", F.lit(0))).alias("people")).checkpoint())
        further = above.select(F.col("id").alias("above"), F.col("above").alias("_further"))
        above = above.join(further, "above").select("id", F.col("_further").alias("above")).checkpoint()
    return (levels.join(covered, "id").join(direct, "id", "left")
            .select("id", F.col("level").cast("int"), F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                    (F.col("people") - 1).alias("total_reports")))


def hierarchy_anomalies(employees: DataFrame) -> DataFrame:
    """Why each unreachable employee is unreachable: orphan, self_managed, cycle or under_cycle.

    One climb anchors chains both at roots (NULL manager) and at employees
    whose manager id matches no employee: chains ending at the latter are
    orphans.  Chains that reach no anchor loop; peeling employees nobody in
    that set reports to leaves exactly the cycle members.
    """
    emp = employees.select("id", "manager_id").checkpoint()
    ids = emp.select(F.col("id").alias("manager_id"), F.lit(True).alias("_known")).distinct()
    marked = emp.join(ids, "manager_id", "left")
    kind = (F.when(F.col("manager_id").isNull(), F.lit("root"))
            .when(F.col("_known").isNull(), F.lit("orphan")))
    anchors = climb_to_anchors(marked, kind)
    orphans = anchors.where(F.col("kind") == "orphan").select("id")
    reachable = anchors.where(F.col("kind") == "root").select("id")
    core = emp.join(anchors.select("id"), "id", "left_anti").checkpoint()
    size = core.count()
    while size:
        managers = core.select(F.col("manager_id").alias("id")).distinct()
        nxt = core.join(managers, "id", "left_semi").checkpoint()
        n = nxt.count()
        if n == size:
            break
        core, size = nxt, n
    on_cycle = core.select("id", F.lit(True).alias("_on_cycle"))
    unreachable = emp.join(reachable, "id", "left_anti")
    classified = (unreachable.join(orphans.withColumn("_orphan", F.lit(True)), "id", "left")
                  .join(on_cycle, "id", "left"))
    reason = (F.when(F.col("_orphan"), "orphan")
              .when(F.col("manager_id") == F.col("id"), "self_managed")
              .when(F.col("_on_cycle"), "cycle")
              .otherwise("under_cycle"))
    return classified.select("id", "manager_id", reason.alias("reason"))
