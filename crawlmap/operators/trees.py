"""Parent-pointer trees: page slug paths, category paths, cycles.

Pages point to parent pages and categories to parent categories; 0 means
root.  Dumps contain broken pointers (to rows that do not exist) and loops.

``resolve_tree`` walks every tree top-down: the roots first (parent 0 or a
parent that is not a node of the site), then the children of the previous
level.  Each level is one join of the frontier against the non-root nodes,
which are materialised once.  Levels are chained four at a time inside one
plan and checkpointed together, so the number of passes is the depth of the
deepest tree divided by four, independent of the number of sites or nodes.

Nodes left over are exactly those on a loop or below one.  They are walked
bottom-up with the set of visited ids until the walk would revisit a node,
which is the semantics of a broken tree: the path starts at the last new
node.  Lineage is cut after every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.session import cut_lineage

LEVELS_PER_PASS = 4


def _children(inner: DataFrame, frontier: DataFrame) -> DataFrame:
    parents = frontier.select("site_id", F.col("id").alias("parent"), F.col("path").alias("_ppath"),
                              F.col("depth").alias("_pdepth"), F.col("broken").alias("_pbroken"),
                              F.col("ancestors").alias("_panc"))
    return (inner.join(parents, ["site_id", "parent"])
            .select("site_id", "id",
                    F.concat(F.col("_ppath"), F.lit("/"), F.col("label")).alias("path"),
                    (F.col("_pdepth") + 1).alias("depth"),
                    F.col("_pbroken").alias("broken"),
                    F.array_append(F.col("_panc"), F.col("id")).alias("ancestors")))


def _top_down(inner: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Resolve levels below ``roots``, ``LEVELS_PER_PASS`` levels per materialised pass."""
    levels = [roots]
    frontier = roots
    while True:
        chunk, level = [], frontier
        for step in range(LEVELS_PER_PASS):
            level = _children(inner, level)
            chunk.append(level.withColumn("_step", F.lit(step)))
        done = chunk[0]
        for part in chunk[1:]:
            done = done.unionByName(part)
        done = cut_lineage(done)
        levels.append(done.drop("_step"))
        frontier = done.where(F.col("_step") == LEVELS_PER_PASS - 1).drop("_step")
        if frontier.isEmpty():
            return levels


def _walk_loops(residual: DataFrame) -> DataFrame:
    """Bottom-up walk of nodes on or below a loop, stopping before a revisit."""
    steps = residual.select("site_id", F.col("id").alias("cur"), F.col("parent").alias("_next"))
    labels = residual.select("site_id", F.col("id").alias("_next"), F.col("label").alias("_nlabel"))
    edges = cut_lineage(steps.join(labels, ["site_id", "_next"]))
    state = cut_lineage(residual.select(
        "site_id", "id", F.col("id").alias("cur"), F.col("label").alias("path"),
        F.array(F.col("id")).alias("ancestors"), F.lit(None).cast("bigint").alias("repeat")))
    finished = []
    while not state.isEmpty():
        moved = cut_lineage(
            state.join(edges, ["site_id", "cur"])
            .withColumn("_hit", F.array_contains(F.col("ancestors"), F.col("_next"))))
        finished.append(moved.where("_hit").select("site_id", "id", "path", "ancestors",
                                                   F.col("_next").alias("repeat")))
        state = (moved.where(~F.col("_hit"))
                 .select("site_id", "id", F.col("_next").alias("cur"),
                         F.concat(F.col("_nlabel"), F.lit("/"), F.col("path")).alias("path"),
                         F.array_append(F.col("ancestors"), F.col("_next")).alias("ancestors"),
                         F.col("repeat")))
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    return done.select("site_id", "id", "path", F.size("ancestors").alias("depth"),
                       F.lit(False).alias("broken"), F.lit(True).alias("cycle"),
                       (F.col("repeat") == F.col("id")).alias("on_cycle"), "ancestors")


def resolve_tree(nodes: DataFrame) -> DataFrame:
    """Slug path, depth and ancestors of every node of (site_id, id, parent, label).

    ``ancestors`` lists the node's walk from itself up to the root-most node
    reached.  ``broken`` marks a walk that ended at a missing parent,
    ``cycle`` one that ended at a revisit, and ``on_cycle`` a node that is its
    own ancestor.
    """
    known = nodes.select("site_id", F.col("id").alias("parent"), F.lit(True).alias("_known"))
    tagged = nodes.join(known, ["site_id", "parent"], "left")
    roots = cut_lineage(
        tagged.where((F.col("parent") == 0) | F.col("_known").isNull())
        .select("site_id", "id", F.col("label").alias("path"), F.lit(1).alias("depth"),
                (F.col("parent") != 0).alias("broken"), F.array(F.col("id")).alias("ancestors")))
    inner = cut_lineage(
        tagged.where((F.col("parent") != 0) & F.col("_known").isNotNull())
        .select("site_id", "id", "parent", "label"))
    levels = _top_down(inner, roots)
    resolved = levels[0]
    for level in levels[1:]:
        resolved = resolved.unionByName(level)
    resolved = resolved.select("site_id", "id", "path", "depth", "broken",
                               F.lit(False).alias("cycle"), F.lit(False).alias("on_cycle"), "ancestors")
    residual = cut_lineage(inner.join(resolved.select("site_id", "id"), ["site_id", "id"], "left_anti"))
    if residual.isEmpty():
        return resolved
    return resolved.unionByName(_walk_loops(residual))


def page_tree(posts: DataFrame) -> DataFrame:
    pages = posts.where(F.col("post_type") == "page").select(
        "site_id", "id", F.col("post_parent").alias("parent"), F.col("post_name").alias("label"))
    return resolve_tree(pages)


def page_paths(posts: DataFrame) -> DataFrame:
    """Slug path of every page (any status) through all its ancestors."""
    return page_tree(posts).select("site_id", "id", "path", "depth", "broken", "cycle")


def page_tree_cycles(posts: DataFrame) -> DataFrame:
    """Pages that are their own ancestor, with the number of pages on the loop."""
    return (page_tree(posts).where("on_cycle")
            .select("site_id", "id", F.col("depth").alias("cycle_size")))


def category_nodes(term_taxonomy: DataFrame, terms: DataFrame) -> DataFrame:
    cats = (term_taxonomy.where(F.col("taxonomy") == "category")
            .groupBy("site_id", "term_id").agg(F.min("parent").alias("parent")))
    slugs = terms.select("site_id", "term_id", "slug")
    return (cats.join(slugs, ["site_id", "term_id"], "left")
            .select("site_id", F.col("term_id").alias("id"), "parent", F.col("slug").alias("label")))


def category_tree(term_taxonomy: DataFrame, terms: DataFrame) -> DataFrame:
    return resolve_tree(category_nodes(term_taxonomy, terms))


def category_paths(term_taxonomy: DataFrame, terms: DataFrame, tree: DataFrame | None = None) -> DataFrame:
    """Slug path of every category through its ancestor categories."""
    tree = tree if tree is not None else category_tree(term_taxonomy, terms)
    return tree.select("site_id", F.col("id").alias("term_id"), "path", "depth")
