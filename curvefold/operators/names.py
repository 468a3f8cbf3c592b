"""Designations and canonical names.

The resolver's answers arrive as an ``(alias, name)`` table in which packed
numbers, packed provisional designations and plain designations are all
ordinary aliases. Resolution is a left equi-join of detections to a
one-row-per-alias dimension; adaptive execution broadcasts the dimension
when its measured size allows and otherwise splits the skewed partitions of
the busiest designation in a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.codebook import CATALOG_COLUMNS
from curvefold.functions import normalise_name
from curvefold.operators.common import null_safe_join, with_base


def alias_lookup(designations: DataFrame, strict: bool = True) -> DataFrame:
    """One row per alias that has a name: ``alias, name``.

    Repeated pairs collapse and pairs with a null name give nothing. An
    alias with two different names fails the job when ``strict`` (the
    check runs inside the aggregation, not as a separate job); otherwise
    the smallest name wins. Collecting an alias's (one or two) distinct names
    keeps this a hash aggregation rather than a sort.
    """
    named = designations.where(F.col("name").isNotNull())
    agg = named.groupBy("alias").agg(F.array_sort(F.collect_set("name")).alias("_names"))
    name = F.get(F.col("_names"), 0)
    if strict:
        name = F.when(
            F.array_size("_names") > 1,
            F.raise_error(F.concat(F.lit("alias resolves to two names: "), F.col("alias"))),
        ).otherwise(name)
    return agg.select("alias", name.cast("string").alias("name"))


def attach_names(detections: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join each detection's ``kast`` to the alias lookup.

    Detections with a null ``kast`` are dropped; unresolved ones keep a null
    name. The lookup has one row per alias, so no detection is multiplied.
    """
    dims = lookup.select(F.col("alias").alias("kast"), "name")
    cols = [c for c in detections.columns if c != "name"]
    return (detections.where(F.col("kast").isNotNull())
            .join(dims, on="kast", how="left")
            .select(*cols, "name"))


def resolve_names(detections: DataFrame, designations: DataFrame,
                  strict: bool = True) -> DataFrame:
    """Detections with their canonical ``name`` (the 22 columns plus name)."""
    return attach_names(detections.select(*CATALOG_COLUMNS), alias_lookup(designations, strict))


def named_only(named: DataFrame) -> DataFrame:
    """Keep detections that have a canonical name."""
    return named.where(F.col("name").isNotNull())


def changed_answers(old: DataFrame, new: DataFrame, strict: bool = True) -> DataFrame:
    """Aliases that two sets of resolver answers place differently: ``alias, old_name, new_name``.

    A name is null where an alias is unknown or has none. Of conflicting old
    answers the smallest name counts; new ones fail the job when ``strict``.
    """
    was = alias_lookup(old, strict=False).withColumnRenamed("name", "old_name")
    now = alias_lookup(new, strict).withColumnRenamed("name", "new_name")
    return was.join(now, "alias", "full").where(~F.col("old_name").eqNullSafe(F.col("new_name")))


def reconcile_partner_names(partner: DataFrame, named: DataFrame, designations: DataFrame,
                            strict: bool = True) -> DataFrame:
    """What each partner object should be called, by its number or designation.

    ``named`` are named detections of the primary stations. One row per distinct
    ``name, ssnamenr``: ``old_name`` as the crossmatch compares it, ``new_name``
    as the resolver answers for ``ssnamenr``, ``status`` ('same', 'renamed', or
    'unconfirmed' without an answer, which leaves the name as it is), and the
    detections under either name. Detections are counted before any join.
    """
    lookup = alias_lookup(designations, strict).select(F.col("alias").alias("ssnamenr"), F.col("name").alias("answer"))
    old = normalise_name("name")
    status = (F.when(F.col("answer").isNull(), "unconfirmed").when(F.col("answer") == F.col("old_name"), "same")
              .otherwise("renamed"))
    pairs = (partner.select("name", "ssnamenr").distinct().join(lookup, "ssnamenr", "left")
             .select("name", "ssnamenr", old.alias("old_name"), "answer")
             .select("name", "ssnamenr", "old_name", F.coalesce("answer", "old_name").alias("new_name"), status.alias("status")))
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    for side in ("old", "new"):
        pairs = pairs.join(counts.select(F.col("name").alias(f"{side}_name"), F.col("n").alias(f"n_{side}")), f"{side}_name", "left")
    return pairs.select("name", "ssnamenr", "old_name", "new_name", "status",
                        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_old", "n_new")))


def rename_partner_curves(partner: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Partner curves under the ``new_name`` of :func:`reconcile_partner_names`."""
    names = reconciled.select("name", "ssnamenr", "new_name")
    return null_safe_join(partner, names, ["name", "ssnamenr"]).withColumn("name", F.col("new_name")).select(*partner.columns)


def distinct_designations(detections: DataFrame) -> DataFrame:
    """Each non-null designation once, with its number of rows: ``kast, n_rows``."""
    return (detections.where(F.col("kast").isNotNull())
            .groupBy("kast").agg(F.count(F.lit(1)).alias("n_rows")))


def name_resolution_rate(detections: DataFrame, designations: DataFrame,
                         strict: bool = True) -> DataFrame:
    """One row: all detections, those with a canonical name, and their ratio."""
    lookup = alias_lookup(designations, strict).select(F.col("alias").alias("kast"), "name")
    joined = detections.select("kast").join(lookup, on="kast", how="left")
    return joined.agg(
        F.count(F.lit(1)).alias("total"), F.count("name").alias("named")
    ).select(
        "total", "named",
        F.try_divide(F.col("named").cast("double"), F.col("total").cast("double")).alias("rate"),
    )


def unresolved_designations(detections: DataFrame, designations: DataFrame) -> DataFrame:
    """Designations in use that resolve to no name: ``kast, reason, n_rows``.

    ``reason`` is 'null_name' when the resolver knows the alias but has no
    name for it, 'unknown' when it does not know the alias. Detections are
    counted per designation before the join, so the join sees one row per
    designation however skewed the catalogue is.
    """
    used = distinct_designations(detections)
    known = designations.groupBy(F.col("alias").alias("kast")).agg(
        F.max(F.col("name").isNotNull().cast("int")).alias("_has_name")
    )
    joined = used.join(known, on="kast", how="left")
    return joined.where(F.coalesce(F.col("_has_name"), F.lit(0)) == 0).select(
        "kast",
        F.when(F.col("_has_name").isNull(), F.lit("unknown"))
        .otherwise(F.lit("null_name")).alias("reason"),
        "n_rows",
    )


def alias_conflicts(designations: DataFrame) -> DataFrame:
    """Aliases with two or more distinct names: ``alias, n_names, names``."""
    per_alias = (designations.where(F.col("name").isNotNull())
                 .groupBy("alias").agg(F.collect_set("name").alias("_names")))
    return per_alias.where(F.array_size("_names") > 1).select(
        "alias",
        F.array_size("_names").cast("bigint").alias("n_names"),
        F.array_sort("_names").alias("names"),
    )


def designations_per_object(named: DataFrame, designations: DataFrame) -> DataFrame:
    """Per canonical name: aliases pointing to it, and designations and rows in use.

    Columns ``name, n_aliases, n_kast_used, n_detections``. Detections are
    first reduced to distinct ``(name, kast)`` pairs with counts, which a
    map-side partial aggregation does before any shuffle.
    """
    aliases = (designations.where(F.col("name").isNotNull())
               .groupBy("name").agg(F.count_distinct("alias").alias("n_aliases")))
    pairs = named_only(named).groupBy("name", "kast").agg(F.count(F.lit(1)).alias("_n"))
    used = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_kast_used"), F.sum("_n").alias("n_detections")
    )
    return aliases.join(used, on="name", how="left").select(
        "name", "n_aliases",
        F.coalesce("n_kast_used", F.lit(0)).cast("bigint").alias("n_kast_used"),
        F.coalesce("n_detections", F.lit(0)).cast("bigint").alias("n_detections"),
    )


def alias_graph_components(designations: DataFrame) -> DataFrame:
    """Connected sets of identifiers linked by alias-to-name rows.

    Returns ``node, component, size``: ``component`` is the smallest node
    string of the node's set. Label propagation over the distinct edges,
    with pointer jumping: each round a node takes the smallest label among
    itself and its neighbours, then the label of that label. Rounds stop
    when no label changes; each round's labels are checkpointed to the
    session's checkpoint folder to keep the plan short.
    """
    from curvefold.session import cut_lineage

    links = designations.where(F.col("name").isNotNull()).select(
        F.col("alias").alias("a"), F.col("name").alias("b"))
    edges = (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
             .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
             .where(F.col("src") != F.col("dst"))
             .distinct())
    nodes = (links.select(F.col("a").alias("node"))
             .unionByName(links.select(F.col("b").alias("node"))).distinct())
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    edges = cut_lineage(edges)
    changed = 1
    while changed:
        offers = edges.join(labels.withColumnRenamed("node", "src"), on="src").select(
            F.col("dst").alias("node"), "label")
        best = (labels.unionByName(offers).groupBy("node")
                .agg(F.min("label").alias("label")))
        jumped = best.alias("n").join(
            best.select(F.col("node").alias("_l"), F.col("label").alias("_ll")),
            F.col("n.label") == F.col("_l"), "left",
        ).select("node", F.least(F.col("n.label"), F.coalesce("_ll", F.col("n.label")))
                 .alias("label"))
        jumped = cut_lineage(jumped)
        # Labels only decrease, so the loop ends; one row of difference is enough to go on.
        changed = (jumped.alias("x").join(labels.alias("y"), on="node")
                   .where(F.col("x.label") != F.col("y.label")).limit(1).count())
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="label").select(
        "node", F.col("label").alias("component"), F.col("size").cast("bigint"))


# SQL statements of what the name queries return (see common.SQL_BASE).

RESOLVE_NAMES_SQL = with_base("""
SELECT "MJD_obs", "MJD_lc", "H", dm, filt, m, "V", "m1AU", delta, "R", "SOE", phi0, phi1,
       x, y, obs, kast, ra, dec, dx, dy, tol, name
FROM named
""")

DISTINCT_DESIGNATIONS_SQL = with_base("""
SELECT kast, count(*) AS n_rows FROM detections WHERE kast IS NOT NULL GROUP BY kast
""")

NAME_RESOLUTION_RATE_SQL = with_base("""
SELECT count(*) AS total, count(l.name) AS named,
       CASE WHEN count(*) > 0 THEN count(l.name) / count(*) END AS rate
FROM detections d LEFT JOIN lookup l ON d.kast = l.alias
""")

UNRESOLVED_DESIGNATIONS_SQL = with_base("""
SELECT d.kast,
       CASE WHEN EXISTS (SELECT 1 FROM designations g WHERE g.alias = d.kast)
            THEN 'null_name' ELSE 'unknown' END AS reason,
       count(*) AS n_rows
FROM detections d
WHERE d.kast IS NOT NULL AND d.kast NOT IN (SELECT alias FROM lookup)
GROUP BY d.kast
""")

ALIAS_CONFLICTS_SQL = with_base("""
SELECT alias, count(DISTINCT name) AS n_names, list_sort(list(DISTINCT name)) AS names
FROM designations WHERE name IS NOT NULL
GROUP BY alias HAVING count(DISTINCT name) > 1
""")

DESIGNATIONS_PER_OBJECT_SQL = with_base("""
SELECT a.name, a.n_aliases, coalesce(u.n_kast_used, 0) AS n_kast_used,
       coalesce(u.n_detections, 0) AS n_detections
FROM (SELECT name, count(DISTINCT alias) AS n_aliases FROM designations
      WHERE name IS NOT NULL GROUP BY name) a
LEFT JOIN (SELECT name, count(DISTINCT kast) AS n_kast_used, count(*) AS n_detections
           FROM named WHERE name IS NOT NULL GROUP BY name) u ON a.name = u.name
""")

ALIAS_GRAPH_COMPONENTS_SQL = with_base(""",
edges AS (
    SELECT alias AS src, name AS dst FROM designations WHERE name IS NOT NULL
    UNION SELECT name, alias FROM designations WHERE name IS NOT NULL
), nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT * FROM (
    WITH RECURSIVE reach(node, other) AS (
        SELECT node, node FROM nodes
        UNION
        SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
    )
    SELECT node, min(other) AS component, count(DISTINCT other) AS size
    FROM reach GROUP BY node
)
""")

RECONCILE_PARTNER_NAMES_SQL = with_base(""",
pairs AS (
    SELECT DISTINCT p.name, p.ssnamenr, replace(p.name, ' ', '_') AS old_name, l.name AS answer
    FROM partner_curves p LEFT JOIN lookup l ON p.ssnamenr = l.alias
), counts AS (SELECT name, count(*) AS n FROM station_rows GROUP BY name)
SELECT p.name, p.ssnamenr, p.old_name, coalesce(p.answer, p.old_name) AS new_name,
       CASE WHEN p.answer IS NULL THEN 'unconfirmed' WHEN p.answer = p.old_name THEN 'same' ELSE 'renamed' END AS status,
       coalesce(o.n, 0) AS n_old, coalesce(n.n, 0) AS n_new
FROM pairs p LEFT JOIN counts o ON o.name = p.old_name
LEFT JOIN counts n ON n.name = coalesce(p.answer, p.old_name)
""")
