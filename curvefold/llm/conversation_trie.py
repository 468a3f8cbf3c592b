"""A prefix trie of conversations, found by blocks of turns.

Conversations that begin alike share nodes of the trie. Turns are first put into
blocks of fixed length, and whole blocks are compared by digest. Only where a
group of conversations goes on with different blocks are the turns inside these
blocks compared, to find where they part. Everywhere else a block's turns belong
to the same conversations as the block.

A node is known by the digest of its turns: the exclusive or of one digest per
turn and place, 128 bits in all. It can be taken over the turns of a block and
over blocks in turn, so that no conversation is ever held as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvefold.llm.ordered_digest import EMPTY, ordered_digest
from curvefold.session import cut_lineage, scratch_path

BLOCK = 4


def _turns(conversations: DataFrame) -> DataFrame:
    """Every turn as two hashes bound to its place, and its number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.size(F.array_remove(F.split(text, r"[ \t-\r]+"), ""))
    return conversations.where("place is not null").select(
        "conv_id", "place", F.xxhash64("place", role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role, "place").alias("b"), words.cast("bigint").alias("words"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Distinct blocks: what came before, the turns inside, and who goes through them.

    ``before_a, before_b`` is the node where a block starts, ``a, b`` the node
    where it ends, after ``depth`` turns.
    """
    block = F.floor((F.col("place") - 1) / BLOCK).alias("block")
    own = turns.groupBy("conv_id", block).agg(
        F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"), F.max("place").alias("depth"),
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "words"))).alias("turns"))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    return (own.withColumn("a", F.bit_xor("own_a").over(so_far)).withColumn("b", F.bit_xor("own_b").over(so_far))
            .withColumn("before_a", F.col("a").bitwiseXOR(F.col("own_a")))
            .withColumn("before_b", F.col("b").bitwiseXOR(F.col("own_b"))).drop("own_a", "own_b"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """All nodes but the root: ``depth, a, b``, the same of their parent, smallest
    member ``conv_id``, members ``n_convs`` and the ``words`` of the last turn."""
    start = ["block", "before_a", "before_b"]
    groups = blocks.groupBy(*start, "depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns").alias("turns"))
    groups = cut_lineage(groups)
    # First blocks all start at the root, and nearly always differ.
    ways = groups.where("block > 0").groupBy(*start).agg(F.count("*").alias("ways"))
    parted = groups.join(ways.where("ways > 1"), start, "left_semi").unionByName(groups.where("block = 0"))
    united = groups.where("block > 0").join(ways.where("ways = 1"), start, "left_semi")

    def inside(rows: DataFrame) -> DataFrame:
        """One row per turn of a block, with the nodes before and behind it."""
        first = F.struct(F.col("before_a").alias("pa"), F.col("before_b").alias("pb"), F.col("before_a").alias("a"),
                         F.col("before_b").alias("b"), F.lit(0).cast("bigint").alias("depth"),
                         F.lit(0).cast("bigint").alias("words"))
        steps = F.aggregate("turns", F.array(first), lambda done, t: F.array_append(done, F.struct(
            F.element_at(done, -1)["a"].alias("pa"), F.element_at(done, -1)["b"].alias("pb"),
            F.element_at(done, -1)["a"].bitwiseXOR(t["a"]).alias("a"),
            F.element_at(done, -1)["b"].bitwiseXOR(t["b"]).alias("b"),
            t["place"].cast("bigint").alias("depth"), t["words"].alias("words"))))
        return rows.select("conv_id", "n_convs", F.inline(F.slice(steps, 2, BLOCK)))

    refined = inside(parted).groupBy("depth", "a", "b", "pa", "pb").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"))
    return refined.unionByName(inside(united).select(refined.columns))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` with ``values`` summed over each node and all nodes below it.

    Nodes are known by ``conv_id, depth`` and name the ``parent_conv_id`` of the
    node above. In each round a node hands what it has gathered to an ancestor
    twice as far up, so rounds grow with the logarithm of the depth.
    """
    step, rows = 1, cut_lineage(nodes.withColumn("above", F.col("parent_conv_id")))
    while rows.where("above is not null").limit(1).count():
        gifts = rows.where("above is not null").groupBy(
            F.col("above").alias("conv_id"), (F.col("depth") - step).alias("depth")).agg(
            *(F.sum(v).alias(f"more_{v}") for v in values))
        further = rows.select(F.col("conv_id").alias("above"), (F.col("depth") + step).alias("depth"),
                              F.col("above").alias("next"))
        rows = cut_lineage(
            rows.join(gifts, ["conv_id", "depth"], "left").join(further, ["above", "depth"], "left")
            .select(*nodes.drop(*values).columns, F.col("next").alias("above"),
                    *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values)))
        step *= 2
    return rows.drop("above")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of conversations, its root included.

    ``conversations`` has a turn per row: ``conv_id``, its ``place`` from 1 on,
    ``role`` and ``text``; null ones count as empty. A row whose place is null
    says that a conversation exists, with or without turns. Rows without conv_id
    are left out; without any conversation there is no node.

    Returns ``conv_id``, the smallest member, and ``depth``, which name the node
    together; ``parent_conv_id`` of the node above; ``n_convs`` members;
    ``n_children``; ``n_leaves`` without children below it, itself included;
    ``saved_tokens``, the words that members after the first need not store
    again, summed over the subtree; and ``ends_sha256``, the digest of the
    comma-joined ids of conversations that end at the node.
    """
    spark = conversations.sparkSession
    known = conversations.where("conv_id is not null").withColumns(
        {"conv_id": F.col("conv_id").cast("bigint"), "place": F.col("place").cast("bigint")})
    path = scratch_path(spark, "blocks")
    _blocks(_turns(known)).write.parquet(path)
    blocks = spark.read.parquet(path)
    members = known.select("conv_id").distinct()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()

    found = cut_lineage(_nodes(blocks))
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"),
                           F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "words"]
    top = spark.createDataFrame([(root["conv_id"], 0, None, root["n_convs"], 0)] if root["n_convs"] else [],
                                ", ".join(f"{c} bigint" for c in columns))
    nodes = cut_lineage(
        found.where("depth = 1").withColumn("parent_conv_id", F.lit(root["conv_id"]).cast("bigint")).select(columns)
        .unionByName(found.where("depth > 1").join(parents, ["depth", "pa", "pb"]).select(columns)).unionByName(top))
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children", "lone"])

    # A lone conversation is a chain that ends in one leaf. Only shared nodes need sums.
    shared = subtree_sums(
        nodes.where("n_convs > 1 or depth = 0").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).cast("bigint").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    lone = nodes.where("n_convs = 1 and depth > 0").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.lit(1).cast("bigint").alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"))

    last = blocks.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("x")).select(
        F.col("conv_id").alias("member"), "x.*")
    ends = (last.join(found.select("depth", "a", "b", "conv_id"), ["depth", "a", "b"]).select("conv_id", "depth", "member")
            .unionByName(members.join(blocks.select("conv_id").distinct(), "conv_id", "left_anti").select(
                F.lit(root["conv_id"]).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"),
                F.col("conv_id").alias("member"))))
    digests = ordered_digest(ends, ["conv_id", "depth"], F.col("member"), F.col("member").cast("string"), ",")
    return (shared.unionByName(lone).join(digests, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.lit(EMPTY)).alias("ends_sha256")))
