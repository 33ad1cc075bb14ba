"""Near-duplicate clustering with MinHash LSH, without enumerating all pairs in a bucket.

1. Texts with identical shingle sets are linked to one representative, and only it is processed.
2. Representatives that share a band are candidates. Each is compared with one leader, the most
   central text across its buckets, which resolves a cluster of near-duplicates in linear time.
3. Unresolved buckets are pooled by leader and compared exactly, in tiles of bounded size. The
   leader and its matches form the pool's head cluster and are never compared with each other.
   Large pools are reduced first: texts with too little shingle overlap, such as those that only
   quote a common passage, are pruned by count, and matches of any head cluster member join it.
4. Alternating large-star and small-star steps turn the confirmed edges into connected components.
"""

from __future__ import annotations

from itertools import count
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import keep_first
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.llm.minhash import MinHash
from dealtrail.llm.support.batches import add_columns, map_groups
from dealtrail.llm.support.findings import DOCUMENT_KEY, select_document_keys, stored
from dealtrail.operators.graph import connected_components
from dealtrail.sources.scratch import materialize

SHINGLES_PER_STRIPE = 400_000
# Per-text overhead added to the shingle count, which limits the number of short texts in a stripe.
TEXT_WEIGHT = 200
# Head cluster expansion continues while each iteration absorbs at least this fraction of non-members.
MIN_GAIN = 0.1


def near_duplicate_groups(
    documents: DataFrame,
    method: MinHash = MinHash(),
    stripe_shingles: int = SHINGLES_PER_STRIPE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are split on ASCII whitespace and ASCII-lowercased. Each connected component of
    near-duplicates is identified by its minimum id, and that document is kept. Text with no words
    matches nothing. Rows that share an id count as one document with all their edges. Rows with a
    null id have no component and are kept. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.

    Each task compares two stripes of about ``stripe_shingles``; this does not affect the result.
    """

    def compute_groups() -> DataFrame:
        texts = select_document_keys(documents, "text")
        sketch_schema = "n_shingles long, digest binary, signature binary"
        sketched = add_columns(texts, method.sketch, sketch_schema, "text").drop("text")
        with_node_ids = sketched.withColumn("node", F.monotonically_increasing_id())
        sketches = materialize(with_node_ids, "sketches")
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        links = _links(eligible, texts, method, stripe_shingles)
        edges = links.filter("doc_id <> label").selectExpr(
            "greatest(doc_id, label) AS high", "least(doc_id, label) AS low"
        )
        components = connected_components(edges).toDF("doc_id", "least")
        return skew_join(sketches, components, "doc_id").selectExpr(
            *DOCUMENT_KEY,
            "n_shingles",
            "coalesce(least, doc_id) AS component_id",
            "least IS NULL AS kept",
        )

    return stored(documents.sparkSession, "near-duplicates", compute_groups)


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, unchanged and deduplicated by document key."""
    duplicates = near_duplicate_groups(documents, method).filter("NOT kept")
    keyed_rows = select_document_keys(documents, F.struct("*").alias("row"))
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    unique_rows = keyed_rows.withColumn("turn", F.row_number().over(window)).filter(
        "turn = 1"
    )
    deduplicated = unique_rows.join(
        duplicates.select(*DOCUMENT_KEY).distinct(), list(DOCUMENT_KEY), "left_anti"
    )
    return deduplicated.select("row.*")


def _links(
    sketches: DataFrame, texts: DataFrame, method: MinHash, stripe_shingles: int
) -> DataFrame:
    """Return (``doc_id``, ``label``) edges with the same components as the near-duplicate graph."""
    representatives = materialize(
        keep_first(sketches, ["digest"], DOCUMENT_KEY), "originals"
    )
    exact_matches = skew_join(
        sketches, representatives.selectExpr("digest", "doc_id AS label"), "digest"
    )
    members = materialize(_find_shared_buckets(representatives, method), "buckets")
    with_leaders = representatives.drop("digest").join(_select_leaders(members), "node")
    candidates = skew_join(texts, with_leaders, DOCUMENT_KEY, "inner").dropDuplicates(
        ["node"]
    )
    candidates = materialize(candidates, "candidates")
    labels = materialize(_assign_to_leaders(candidates, method), "labels")
    node_texts = candidates.select("node", "signature", "text")
    pools = materialize(_find_unresolved_pools(members, labels), "pools")
    if not _find_large_pools(pools, stripe_shingles).isEmpty():
        pools = _prune_unmatchable_texts(pools, node_texts, method, stripe_shingles)
        pools = _expand_head_clusters(pools, node_texts, method, stripe_shingles)
    tiles = _assign_comparison_tiles(pools, node_texts, stripe_shingles)
    tile_edges = map_groups(
        tiles, ["pool", "low", "high"], method.connect, "doc_id long, label long"
    )
    return union_by_name(
        df.select(tile_edges.columns)
        for df in (tile_edges, pools, labels, exact_matches)
    )


def _find_shared_buckets(representatives: DataFrame, method: MinHash) -> DataFrame:
    """Return members of non-singleton buckets, ranked by the total size of their shared buckets."""
    node_buckets = representatives.select(
        "node", F.explode(method.buckets("signature")).alias("bucket")
    )
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = skew_join(node_buckets, bucket_sizes, "bucket", "inner")
    return members.select("bucket", "node", F.struct(centrality, "node").alias("rank"))


def _select_leaders(members: DataFrame) -> DataFrame:
    bucket_leaders = members.groupBy("bucket").agg(F.max("rank").alias("best"))
    candidate_leaders = skew_join(
        members.drop("rank"), bucket_leaders, "bucket", "inner"
    )
    return candidate_leaders.groupBy("node").agg(F.max("best").alias("leader"))


def _assign_to_leaders(candidates: DataFrame, method: MinHash) -> DataFrame:
    """Set each candidate's ``anchor`` and ``label`` to its leader if they match, else to itself."""
    leaders = candidates.selectExpr(
        "node AS anchor",
        "doc_id AS label",
        "signature AS their_signature",
        "text AS their_text",
    )
    followers = candidates.withColumn("anchor", F.col("leader.node")).filter(
        "anchor <> node"
    )
    pairs = skew_join(followers, leaders, "anchor", "inner")
    input_cols = ("signature", "text", "their_signature", "their_text")
    matches = add_columns(pairs, method.confirm, "linked boolean", *input_cols).filter(
        "linked"
    )
    return candidates.join(
        matches.select("node", "anchor", "label"), "node", "left"
    ).selectExpr(
        "node",
        "doc_id",
        "n_shingles",
        "leader",
        "coalesce(anchor, node) AS anchor",
        "coalesce(label, doc_id) AS label",
    )


def _find_unresolved_pools(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-label buckets once per pool, flagging those in the head cluster."""
    labeled_members = members.select("bucket", "node").join(labels, "node")
    buckets = labeled_members.groupBy("bucket").agg(
        F.max("leader")["node"].alias("pool"),
        (F.min("label") < F.max("label")).alias("open"),
    )
    pool_members = skew_join(members, buckets.filter("open"), "bucket", "inner")
    labeled_pools = pool_members.select("pool", "node").distinct().join(labels, "node")
    return labeled_pools.selectExpr(
        "pool", "node", "doc_id", "n_shingles", "label", "anchor = pool AS follows"
    )


def _compute_pool_sizes(pools: DataFrame, stripe_shingles: int) -> DataFrame:
    """Count each pool's stripes outside (``outer``) and inside (``inner``) its head cluster."""
    weight = F.col("n_shingles") + TEXT_WEIGHT
    inner_weight = F.sum(F.when(F.col("follows"), weight).otherwise(0))
    outer_weight = F.sum(weight) - inner_weight
    return pools.groupBy("pool").agg(
        F.ceil(outer_weight / stripe_shingles).alias("outer"),
        F.when(F.sum(weight) > stripe_shingles, F.ceil(inner_weight / stripe_shingles))
        .otherwise(0)
        .alias("inner"),
        F.min("n_shingles").alias("smallest"),
    )


def _find_large_pools(pools: DataFrame, stripe_shingles: int) -> DataFrame:
    """Return the sizes of pools with multiple outer stripes, where tiling replicates every text."""
    return _compute_pool_sizes(pools, stripe_shingles).filter(F.col("outer") > 1)


def _prune_unmatchable_texts(
    pools: DataFrame, node_texts: DataFrame, method: MinHash, stripe_shingles: int
) -> DataFrame:
    """Drop texts from large pools that cannot have a near-duplicate with a different label.

    A text's overlap with any single text is bounded by its overlap with the union of all of them.
    """

    def compute_shingles(texts):
        return [[shingles.view("int64") for shingles in method.shingle_sets(texts)]]

    large_pool_members = skew_join(
        pools, _find_large_pools(pools, stripe_shingles), "pool", "inner"
    )
    texts = (
        large_pool_members.select("node", "label").distinct().join(node_texts, "node")
    )
    shingle_sets = add_columns(texts, compute_shingles, "shingles array<long>", "text")
    node_shingles = materialize(
        shingle_sets.select("node", "label", "shingles"), "shingles"
    ).selectExpr("node", "label", "explode(shingles) AS shingle")
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("shared")
    )
    overlaps = (
        skew_join(node_shingles, shingle_flags.filter("shared"), "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    max_overlap = F.coalesce("count", F.lit(0))
    can_match = method.reaches_threshold(
        max_overlap, F.col("n_shingles"), F.greatest(max_overlap, "smallest")
    )
    unmatchable = (
        large_pool_members.join(overlaps, "node", "left")
        .filter(~can_match)
        .select("pool", "node")
    )
    return materialize(pools.join(unmatchable, ["pool", "node"], "left_anti"), "pools")


def _expand_head_clusters(
    pools: DataFrame, node_texts: DataFrame, method: MinHash, stripe_shingles: int
) -> DataFrame:
    """Expand each large pool's head cluster with transitively connected near-duplicates.

    Each iteration compares every outer stripe with just one resampled stripe of the head cluster.
    This resolves a sparse cluster, where few texts match the leader directly, in linear time.
    """
    prev_n_outer = inf
    for iteration in count():
        pool_sizes = _find_large_pools(pools, stripe_shingles).filter(
            F.col("inner") > 0
        )
        (n_outer,) = pool_sizes.agg(F.sum("outer")).first()
        if not n_outer or n_outer > (1 - MIN_GAIN) * prev_n_outer:
            break
        tiles = _assign_expansion_tiles(pools, pool_sizes, node_texts, iteration)
        new_members = map_groups(
            tiles, ["pool", "tile"], method.recruit, "pool long, node long, head long"
        )
        updated_pools = pools.join(new_members, ["pool", "node"], "left").withColumns(
            {
                "label": F.coalesce("head", "label"),
                "follows": F.expr("follows OR head IS NOT NULL"),
            }
        )
        pools = materialize(updated_pools.drop("head"), "pools")
        prev_n_outer = n_outer
    return pools


def _assign_expansion_tiles(
    pools: DataFrame, pool_sizes: DataFrame, node_texts: DataFrame, iteration: int
) -> DataFrame:
    """Combine each outer stripe with a sample of the head cluster into a single-stripe ``tile``."""
    n_outer = F.col("outer")
    n_stripes = F.when(F.col("follows"), F.col("inner")).otherwise(n_outer)
    first_tile = F.pmod(F.xxhash64("node", F.lit(iteration)), n_stripes)
    sampled = (
        skew_join(pools, pool_sizes, "pool", "inner")
        .filter(first_tile < n_outer)
        .join(node_texts, "node")
    )
    tile_id = F.explode(F.sequence(first_tile, n_outer - 1, n_stripes))
    return sampled.withColumn("tile", tile_id).withColumn("stripe", F.lit(0))


def _assign_comparison_tiles(
    pools: DataFrame, node_texts: DataFrame, stripe_shingles: int
) -> DataFrame:
    """Replicate each text to the ``low, high`` tiles that pair its stripe with another or itself."""
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    pool_sizes = _compute_pool_sizes(pools, stripe_shingles).filter(n_outer > 0)
    is_inner = F.col("follows") & (n_inner > 0)
    stripe = F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_stripes = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    texts = skew_join(pools, pool_sizes, "pool", "inner").join(node_texts, "node")
    replicated = texts.select(
        "pool",
        "label",
        "signature",
        "text",
        stripe.alias("stripe"),
        F.explode(paired_stripes).alias("partner"),
    )
    tile_cols = {
        "low": F.least("stripe", "partner"),
        "high": F.greatest("stripe", "partner"),
    }
    return replicated.withColumns(tile_cols).drop("partner")
