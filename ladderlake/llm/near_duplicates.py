"""Near-duplicate detection using one-permutation MinHash (Li, Owen and Zhang, 2012) and LSH banding.

Documents with identical shingle sets are deduplicated first. Each bucket then yields a star graph from its minimum id
to every other member, which bounds the candidate edges by documents times bands. A task verifies all edges of one
centre against the full shingle sets. Members that fail become centres for the remaining members in turn, so an edge
between two members is found even if neither matches the original centre.

A star that is too large for one task is split into blocks, which are verified independently. Only unmatched nodes,
those left outside the star's largest component, then probe its other blocks. For stars with many blocks, prefix
filtering limits a node's probes to blocks that contain one of its rarest shingles, as any block with a match must
(Chaudhuri et al., 2006).
"""

from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ladderlake.llm.components import LINK_SCHEMA, connected_components
from ladderlake.llm.corpus import hint_shuffle_join, unused_column_name, text_or_empty
from ladderlake.llm.kernels import minhash
from ladderlake.llm.steps import (
    Store,
    repartition_and_sort,
    with_group_summary,
    workspace,
)
from ladderlake.operators.joins import lookup_join
from ladderlake.runtime import materialize

_SIGNATURE_SCHEMA = (
    "node long, n_bytes int, n_shingles long, set_digest binary, buckets array<long>"
)
# Minimum size counted per document when sizing blocks, which bounds the number of documents a task compares.
_MIN_DOCUMENT_BYTES = 2048
# Up to this many blocks, probing all of them is cheaper than prefix filtering.
_SMALL_STAR_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    With the default bands, the false negative rate is 5 in a million at exactly 80 percent similarity, and 6 in a
    billion at 85 percent. `block_bytes` is the amount of text a task compares at once, and only affects performance.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 40
    band_rows: int = 6
    block_bytes: int = 2 * 1024**2

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.percent > 100:
            raise ValueError("All settings must be positive, and percent at most 100")


def _n_blocks(config: SimilarityConfig) -> Column:
    clamped_bytes = least(
        greatest("n_bytes", lit(_MIN_DOCUMENT_BYTES)), lit(config.block_bytes)
    )
    return ceil(F.sum(clamped_bytes) / config.block_bytes)


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("centre", "node"), n_blocks_col)


def _build_candidate_stars(
    store: Store, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each `node` with the `centre` of every bucket it shares, and add the block count of that star."""
    members = signatures.select("node", "n_bytes", explode("buckets").alias("bucket"))
    edges = with_group_summary(
        members,
        "bucket",
        ["node"],
        "centre < last",
        centre=F.min("node"),
        last=F.max("node"),
    )
    edges = edges.select("centre", "node", "n_bytes").distinct()
    return store(
        with_group_summary(edges, "centre", ["node"], n_blocks=_n_blocks(config))
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    verify = partial(
        minhash.confirm_links, width=config.shingle_words, percent=config.percent
    )
    return repartition_and_sort(
        hint_shuffle_join(tiles).join(texts, "node"), "tile", "node", "is_guest"
    ).mapInArrow(verify, LINK_SCHEMA)


def _find_candidate_blocks(
    store: Store, members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """For each unmatched node (`is_stray`), find the blocks of its star that contain one of its rarest shingles.

    This prefix has one more shingle than a matching document can lack, so no match is missed.
    """
    add_shingles = partial(minhash.with_shingles, width=config.shingle_words)
    member_texts = members.join(texts, "node").withColumn("digest", F.hash("text"))
    shingle_sets = member_texts.mapInArrow(
        add_shingles,
        f"{member_texts.drop('text').schema.toNullable().toDDL()}, shingles array<long>",
    )
    shingles = store(
        shingle_sets.selectExpr(
            "*", f"size(shingles) * {100 - config.percent}L DIV 100 AS may_lack"
        )
        .withColumn("shingle", explode("shingles"))
        .withColumn("shingle", xxhash64("centre", "shingle"))
        .drop("shingles")
    )
    inverted_index = store(shingles.select("shingle", "block").distinct())
    frequencies = lookup_join(
        shingles.filter("is_stray"),
        store(inverted_index.groupBy("shingle").count()),
        ["shingle"],
        ["node"],
    )
    frequency_rank = row_number().over(
        Window.partitionBy("centre", "node", "digest").orderBy("count", "shingle")
    )
    prefixes = frequencies.withColumn("rarity", frequency_rank).filter(
        "rarity <= may_lack + 1 AND count > 1"
    )
    return prefixes.join(inverted_index.withColumnRenamed("block", "host"), "shingle")


def _build_probe_tiles(
    store: Store,
    stars: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build tiles that pair a block of a star with a similarly sized batch of the nodes probing it (`is_guest`)."""
    members = store(
        stars.join(components, "node", "left").withColumn(
            "parent", coalesce("parent", "node")
        )
    )
    component_sizes = members.groupBy("centre", "parent").count().groupBy("centre")
    largest_components = component_sizes.agg(
        expr("max(struct(count, parent)).parent AS main"), count("*").alias("n_parts")
    )
    members = store(
        lookup_join(
            members,
            store(largest_components.filter("n_parts > 1")),
            ["centre"],
            ["node"],
        )
        .withColumn("block", _block_id("n_blocks"))
        .selectExpr(
            "centre",
            "node",
            "n_bytes",
            "n_blocks",
            "block",
            "parent != main AS is_stray",
        )
    )
    has_many_blocks = col("n_blocks") > _SMALL_STAR_BLOCKS
    candidate_blocks = members.filter(col("is_stray") & ~has_many_blocks).selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS host"
    )
    if not members.filter(has_many_blocks).isEmpty():
        prefix_matches = _find_candidate_blocks(
            store, members.filter(has_many_blocks), texts, config
        )
        candidate_blocks = candidate_blocks.union(
            prefix_matches.select(candidate_blocks.columns).distinct()
        )
    probes = store(
        candidate_blocks.filter("host != block").selectExpr(
            "centre", "node", "n_bytes", "host AS block"
        )
    )
    batch_counts = probes.groupBy("centre", "block").agg(
        _n_blocks(config).alias("n_parties")
    )
    probes, targets = (
        df.join(batch_counts, ["centre", "block"]) for df in (probes, members)
    )
    probes = probes.withColumn("party", _block_id("n_parties"))
    targets = targets.selectExpr("*", "explode(sequence(0, n_parties - 1)) AS party")
    tile_exprs = ("xxhash64(centre, block, party) AS tile", "node")
    return probes.selectExpr(*tile_exprs, "true AS is_guest").union(
        targets.selectExpr(*tile_exprs, "false AS is_guest")
    )


def _find_duplicate_components(
    store: Store, texts: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return every non-root `node` with the root (minimum id) of its component as `parent`."""
    valid_signatures = signatures.filter("node IS NOT NULL AND n_shingles > 0")
    with_parents = store(
        with_group_summary(
            valid_signatures, "set_digest", ["node"], parent=F.min("node")
        )
    )
    stars = _build_candidate_stars(store, with_parents.filter("node = parent"), config)
    texts = store(texts.join(hint_shuffle_join(stars), "node", "left_semi"))
    tiles = stars.select(
        xxhash64("centre", _block_id("n_blocks")).alias("tile"),
        "node",
        lit(False).alias("is_guest"),
    )
    exact_match_edges = with_parents.filter("node != parent").select("node", "parent")
    components = connected_components(
        store, _verify_candidates(tiles, texts, config).union(exact_match_edges)
    )
    large_stars = stars.filter("n_blocks > 1")
    if large_stars.isEmpty():
        return components
    cross_block_edges = store(
        _verify_candidates(
            _build_probe_tiles(store, large_stars, components, texts, config),
            texts,
            config,
        )
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(store, components.union(cross_block_edges))
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the minimum id in the connected component. Words are compared after ASCII lowercasing, and
    shingles by 64-bit hash. A text shorter than a shingle counts as one shingle; a null text, or one without words,
    has no shingles and matches nothing. The similarity threshold is inclusive.

    Rows with the same id form one node with the edges of all their texts. A row with a null id matches nothing and is
    kept, with a null `component_id`. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    )
    minhash_params = {
        "width": config.shingle_words,
        "n_bands": config.n_bands,
        "band_rows": config.band_rows,
    }
    with workspace(docs.sparkSession) as store:
        signatures = store(
            texts.mapInArrow(
                partial(minhash.sign_documents, **minhash_params), _SIGNATURE_SCHEMA
            )
        )
        labelled = signatures.join(
            _find_duplicate_components(store, texts, signatures, config), "node", "left"
        )
        output_exprs = (
            "node AS doc_id",
            "n_shingles",
            "coalesce(parent, node) AS component_id",
            "parent IS NULL AS kept",
        )
        return materialize(labelled.selectExpr(*output_exprs))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, unmodified and deduplicated by id and text."""
    temp_col = unused_column_name(docs)
    duplicate_ids = (
        near_duplicate_groups(docs, config)
        .filter("NOT kept")
        .select(col("doc_id").alias(temp_col))
    )
    # Rows with a null id are partitioned by text hash, and the window reuses the join's shuffle.
    partition_key = coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))
    partitioned = docs.withColumn(temp_col, partition_key).repartition(temp_col)
    filtered = partitioned.join(
        duplicate_ids,
        (partitioned[temp_col] == duplicate_ids[temp_col]) & col("doc_id").isNotNull(),
        "left_anti",
    )
    dedup_window = Window.partitionBy(
        temp_col, "doc_id", xxhash64(text_or_empty())
    ).orderBy(lit(0))
    return (
        filtered.withColumn(temp_col, row_number().over(dedup_window))
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )
