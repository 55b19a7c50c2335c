"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes.
Candidate pairs come from joining on the first ordering's prefixes and must also share a prefix
shingle under every other ordering. Only pairs that pass all filters are compared exactly. Based on
Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bit_count,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    shiftright,
    size,
    stack,
    struct,
)

from orderlapse.llm.components import connected_components
from orderlapse.llm.frames import settle, make_temp_column_names, exclude_doc_ids
from orderlapse.llm.numbering import row_hash
from orderlapse.llm.shingle_sets import PARITY_WORDS, profile_documents
from orderlapse.sources.scratch import passing_steps


class JaccardJoin:
    """Link pairs of ``documents`` (doc_id, text) with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its
    set of ``width``-word shingles, identified by 64-bit hashes; a shorter text yields a single
    shingle. Texts are never truncated. A null or blank text has an empty set and no links. Rows
    with the same doc_id are merged into one document with the union of their shingles. Rows with a
    null doc_id are excluded, other columns are ignored, and empty input produces empty output.

    Documents with identical sets form an equivalence class, represented in the join by its
    smallest doc_id. Shingles are counted in blocks of ``block_bytes`` of text, and a task needs
    about ten times that much memory. Above a terabyte, use larger blocks so that the messages
    exchanged between them do not become too small.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
        block_bytes: int = 8 << 20,
    ) -> None:
        if width < 1 or orders < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and orders must be positive, and threshold above 0 and up to 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._orders = orders
        self._profiles = settle(
            profile_documents(documents, width, self._threshold, orders, block_bytes)
        )
        self._linkable = self._profiles.filter(col("digest").isNotNull())
        class_ids = self._linkable.groupBy("digest").agg(F.min("id").alias("class_id"))
        self._classes = settle(
            self._linkable.join(class_ids.hint("rebalance"), "digest").drop(
                "digest", "shared"
            )
        )
        self._leaders = self._classes.filter(col("id") == col("class_id"))

    def members(self) -> DataFrame:
        """Return doc_id, n_shingles and class_id for every document."""
        return self._profiles.join(
            self._classes.select("id", "class_id"), "id", "left"
        ).select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            coalesce("class_id", "id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return all links between classes as left_id < right_id, n_common and similarity.

        A cluster of n distinct near-duplicates has up to n * (n - 1) / 2 links. If only the
        clusters are needed, :meth:`components` finds them without evaluating most of these pairs.
        """
        postings = self._with_parity(_build_prefix_postings(self._leaders))
        pairs = self._meet(postings, postings, col("left_id") < col("right_id"))
        return self._verified(pairs)

    def link_counts(self) -> DataFrame:
        """Return each document's doc_id, n_shingles, class_id and ``n_links`` to other documents.

        Exact duplicates are counted from class sizes and never expanded into pairs, so this costs
        no more than :meth:`links`.
        """
        class_sizes = self._classes.groupBy("class_id").count()
        edges = stack(lit(2), "left_id", "right_id", "right_id", "left_id")
        neighbours = (
            self.links()
            .select(edges.alias("own", "class_id"))
            .join(class_sizes, "class_id")
        )
        duplicate_counts = class_sizes.withColumn("count", col("count") - 1)
        partial_counts = duplicate_counts.union(neighbours.select("own", "count"))
        counts = partial_counts.groupBy("class_id").agg(F.sum("count").alias("n_links"))
        joined = self.members().join(counts.hint("rebalance"), "class_id", "left")
        return joined.select("doc_id", "n_shingles", "class_id", "n_links").fillna(
            0, "n_links"
        )

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id and class_id for every document.

        component_id is the smallest doc_id in the connected component. The first pass compares
        each class with one hub per prefix shingle, which connects near-duplicate clusters in linear
        work. The second pass verifies all candidate pairs that still span different components, so
        no link that would merge two components is missed.
        """
        initial_components = connected_components(self._verified(self._hub_pairs()))
        cross_edges = self._verified(self._pairs_across(initial_components)).select(
            col("left_group").alias("left_id"), col("right_group").alias("right_id")
        )
        members = self.members().withColumn("component_id", col("class_id"))
        for mapping in (initial_components, connected_components(cross_edges)):
            members = _relabel_by_component(members, "component_id", mapping)
        return members.select("doc_id", "n_shingles", "component_id", "class_id")

    def _with_parity(self, postings: DataFrame) -> DataFrame:
        return postings.join(self._leaders.select("id", "n_shared", "parity"), "id")

    def _hub_pairs(self) -> DataFrame:
        """Pair each posting with its shingle's hub.

        The hub is the set with the highest commonness, the likeliest original of the others.
        """
        postings = _build_prefix_postings(self._leaders, "commonness")
        hub_id = min_by("id", struct(-col("commonness"), "id"))
        hubs = (
            postings.groupBy("shingle").agg(hub_id.alias("right_id")).hint("rebalance")
        )
        pairs = postings.join(hubs, "shingle").select(
            col("id").alias("left_id"), "right_id"
        )
        return pairs.filter(col("left_id") != col("right_id")).distinct()

    def _pairs_across(self, components: DataFrame) -> DataFrame:
        """Return the candidate pairs whose sets belong to different components.

        Each shingle's largest component is on only one side of the join, to avoid self-joining it.
        """
        labelled = _relabel_by_component(
            self._leaders.withColumn("group", col("id")), "group", components
        )
        postings = _build_prefix_postings(labelled, "group")
        cross_group_shingles = (
            postings.groupBy("shingle", "group")
            .count()
            .groupBy("shingle")
            .agg(
                max_by("group", struct("count", "group")).alias("largest"),
                count("*").alias("groups"),
            )
            .filter(col("groups") > 1)
        )
        postings = settle(
            self._with_parity(
                postings.join(cross_group_shingles.hint("rebalance"), "shingle")
            )
        )
        minority_postings = postings.filter(col("group") != col("largest"))
        left = col("left_group")
        right = col("right_group")
        is_canonical_pair = (right == col("right_largest")) | (left < right)
        return self._meet(
            minority_postings, postings, is_canonical_pair, "left_group", "right_group"
        )

    def _meet(
        self, left: DataFrame, right: DataFrame, condition: Column, *extra_cols: str
    ) -> DataFrame:
        """Join postings on shingle and return the candidate pairs that pass the positional filter.

        Each posting is first matched to the feasible set sizes for its shingle, then joined only to
        sets of those sizes. Pages that share a template but fall just below the threshold are thus
        never paired, and the parity bound prunes most remaining pairs before they are shuffled.
        """
        left = _prefix_columns(left, "left")
        right = _prefix_columns(right, "right")
        is_feasible = self._enough(least("left_rest", "right_rest"))
        join_keys = ["right_shingle", "right_size"]
        sizes = right.groupBy(*join_keys).agg(F.max("right_rest").alias("right_rest"))
        probes = left.join(sizes, col("left_shingle") == col("right_shingle")).filter(
            is_feasible
        )
        pairs = probes.drop("right_rest").join(right, join_keys)
        pairs = pairs.filter(
            condition & is_feasible & self._enough(_parity_overlap_bound())
        )
        return pairs.select("left_id", "right_id", *extra_cols).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass every prefix filter and then the exact similarity check."""
        filtered = _with_both(pairs, self._leaders.select("id", "prefixes"))
        for order in range(1, self._orders):
            prefixes = col("left_prefixes")[order], col("right_prefixes")[order]
            filtered = filtered.filter(arrays_overlap(*prefixes))
        candidates = _with_both(
            filtered.select(*pairs.columns),
            self._linkable.select("id", "size", "shared"),
        )
        overlap = size(array_intersect("left_shared", "right_shared")).cast("long")
        similarity = overlap / (col("left_size") + col("right_size") - overlap)
        return candidates.filter(self._enough(overlap)).select(
            *pairs.columns, overlap.alias("n_common"), similarity.alias("similarity")
        )

    def _enough(self, overlap: Column) -> Column:
        union_size = col("left_size") + col("right_size") - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``documents``, keeping the smallest doc_id per :class:`JaccardJoin` component.

    If several rows share that doc_id, the one with the smallest hash is kept. Documents without
    words and rows with a null doc_id have no links, so they are kept. All columns are preserved.
    """
    with passing_steps():
        components = JaccardJoin(documents, width, threshold).components()
        duplicates = settle(components.filter(col("doc_id") != col("component_id")))
    deduplicated = exclude_doc_ids(documents, duplicates)
    if (
        documents.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return deduplicated
    (rank_col,) = make_temp_column_names(documents, "copy")
    id_window = Window.partitionBy("doc_id").orderBy(row_hash(documents))
    # A simple filter on the rank lets each task emit only one row per duplicate doc_id.
    ranked = deduplicated.filter("doc_id IS NOT NULL").withColumn(
        rank_col, row_number().over(id_window)
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(deduplicated.filter("doc_id IS NULL"))
    )


def _build_prefix_postings(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the first ordering's prefixes; ``rest`` is the suffix length from each shingle."""
    exploded = profiles.select(
        "*", posexplode(col("prefixes")[0]).alias("place", "shingle")
    )
    suffix_length = col("n_shared") - col("place")
    return exploded.select(
        "shingle", "id", "size", suffix_length.alias("rest"), *extra_cols
    )


def _parity_overlap_bound() -> Column:
    left = col("left_parity")
    right = col("right_parity")
    hamming_distance = sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_WORDS)
    )
    return shiftright(
        col("left_n_shared") + col("right_n_shared") - hamming_distance, 1
    )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(f"{prefix}_{column}" for column in df.columns))


def _with_both(pairs: DataFrame, details: DataFrame) -> DataFrame:
    return pairs.join(_prefix_columns(details, "left"), "left_id").join(
        _prefix_columns(details, "right"), "right_id"
    )


def _relabel_by_component(
    df: DataFrame, label_col: str, components: DataFrame
) -> DataFrame:
    """Replace each value of ``label_col`` with its component ID, if it has one."""
    joined = df.join(components.withColumnRenamed("id", label_col), label_col, "left")
    return joined.withColumn(label_col, coalesce("component", label_col)).drop(
        "component"
    )
