"""Find near-duplicate documents as the connected components of an exact Jaccard join on word shingles.

``shingles`` builds the sets and ``token_groups`` joins them. Identical sets are deduplicated in between, so exact
duplicates enter the join only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import CHUNK_BYTES
from starsift.llm.rows import ROW_KEY, wrap_rows_with_key, store
from starsift.llm.shingles import build_frequency_ordered_sets
from starsift.llm.token_groups import (
    GROUP_TOKENS,
    find_all_links,
    build_groups,
    assign_leader_clusters,
    find_spanning_links,
    skip_leader_clustering,
)
from starsift.operators.components import label_connected_components
from starsift.operators.joins import lookup_join
from starsift.sources.scratch import release

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

_ROW_KEY_SQL = (
    "named_struct('no_id', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"
)


def find_similarity_components(
    docs_df: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    *,
    block_bytes: int = CHUNK_BYTES,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs_df``.

    A document's set holds its distinct shingles of ``width`` words, with ASCII letters lowercased; a shorter text is a
    single shingle. Shingles are compared by 64-bit hash. Two documents are linked if their Jaccard similarity is at
    least ``percent`` percent, and ``component_id`` is the smallest id in the connected component.

    A null or wordless text has an empty set and is never linked. Every row counts as a document, including duplicate
    rows and duplicate ids. A row with a null id is linked like any other, but ``component_id`` is null only if the
    component has no other id. Other columns are ignored, and empty input returns no rows. ``block_bytes`` and
    ``group_tokens`` bound per-task memory and do not affect the result. A very long text is processed as a single set,
    and its task needs about twenty times the text's size in memory.
    """
    component_cols = named_exprs(
        n_shingles="size", component_id="IF(first IS NULL, doc_id, first.doc_id)"
    )
    rows_df = _assign_components(docs_df, width, percent, block_bytes, group_tokens)
    return rows_df.select(
        "doc_id", *component_cols, *named_exprs(component_size="coalesce(n_rows, 1)")
    )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row with the smallest id per ``find_similarity_components`` component, with its columns unchanged."""
    clustered_df = _assign_components(
        docs_df, width, percent, CHUNK_BYTES, GROUP_TOKENS
    ).filter("first IS NOT NULL")
    keep_flags_df = clustered_df.groupBy(
        *ROW_KEY, *named_exprs(stays=f"{_ROW_KEY_SQL} <=> first")
    ).agg(*named_exprs(n="count(*)"))
    duplicate_keys_df = store(keep_flags_df.filter("NOT stays OR n > 1"))
    rows_df = wrap_rows_with_key(docs_df)

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            rows_df,
            keys_df.select(*ROW_KEY),
            ROW_KEY,
            how,
            null_safe=True,
            key_counts=duplicate_keys_df,
        )

    deduplicated_df = filter_by_keys(duplicate_keys_df, "left_anti")
    keep_one_keys_df = duplicate_keys_df.filter("stays")
    if not keep_one_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            filter_by_keys(keep_one_keys_df, "left_semi").dropDuplicates(list(ROW_KEY))
        )
    return deduplicated_df.select("row.*")


def find_similar_pairs(
    docs_df: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    *,
    group_tokens: int = GROUP_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return the links and membership of the Jaccard join. See ``find_similarity_components`` for sets and edge cases.

    The membership maps each row's ``doc_id`` to a ``representative``: the smallest id with the same set, or null if the
    set is empty. The links are all similar pairs of representatives, as ``left_id``, ``right_id`` and ``similarity``.
    Unlike components, links grow quadratically with the size of a near-duplicate cluster.
    """
    rows_df, distinct_sets_df = _deduplicate_sets(docs_df, width, percent, CHUNK_BYTES)
    representatives_df = store(
        rows_df.filter("size > 0")
        .groupBy("fingerprint")
        .agg(*named_exprs(representative="min(doc_id)"))
    )
    node_to_id_df = store(
        distinct_sets_df.join(representatives_df, "fingerprint").select(
            "node", "representative"
        )
    )
    groups_df = build_groups(skip_leader_clustering(distinct_sets_df), group_tokens)
    links_df = find_all_links(groups_df, percent, group_tokens)
    release(distinct_sets_df, groups_df)
    for endpoint in ("a", "b"):
        links_df = lookup_join(
            links_df, node_to_id_df.toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    id_cols = named_exprs(
        left_id="least(a_id, b_id)",
        right_id="IF(least(a_id, b_id) <=> a_id, b_id, a_id)",
    )
    membership_df = lookup_join(rows_df, representatives_df, "fingerprint").select(
        "doc_id", "representative"
    )
    return (
        links_df.select(*id_cols, *named_exprs(similarity="n_shared / n_union")),
        membership_df,
    )


def _deduplicate_sets(
    docs_df: DataFrame, width: int, percent: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's key, set ``size`` and ``fingerprint``, and the distinct sets that are join candidates."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    sets_df = build_frequency_ordered_sets(
        docs_df, width, percent, block_bytes
    ).withColumn("node", monotonically_increasing_id())
    sets_df = store(sets_df)
    rows_df = store(sets_df.select(*ROW_KEY, "size", "fingerprint", "node"))
    distinct_sets_df = store(
        sets_df.filter("oddness IS NOT NULL")
        .drop(*ROW_KEY)
        .dropDuplicates(["fingerprint"])
    )
    release(sets_df)
    return rows_df, distinct_sets_df


def _assign_components(
    docs_df: DataFrame, width: int, percent: int, block_bytes: int, group_tokens: int
) -> DataFrame:
    """Return each row's key and set ``size``, and its component's ``first`` row and ``n_rows`` (null if singleton)."""
    rows_df, distinct_sets_df = _deduplicate_sets(docs_df, width, percent, block_bytes)
    labels_df = _label_components(distinct_sets_df, percent, group_tokens)

    by_fingerprint = rows_df.filter("size > 0").groupBy("fingerprint")
    by_fingerprint = by_fingerprint.agg(
        *named_exprs(first=f"min({_ROW_KEY_SQL})", n_rows="count(*)", node="min(node)")
    )
    sets_df = store(
        by_fingerprint.join(labels_df, "fingerprint", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    totals_df = sets_df.groupBy("label").agg(
        *named_exprs(first="min(first)", n_rows="sum(n_rows)")
    )
    components_df = store(totals_df.filter("n_rows > 1"))
    membership_df = store(
        lookup_join(
            sets_df.select("fingerprint", "label"), components_df, "label", "inner"
        ).drop("label")
    )
    release(labels_df, sets_df, components_df)
    return lookup_join(rows_df, membership_df, "fingerprint")


def _label_components(sets_df: DataFrame, percent: int, group_tokens: int) -> DataFrame:
    """Materialize each set's ``fingerprint`` and ``label``, its component's canonical node. Releases ``sets_df``."""
    clusters_df = assign_leader_clusters(sets_df, percent)
    release(sets_df)
    groups_df = build_groups(clusters_df, group_tokens)
    edges_df = find_spanning_links(groups_df, percent, group_tokens)
    release(groups_df)
    merged_labels_df = label_connected_components(edges_df)
    relabelled_df = lookup_join(
        clusters_df.select("fingerprint", "label"),
        merged_labels_df.toDF("label", "merged"),
        "label",
    )
    labels_df = store(
        relabelled_df.select(
            "fingerprint", *named_exprs(label="coalesce(merged, label)")
        )
    )
    release(clusters_df, edges_df, merged_labels_df)
    return labels_df
