"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each document gets a small set of *half keys*,
and every pair of them forms the key for one table (Andoni and Indyk, 2006). For example, 20 half keys of 4 minhashes
give 190 tables with keys of 8 minhashes, using 80 minhashes instead of 1,520.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wishlake.llm.batches import map_texts
from wishlake.llm.clusters import cluster_texts
from wishlake.llm.hashing import MinHasher, shingle_set
from wishlake.llm.rows import (
    join_doc_results,
    doc_key,
    unique_column_name,
    select_keyed_texts,
    read_corpus,
)
from wishlake.scratch import Workspace, stash

HALF_KEY_ROWS = 4


def min_half_keys(threshold: float, miss_rate: float) -> int:
    """Return the minimum number of half keys for a false negative rate of at most ``miss_rate`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    p_match = threshold**HALF_KEY_ROWS
    return next(
        n
        for n in count(2)
        if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1) <= miss_rate
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Documents are compared on their distinct shingles of ``shingle_words`` words; a shorter text is a single shingle.
    Every link is verified on the full shingle sets. A pair exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs far less often. Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    in the cluster) and ``kept`` (true for that document).

    A null, empty or blank text has no shingles and matches nothing. Null ids sort last, and ties on id are broken by a
    hash of the text. Duplicate rows get the same result.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["other_id"], col("doc_id").cast("long"))
        return {
            "n_shingles": result["n_shingles"],
            "component_id": component_id,
            "kept": result["kept"],
        }

    return join_doc_results(
        docs,
        _compute_dedup_results(docs, threshold, shingle_words, miss_rate),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Keep one row per cluster found by ``find_near_duplicates``, leaving the columns unchanged.

    Rows with the same id and text are deduplicated using a hash of all columns as the tiebreaker.
    """
    key_col = unique_column_name(docs, "_doc")
    rank_col = unique_column_name(docs, "_rank")
    duplicate_keys = (
        _compute_dedup_results(docs, threshold, shingle_words, miss_rate)
        .where("NOT kept")
        .select(col("doc").alias(key_col))
    )
    retained_docs = docs.withColumn(key_col, doc_key()).join(
        duplicate_keys, key_col, "left_anti"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(to_json(struct("*"))))
    return (
        retained_docs.withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _compute_dedup_results(
    docs: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> DataFrame:
    """Return ``n_shingles``, ``kept`` and ``other_id`` (the cluster's smallest id, if different) for each ``doc``."""
    hasher = MinHasher(min_half_keys(threshold, miss_rate), HALF_KEY_ROWS)

    def compute_signature(text: bytes) -> tuple:
        shingles = shingle_set(text, shingle_words)
        return len(shingles), xxh3_128_digest(shingles), hasher.keys([shingles])[0]

    texts = select_keyed_texts(docs)
    doc_span = struct("doc", lit(0).alias("start"), length("text").alias("end"))
    signature = map_texts(
        "text", compute_signature, "n_shingles long, digest binary, keys array<long>"
    )
    signature_rows = texts.select(
        doc_span.alias("place"), signature.alias("signature")
    ).select("place", "signature.*")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        signatures = workspace.stash(signature_rows, "signatures")
        clustered = cluster_texts(
            signatures.where("n_shingles > 0"),
            texts,
            lambda nodes: _assign_lsh_buckets(nodes, workspace),
            threshold,
            shingle_words,
            workspace,
        )
        per_doc = (
            signatures.select("place", "n_shingles", col("place").alias("first"))
            .unionByName(clustered, allowMissingColumns=True)
            .groupBy("place.doc")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min("first.doc").alias("first"),
            )
        )
        other_id = nullif("first.id", "doc.id").alias("other_id")
        doc_results = per_doc.select(
            "doc", "n_shingles", expr("first = doc").alias("kept"), other_id
        )
        return stash(doc_results, "near-duplicates")


def _assign_lsh_buckets(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, bucket)`` for each pair of a node's half keys. Skips unique half keys, which cannot collide."""
    half_keys = nodes.select("node", explode("keys").alias("half"))
    shared_keys = workspace.stash(
        half_keys.groupBy("half").count().where("count > 1").drop("count"), "halves"
    )
    candidates = (
        half_keys.join(shared_keys, "half", "left_semi")
        .groupBy("node")
        .agg(collect_list("half").alias("halves"))
    )
    return (
        workspace.stash(
            candidates.select("node", sort_array("halves").alias("halves")), "useful"
        )
        .select("node", "halves", posexplode("halves").alias("index", "one"))
        .select(
            "node", "one", explode(F.slice("halves", 1, col("index"))).alias("other")
        )
        .select("node", xxhash64("one", "other").alias("bucket"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and ``kept`` flag at a similarity threshold of 0.85."""
    clustered = find_near_duplicates(read_corpus(spark, data_dir), threshold=0.85)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY one, other, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
    FROM reach JOIN sizes USING (doc_id)
    GROUP BY doc_id, n_shingles
"""
