"""Near-duplicate detection using MinHash, LSH banding and star-shaped candidate graphs.

Documents with identical shingle sets are deduplicated first. Within a bucket, each member is
compared only with the bucket's centre, so the edge count is linear in the bucket size. This alone
would miss a link between two members that are both dissimilar to the centre, so members of buckets
that still span multiple components go through an exact search. Bucket sizes are not capped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.corpus import Corpus, checkpoint_pass
from nightledger.llm.minhash import SIGNATURE_SCHEMA, MinHash
from nightledger.llm.set_links import (
    find_star_components,
    confirmed_links,
    merge_components,
)
from nightledger.llm.texts import make_text_udf
from nightledger.operators.rows import unique_column_name
from nightledger.operators.skew import skew_join


def near_duplicate_groups(
    docs: DataFrame, percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group documents into connected components at a Jaccard similarity threshold of ``percent``.

    Each document is represented by its set of word shingles, with ASCII letters lowercased; a text
    shorter than the shingle length forms one shingle. Every link is verified against the full sets.
    Returns all input rows with these columns added or replaced: ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` in the group) and ``kept`` (whether the row has that id).

    Texts that are null or have no words are never linked. Duplicate rows count as one document and
    get the same results. A row whose id is null or maps to different texts is excluded from
    comparisons: it is kept, and its ``n_shingles`` is null.
    """
    corpus = Corpus.of(docs)

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["size"],
            "component_id": F.coalesce(result["component"], "doc_id"),
            "kept": result["component"].eqNullSafe(result["doc"]),
        }

    return corpus.with_findings(
        _find_components(corpus, percent, minhash), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows ``near_duplicate_groups`` keeps, unchanged and deduplicated by id and text."""
    corpus = Corpus.of(docs)
    duplicates = _find_components(corpus, percent, minhash).filter("doc != component")
    duplicates = duplicates.select(F.col("doc").alias(corpus.address)).hint("merge")
    deduped = skew_join(corpus.rows, duplicates, corpus.address, "left_anti").drop(
        corpus.address
    )
    if not corpus.has_repeated_rows:
        return deduped
    # Spark keeps only the first row per group within each task before the shuffle.
    window = Window.partitionBy("doc_id", "text").orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    row_num_col = unique_column_name(deduped, "number")
    return (
        deduped.withColumn(row_num_col, F.row_number().over(window))
        .filter(f"{row_num_col} = 1")
        .drop(row_num_col)
    )


def _find_components(corpus: Corpus, percent: int, minhash: MinHash) -> DataFrame:
    """Return each ``doc`` with its shingle set ``size`` and connected ``component``."""
    texts = corpus.texts()
    signature_udf = make_text_udf(minhash.signatures, SIGNATURE_SCHEMA)
    signatures = texts.select("doc", signature_udf("text").alias("signature")).select(
        "doc", "signature.*"
    )
    signatures = checkpoint_pass(signatures, "signatures")
    representatives = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.expr("min(doc) AS doc"),
            F.expr("min(size) AS size"),
            F.expr("first(buckets) AS buckets"),
        )
    )
    representatives = checkpoint_pass(representatives, "signatures")

    members = _get_bucket_members(representatives)
    # The id list grows with the corpus, so always use a sort-merge join instead of a broadcast.
    candidates = texts.join(
        members.select("doc", "size").distinct().hint("merge"), "doc"
    )
    shingles = make_text_udf(minhash.shingle_sets, "binary")("text").alias("shingles")
    shingle_sets = checkpoint_pass(candidates.select("doc", "size", shingles), "sets")

    size_filter = (
        f"100 * least(size, centre_size) >= {percent} * greatest(size, centre_size)"
    )
    edges = members.filter(f"doc != centre AND {size_filter}")
    links = confirmed_links(
        edges.select("doc", "centre").distinct(), shingle_sets, percent
    )
    star_components = find_star_components(links)
    unresolved = checkpoint_pass(
        shingle_sets.join(_find_unresolved_docs(members, star_components), "doc"),
        "contested",
    )
    merged = merge_components(unresolved, percent)

    assignments = skew_join(
        signatures,
        representatives.selectExpr("digest", "doc AS node"),
        "digest",
        "left",
    )
    assignments = skew_join(assignments, star_components, "node", "left")
    assignments = assignments.withColumn(
        "component", F.coalesce("component", "node", "doc")
    )
    assignments = skew_join(assignments, merged, "component", "left")
    return assignments.selectExpr(
        "doc", "size", "coalesce(merged, component) AS component"
    )


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's ``centre``.

    The centre is the member with the most collisions across all of its buckets. Among edited copies
    this is the original, since each copy is more similar to it than to the other copies.
    """
    entries = signatures.selectExpr("doc", "size", "explode(buckets) AS bucket")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.expr("count(*) AS members"))
        .filter("members > 1")
    )
    collision_count = F.sum("members").over(Window.partitionBy("doc"))
    members = skew_join(entries, shared_buckets, "bucket").withColumn(
        "meetings", collision_count
    )
    members = checkpoint_pass(members, "members")
    centre_expr = "min_by(struct(doc AS centre, size AS centre_size), (-meetings, doc)) AS typical"
    centres = (
        members.groupBy("bucket").agg(F.expr(centre_expr)).select("bucket", "typical.*")
    )
    return checkpoint_pass(skew_join(members, centres, "bucket"), "stars")


def _find_unresolved_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc`` and ``component`` for the members of buckets that span multiple components.

    Two-member buckets are skipped because their only pair has already been compared.
    """
    assignments = skew_join(
        members.filter("members > 2"), components, F.expr("doc = node"), "left"
    )
    assignments = assignments.selectExpr(
        "bucket", "doc", "coalesce(component, doc) AS component"
    )
    buckets = assignments.groupBy("bucket").agg(
        F.expr("min(component) != max(component) AS mixed")
    )
    unresolved = skew_join(assignments, buckets.filter("mixed"), "bucket", "left_semi")
    return unresolved.drop("bucket").distinct()
