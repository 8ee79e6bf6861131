"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.corpus import checkpoint_pass, sample_by_hash

# Broadcast the sampled ids and labels up to this row count to avoid shuffling the texts.
_BROADCAST_ROWS = 1_000_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` ids, sampled by hash.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Null ids, labels other
    than 0 and 1, and ids with conflicting labels are dropped. Repeated labels are deduplicated.
    """
    valid = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid = valid.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    by_doc = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    matched = by_doc.filter("label = top").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled = sample_by_hash(
        checkpoint_pass(matched.drop("top"), "labels"), "doc_id", max_rows
    )
    if max_rows <= _BROADCAST_ROWS:
        sampled = F.broadcast(sampled)
    return docs.select("doc_id", "text").join(sampled, "doc_id")
