"""Data-quality checks on the source tables and reconciliation against history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import full_name
from nightledger.functions.clock import timestamp_literal
from nightledger.functions.versions import is_current
from nightledger.operators.rows import union_all
from nightledger.operators.scd import attribute_columns
from nightledger.operators.similarity import find_similar_pairs
from nightledger.operators.skew import skew_join


def find_key_violations(
    extract: DataFrame, key: str, parent_keys: DataFrame | None = None
) -> DataFrame:
    """Return the violations for each key in a full extract, with the number of affected rows.

    ``parent_keys`` holds the valid foreign key values in one column named after the foreign key.
    Rows with a null key are counted together under an empty-string key.
    """
    row_struct = f"struct({', '.join(extract.drop('start_dt').columns)})"
    count_exprs = {
        "null_key": "count(*)",
        "repeated_key": f"IF(count(*) > 1 AND min({row_struct}) = max({row_struct}), count(*), 0)",
        "conflicting_key": f"IF(min({row_struct}) != max({row_struct}), count(*), 0)",
        "no_stamp": "count_if(start_dt IS NULL)",
    }
    if parent_keys is not None:
        (foreign_key,) = parent_keys.columns
        parent_lookup = parent_keys.distinct().withColumn("parent_found", F.lit(True))
        extract = skew_join(extract, parent_lookup, foreign_key, "left")
        count_exprs["no_parent"] = f"count_if({foreign_key} IS NULL)"
        count_exprs["orphan"] = (
            f"count_if({foreign_key} IS NOT NULL AND parent_found IS NULL)"
        )
    return (
        extract.groupBy(key)
        .agg(
            *(
                F.expr(f"{expr} AS {violation}")
                for violation, expr in count_exprs.items()
            )
        )
        .unpivot(key, list(count_exprs), "problem", "row_count")
        .filter(f"row_count > 0 AND ({key} IS NULL) = (problem = 'null_key')")
        .selectExpr(f"coalesce({key}, '') AS entity_key", "problem", "row_count")
    )


def reconcile_with_history(
    extract: DataFrame, history: DataFrame, key: str, watermark: datetime
) -> DataFrame:
    """Find keys whose rows in a full extract differ from their current versions in history.

    ``missed`` flags keys with a source row that an incremental merge from ``watermark`` would skip.
    """
    attributes = attribute_columns(history)
    tagged_dfs = [
        extract.withColumns(
            {
                "in_source": F.lit(True),
                "fresh": F.col("start_dt") > timestamp_literal(watermark),
            }
        ),
        history.filter(is_current())
        .select(*attributes)
        .withColumn("in_source", F.lit(False)),
    ]
    state = """CASE WHEN NOT bool_or(in_history) THEN 'missing_in_history'
                    WHEN NOT bool_or(in_source) THEN 'missing_in_source'
                    WHEN bool_or(in_source != in_history) THEN 'different' END"""
    return (
        union_all(tagged_dfs)
        .filter(f"{key} IS NOT NULL")
        .groupBy(*attributes)
        .agg(
            F.expr("bool_or(in_source) AS in_source"),
            F.expr("bool_or(NOT in_source) AS in_history"),
            F.expr("count_if(fresh) > 0 AS fresh"),
        )
        .groupBy(F.col(key).alias("entity_key"))
        .agg(
            F.expr(f"{state} AS state"),
            F.expr("bool_or(NOT in_history AND NOT fresh) AS missed"),
        )
        .filter("state IS NOT NULL")
    )


def find_likely_duplicate_clients(clients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find client pairs with the same birth date and full names within ``max_edits`` edits."""
    # Emit one row per client with an empty document to find the pairs, plus one per passport to
    # detect shared passports. Joining on the document avoids a cross product of their passports.
    client_documents = (
        clients.dropna(subset=["client_id", "last_name", "date_of_birth"])
        .withColumn("text", F.lower(full_name()))
        .selectExpr(
            "date_of_birth AS block",
            "text",
            "client_id",
            "explode(array('', concat('#', passport_num))) AS document",
        )
        .filter("document IS NOT NULL")
        .distinct()
    )
    names = client_documents.groupBy("block", "text").agg(
        F.expr("min(client_id) != max(client_id) AS shared")
    )
    exact_matches = names.filter("shared").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    name_pairs = find_similar_pairs(names.drop("shared"), max_edits).unionByName(
        exact_matches
    )
    left = client_documents.toDF("block", "text_a", "id_a", "document")
    right = client_documents.toDF("block", "text_b", "id_b", "document")
    candidates = skew_join(left, name_pairs, ["block", "text_a"])
    return (
        skew_join(candidates, right, ["block", "text_b", "document"])
        .filter("id_a != id_b")
        .selectExpr(
            "*", "least(id_a, id_b) AS client_a", "greatest(id_a, id_b) AS client_b"
        )
        .groupBy("client_a", "client_b")
        .agg(
            F.expr("min(distance) AS distance"),
            F.expr("max(document != '') AS same_passport"),
        )
    )
