"""Group references linked by shared items and trace document correction chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crossfoot.functions.text import is_blank, is_usable_id
from crossfoot.operators.columns import require_columns
from crossfoot.operators.graphs import connected_components, trace_roots
from crossfoot.operators.skew import join_lookup
from crossfoot.plans.feeds.normalize import HAS_REFERENCE, normalize
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize


def group_linked_references(feeds: Feeds) -> DataFrame:
    """Group references that share a ledger document or a transaction, directly or transitively.

    The group id is its smallest reference. Document numbers and transaction ids are separate
    namespaces and never link to each other.
    """
    item_key = ("in_ledger", "item_id")
    item_references = materialize(
        normalize(feeds, "item_id")
        .filter(HAS_REFERENCE)
        .selectExpr("feed = 'ledger' AS in_ledger", "item_id", "reference")
        .distinct()
    )
    valid_items = item_references.filter(is_usable_id("item_id"))
    # Linking an item's references to the smallest one connects them without generating every pair.
    shared_items = (
        valid_items.groupBy(*item_key)
        .agg(F.min("reference").alias("first"), count("*").alias("references"))
        .filter("references > 1")
    )
    edges = join_lookup(valid_items, shared_items, item_key, "inner").filter(
        "reference <> first"
    )
    components = connected_components(edges.select("first", "reference"))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = join_lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "reference"
    )
    return (
        item_references.select("reference")
        .distinct()
        .join(linked, "reference", "left")
        .selectExpr(
            "reference",
            "coalesce(group_id, reference) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def trace_document_origins(ledger: DataFrame) -> DataFrame:
    """Trace each document in the raw ledger to the root of its correction chain.

    A document whose chain leads into a cycle has no root. A document is final if no other
    document corrects it.
    """
    require_columns(ledger, ["doc_no", "prior_doc_no"], "feed 'ledger'")
    ledger = ledger.filter(~is_blank("doc_no"))
    documents = ledger.select("doc_no").distinct()
    corrections = ledger.filter("prior_doc_no <> doc_no").select(
        "doc_no", "prior_doc_no"
    )
    parents = materialize(
        join_lookup(
            corrections, documents.toDF("prior_doc_no"), ["prior_doc_no"], "left_semi"
        )
        .groupBy("doc_no")
        .agg(F.min("prior_doc_no").alias("parent"))
    )
    roots = trace_roots(parents).selectExpr(
        "node AS doc_no", "struct(root, depth) AS path"
    )
    corrected = parents.selectExpr("parent AS doc_no", "true AS corrected").distinct()
    return (
        documents.join(roots, "doc_no", "left")
        .join(corrected, "doc_no", "left")
        .selectExpr(
            "doc_no",
            "IF(path IS NULL, doc_no, path.root) AS root_doc_no",
            "IF(path IS NULL, 0, INT(path.depth)) AS depth",
            "corrected IS NULL AS is_final",
        )
    )
