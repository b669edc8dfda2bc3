"""Filter and deduplicate documents by key, preserving all of their columns.

Documents are keyed by ``doc_id`` and ``text_hash``, so a key can match a row with a null id and
never matches a different text with the same id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.operators.dedupe import Deduplicator
from dockledger.operators.lookup import broadcast_if_small
from dockledger.storage.scratch import materialize


def text_hash() -> Column:
    """Return the text hash column that forms the document key together with ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join against ``exclusions``, shuffling texts only if it is too large to broadcast."""
    keys = broadcast_if_small(
        materialize(exclusions.selectExpr("doc_id AS id", "text_hash AS hash"))
    )
    join_condition = F.expr("doc_id <=> id AND text_hash = hash")
    return (
        _with_document_key(documents)
        .join(keys, join_condition, "left_anti")
        .select("document.*")
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row for each combination of id and text."""
    deduplicator = Deduplicator(
        ("doc_id", "text_hash"), ("xxhash64(CAST(document AS STRING))",)
    )
    return deduplicator.pick(_with_document_key(documents)).select("document.*")


def _with_document_key(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_hash(), F.struct("*").alias("document"))
