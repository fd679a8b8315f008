"""Removal of documents by id, and the shared parts that the corpus operators build on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import components
from blotter.session import written

__all__ = ["FEW_IDS", "components", "without_ids", "written"]

#: Ids up to this many rows are copied to every task; more are joined by a shuffle.
FEW_IDS = 1_000_000


def without_ids(docs: DataFrame, gone: DataFrame, doc_id: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``gone``, a table of that one column; NULL ids stay.

    A counted, small set of ids goes to the documents, so that no text moves.
    """
    gone = written(gone.distinct(), "removed-ids")
    few = gone.count() <= FEW_IDS
    return docs.join(F.broadcast(gone) if few else gone, doc_id, "left_anti").select(*docs.columns)
