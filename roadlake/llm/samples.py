"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int, id_column: str = "doc_id") -> list[tuple[str, int]]:
    """At most ``size`` (text, label) pairs of each label value, the same ones on every run.

    ``labels`` has the id and an integer ``label``; rows without a label or text are left out.
    Rows are picked by a hash of the id from the narrow label table, so texts travel only for
    the picked rows.
    """
    order = F.xxhash64(F.col(id_column).cast("string"))
    known = labels.where("label is not null").select(id_column, "label")
    values = [r.label for r in known.select("label").distinct().orderBy("label").limit(100).collect()]
    picked = None
    for value in values:
        one = known.where(F.col("label") == value).orderBy(order).limit(size)
        picked = one if picked is None else picked.unionByName(one)
    if picked is None:
        return []
    rows = docs.select(id_column, "text").where("text is not null").join(F.broadcast(picked), id_column)
    return [(r.text, r.label) for r in rows.orderBy(order, "label").select("text", "label").collect()]
