"""Apply an operator's verdicts to the documents they are about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_HASH = "__text_hash"  # tells texts apart that share an id; documents have no column of this name


def with_text_hash(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with a hash of each text, for verdicts to carry along."""
    return df.withColumn(TEXT_HASH, F.xxhash64(text_col))


def drop_rejected(df: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` without the documents that ``verdicts`` (id, TEXT_HASH, kept) rejects.

    A rejected text goes with all its repeats under the same id; other texts under that id stay. Rows without an id stay, since no verdict can name them.
    """
    rejected = verdicts.where("not kept").select(id_col, TEXT_HASH).distinct()
    return with_text_hash(df, text_col).join(rejected, [id_col, TEXT_HASH], "left_anti").select(df.columns)
