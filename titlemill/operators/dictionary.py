"""Surrogate key generation for labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.merge import filter_new_keys
from titlemill.operators.ranking import add_row_numbers


def build_new_entries(
    labels_df: DataFrame, dictionary_df: DataFrame, key: str, name_col: str, id_col: str
) -> DataFrame:
    """Build entries for the labels missing from ``dictionary_df``. ``labels_df`` may contain duplicates.

    Each new ``key`` gets one entry with its minimum ``name_col`` value. Ids are assigned consecutively in name
    order, starting after the highest existing id. Existing entries are unchanged.
    """
    deduplicated_df = labels_df.groupBy(key).agg(F.min(name_col).alias(name_col))
    max_id = dictionary_df.agg(F.max(id_col)).first()[0] or 0
    numbered_df = add_row_numbers(
        filter_new_keys(deduplicated_df, dictionary_df, [key]), [name_col], id_col
    )
    return numbered_df.withColumn(id_col, F.expr(f"{id_col} + {max_id}"))
