"""Mapping between participants' panel ids and the player ids they log in with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.functions.text import url_tail
from coplay.operators.relational import lookup_join


def build_player_crosswalk(links: DataFrame) -> DataFrame:
    """Map each player id to the smallest panel id among the ``n_people`` who were sent its link."""
    return (
        links.select(url_tail("router_url").alias("pid"), "employee_key_value")
        .filter("pid IS NOT NULL AND employee_key_value IS NOT NULL")
        .groupBy("pid")
        .agg(
            *alias_columns(
                empanel_id="min(employee_key_value)",
                n_people="count(DISTINCT employee_key_value)",
            )
        )
    )


def with_panel_id(
    df: DataFrame, crosswalk: DataFrame, player_col: str, output_col: str = "empanel_id"
) -> DataFrame:
    """Add the panel id for the player id in ``player_col``, or null for bots and unmatched players."""
    panel_ids = crosswalk.select(
        F.col("pid").alias(player_col), F.col("empanel_id").alias(output_col)
    )
    return lookup_join(df, panel_ids, [player_col], "left").select(
        *df.columns, output_col
    )
