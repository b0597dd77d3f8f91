"""Summary tables for the charts and counts in the study's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.ordering import sample_rows
from coplay.operators.people.questionnaire import CATEGORICAL_TRAITS
from coplay.operators.relational import append
from coplay.operators.stats.descriptive import (
    QUARTILES,
    compute_box_statistics,
    build_contingency_table,
    compute_histogram,
    quantile_sql,
    rank_distinct_values,
    compute_rates,
)
from coplay.operators.stats.ranks import compute_integer_variances
from coplay.sources.storage import materialize

SIZE_BINS = 30
SAMPLE_SIZE = 5

_NOTCH_COLUMNS = ("notch_low", "notch_high")


def union_decisions(network: DataFrame, group: DataFrame) -> DataFrame:
    """Union both games' cooperation tables under a common schema."""
    return append(
        network.selectExpr(
            "1 AS experiment",
            "session",
            "condition",
            "round",
            "pid",
            "action AS decision",
        ),
        group.selectExpr(
            "2 AS experiment",
            "session",
            "condition",
            "round_num AS round",
            "playerid AS pid",
            "decision0d1c AS decision",
        ),
    )


def study_counts(decisions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count sessions, players, linked people and rows per experiment and condition.

    Each experiment also gets a total row with the condition ``All``.
    """
    group_cols = ["experiment", "condition"]
    decisions = materialize(
        decisions.select(*group_cols, "session", "round", "pid"), "decisions"
    )
    condition_rollup = F.expr("explode(array(condition, 'All'))")
    sessions = session_sizes(decisions).withColumn("condition", condition_rollup)
    players = (
        decisions.select(*group_cols, "pid")
        .withColumn("condition", condition_rollup)
        .distinct()
    )
    people = players.join(crosswalk, "pid").select(*group_cols, "empanel_id").distinct()
    return (
        append(sessions, players, people)
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                n_sessions="count(session)",
                n_players="count(pid)",
                n_people="count(empanel_id)",
                round1_rows="sum(round1_rows)",
                n_rows="sum(n_rows)",
            )
        )
    )


def session_sizes(decisions: DataFrame) -> DataFrame:
    """Return each session's condition, first-round and total decision counts, and last round."""
    return decisions.groupBy("experiment", "session", "condition").agg(
        *alias_columns(
            round1_rows="count_if(round = 1)",
            n_rows="count(*)",
            last_round="max(round)",
        )
    )


def session_size_histogram(decisions: DataFrame, bins: int = SIZE_BINS) -> DataFrame:
    """Compute a histogram of sessions by first-round decision count for each condition."""
    sizes = session_sizes(decisions).filter("round1_rows > 0")
    counts = compute_histogram(
        sizes, "round1_rows", ["experiment"], ["condition"], bins
    )
    return counts.withColumnRenamed("n", "n_sessions")


def cooperation_rates_by_round(decisions: DataFrame) -> DataFrame:
    """Compute the cooperation rate per condition and round, pooled over sessions."""
    group_cols = ["experiment", "condition", "round"]
    return compute_rates(
        decisions.filter("decision IS NOT NULL"), "decision", group_cols
    ).selectExpr(*group_cols, "n_rows AS decisions", "total AS cooperations", "rate")


def boxplot_stats_by_round(network: DataFrame, group: DataFrame) -> DataFrame:
    """Compute box plot statistics of session cooperation rates and degrees per condition and round."""
    group_cols = ["condition", "round"]
    session_rates = compute_rates(
        union_decisions(network, group),
        "decision",
        ["session", "experiment", *group_cols],
    )
    values = append(
        session_rates.selectExpr(
            "if(experiment = 1, 'network_rate', 'group_rate') AS measure",
            *group_cols,
            "rate AS value",
        ),
        network.selectExpr(
            "'neighbors' AS measure", *group_cols, "double(num_neighbors) AS value"
        ),
    )
    return compute_box_statistics(values, "value", ["measure", *group_cols]).drop(
        *_NOTCH_COLUMNS
    )


def cooperation_rates_by_degree(network: DataFrame) -> DataFrame:
    """Compute quartiles of session cooperation rates per condition and degree (neighbour count)."""
    group_cols = ["condition", "num_neighbors"]
    session_rates = compute_rates(network, "action", ["session", *group_cols])
    return (
        rank_distinct_values(session_rates, "rate", group_cols, n_rows="sum(n_rows)")
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                n_rows="sum(n_rows)",
                n_sessions="sum(n)",
                **{
                    name: quantile_sql(probability)
                    for name, probability in QUARTILES.items()
                },
            )
        )
    )


def degree_by_status(network: DataFrame) -> DataFrame:
    """Compute the mean degree of cooperators and defectors per round in the Fluid condition."""
    return (
        network.filter("condition = 'Fluid'")
        .groupBy(
            *alias_columns(status="if(action = 0, 'Defector', 'Cooperator')"), "round"
        )
        .agg(*alias_columns(n_rows="count(*)", av_neighbors="avg(num_neighbors)"))
    )


def degree_variance_boxes(network: DataFrame) -> DataFrame:
    """Compute box plot statistics of within-session degree variance per condition."""
    variances = compute_integer_variances(
        network, "num_neighbors", ["session", "condition"]
    )
    return compute_box_statistics(variances, "variance", ["condition"]).drop(
        *_NOTCH_COLUMNS
    )


def ingroup_rates(cooperation: DataFrame, rewiring: DataFrame) -> DataFrame:
    """Compute ingroup and outgroup cooperation and connection rates per group session and round.

    Round 0 holds the rate over all rounds.
    """
    group_cols = [
        "outcome",
        "session",
        "ingroup",
        "round_num",
        "condition",
        "biased",
        "identities",
    ]
    decisions = append(
        cooperation.selectExpr(
            "'cooperate' AS outcome", *group_cols[1:], "decision0d1c AS chosen"
        ),
        rewiring.selectExpr(
            "'connect' AS outcome", *group_cols[1:], "connect AS chosen"
        ),
    ).filter("ingroup IS NOT NULL")
    exploded_df = decisions.withColumn(
        "round_num", F.expr("explode(array(round_num, 0))")
    )
    return compute_rates(exploded_df, "chosen", group_cols).drop("total")


def ingroup_boxplot_stats(session_rates: DataFrame) -> DataFrame:
    """Compute box plot statistics of :func:`ingroup_rates` by condition, pairing and group count."""
    faceted_df = session_rates.selectExpr(
        "*",
        """stack(3, 'condition', condition, 'pairing', if(biased = 1, 'Biased', 'Unbiased'),
            'groups', if(identities = 1, '4', '2')) AS (facet, level)""",
    )
    group_cols = ["outcome", "facet", "level", "ingroup", "round_num"]
    return compute_box_statistics(faceted_df, "rate", group_cols).drop(*_NOTCH_COLUMNS)


def tie_tables(network_rewiring: DataFrame, group_rewiring: DataFrame) -> DataFrame:
    """Cross-tabulate broken ties by pair behaviour and accepted connections by ingroup status."""
    break_decisions = network_rewiring.filter("previouslytie = 1").selectExpr(
        "'broken_ties' AS chart",
        "if(state IN ('CC', 'DD'), state, 'CD/DC') AS category",
        "break_tie AS happened",
    )
    connect_decisions = group_rewiring.filter("ingroup IS NOT NULL").selectExpr(
        "'connections' AS chart",
        "if(ingroup = 1, 'Ingroup', 'Outgroup') AS category",
        "connect AS happened",
    )
    return build_contingency_table(
        append(break_decisions, connect_decisions), "happened", ["chart", "category"]
    )


def sample_for_inspection(
    network_cooperation: DataFrame,
    group_cooperation: DataFrame,
    network_rewiring: DataFrame,
    group_rewiring: DataFrame,
    seed: int,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample random rows from each analysis table for manual inspection."""
    tables = {
        "network_cooperation_table": (network_cooperation, "round", "pid", "action"),
        "network_rewire_table": (network_rewiring, "round", "playerid", "break_tie"),
        "group_cooperation_table": (
            group_cooperation,
            "round_num",
            "playerid",
            "decision0d1c",
        ),
        "group_rewire_table": (group_rewiring, "round_num", "playerid", "connect"),
    }
    output_cols = ["session", "round", "pid", "outcome"]
    samples = [
        sample_rows(
            table.select("session", *columns).toDF(*output_cols), size, seed
        ).select(F.lit(name).alias("source"), "source_rows", *output_cols)
        for name, (table, *columns) in tables.items()
    ]
    return append(*samples)


def boxplot_stats_by_category(people: DataFrame, codebook: DataFrame) -> DataFrame:
    """Compute notched box plot statistics of people's cooperation rates per categorical trait level."""
    answers = people.unpivot(
        ["experiment", "prob_cooperate"], list(CATEGORICAL_TRAITS), "variable", "level"
    ).filter("level IS NOT NULL")
    group_cols = ["experiment", "variable", "level"]
    box_stats = compute_box_statistics(answers, "prob_cooperate", group_cols)
    answer_labels = codebook.selectExpr("label AS variable", "answers")
    return box_stats.join(answer_labels, "variable", "left").selectExpr(
        *group_cols,
        "if(level > 0, nullif(get(answers, level - 1), ''), NULL) AS label",
        *box_stats.columns[len(group_cols) :],
    )
