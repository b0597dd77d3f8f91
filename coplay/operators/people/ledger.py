"""Participant payment calculations. All amounts are decimals, so components sum exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.cycles import CYCLE1, Cycle
from coplay.functions.expressions import alias_columns
from coplay.functions.text import country_of, currency_for_country, title_case
from coplay.functions.times import timestamp_ntz_literal
from coplay.operators.ordering import with_row_numbers
from coplay.operators.people.questionnaire import PERSON_KEY
from coplay.operators.relational import keep_first, lookup_join

MONEY_TYPE = "decimal(18,3)"
COUNTRIES = ("US", "MA", "PH")
BATCH_SIZE = 250

# Local currency units paid per dollar earned, for countries outside the United States.
EXCHANGE_RATES = {"MA": Decimal(5), "PH": Decimal(25)}

PAYEE_COLUMNS = (PERSON_KEY, "first_name", "receiver_email", "country")
TRANSFER_COLUMNS = ("batch_id", "currency", "item_id", "processed_code")

# Batch ids are six base-36 digits. The multiplier is coprime with 36, so it permutes ids without collisions.
_BATCH_ID_SPACE = 36**6
_BATCH_ID_MULTIPLIER = 1_345_325_471
# Each cycle has one id series per country, plus one for a ledger covering all countries.
MAX_CYCLES = 64
_SERIES_PER_CYCLE = len(COUNTRIES) + 1


@dataclass(frozen=True)
class PayoutRates:
    """Dollar rates for the questionnaire, per play of each game, per point and per manually added play."""

    questionnaire: Decimal = Decimal("2.33")
    network_play: Decimal = Decimal("2.34")
    group_play: Decimal = Decimal("2.33")
    point: Decimal = Decimal("0.001")
    extra_play: Decimal = Decimal("2.33")


STANDARD_RATES = PayoutRates()


def get_payout_columns(cycle: Cycle) -> list[str]:
    """Return the ordered column names of a cycle's payout file."""
    return [*PAYEE_COLUMNS, *cycle.components, "value", *TRANSFER_COLUMNS]


def is_payable(cycle: Cycle) -> Column:
    """Return a predicate for finished, non-test responses submitted within the payment window (inclusive)."""
    if not cycle.pays:
        raise ValueError(
            f"unknown cycle {cycle.name!r}; say when its payment window opens and closes"
        )
    in_window = F.col("end_date").between(
        timestamp_ntz_literal(cycle.opens), timestamp_ntz_literal(cycle.closes)
    )
    return F.expr("finished = 1 AND status = 0") & in_window


def filter_payable_responses(
    responses: DataFrame, edits: DataFrame, cycle: Cycle = CYCLE1
) -> DataFrame:
    """Return the responses that qualify for payment, with manual panel id corrections applied."""
    id_corrections = (
        edits.filter("edit_kind = 'id_fix'")
        .groupBy(F.col("email").alias("recipient_email"))
        .agg(*alias_columns(corrected_id="min(empanelment_id)"))
    )
    return (
        lookup_join(
            responses.filter(is_payable(cycle)),
            id_corrections,
            ["recipient_email"],
            "left",
        )
        .withColumn(PERSON_KEY, F.coalesce("corrected_id", PERSON_KEY))
        .filter(F.col(PERSON_KEY).isNotNull())
        .select(
            "response_id",
            PERSON_KEY,
            country_of(PERSON_KEY).alias("country"),
            "end_date",
            *alias_columns(
                first_name="recipient_first_name", receiver_email="recipient_email"
            ),
        )
    )


def aggregate_payees(
    responses: DataFrame, crosswalk: DataFrame, player_totals: DataFrame
) -> DataFrame:
    """Return one row per person, with plays and points summed across all their player ids."""
    measure_cols = [
        name for name in player_totals.columns if name not in ("cycle", "pid")
    ]
    person_totals = (
        player_totals.join(crosswalk, "pid")
        .groupBy(F.col("empanel_id").alias(PERSON_KEY))
        .agg(*alias_columns(**{name: f"sum({name})" for name in measure_cols}))
    )
    return keep_first(responses, [PERSON_KEY], ["end_date", "response_id"]).join(
        person_totals, PERSON_KEY, "left"
    )


def compute_payments(
    payees: DataFrame,
    cycle: Cycle,
    exchange_rates: Mapping[str, Decimal] | None = None,
    rates: PayoutRates = STANDARD_RATES,
) -> DataFrame:
    """Convert plays and points into the cycle's payment components and their sum, ``value``."""
    quantity_and_rate = {
        "empanelment": ("1", rates.questionnaire),
        "partic_exp1": ("plays_exp1", rates.network_play),
        "partic_exp2": ("plays_exp2", rates.group_play),
        **{
            f"score_exp{game}": (f"points_exp{game}", rates.point) for game in (1, 2, 3)
        },
    }
    exchange_rate = F.lit(1)
    for country, rate in (exchange_rates or {}).items():
        exchange_rate = F.when(F.col("country") == country, rate).otherwise(
            exchange_rate
        )

    def compute_amount(quantity: str, rate: Decimal) -> Column:
        return (F.expr(f"coalesce({quantity}, 0) * {rate}BD") * exchange_rate).cast(
            MONEY_TYPE
        )

    components = {
        name: compute_amount(*quantity_and_rate[name]) for name in cycle.components
    }
    return payees.withColumns(components).withColumn(
        "value", _sum_components(cycle.components)
    )


def assign_batches(
    ledger: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    cycle: Cycle = CYCLE1,
    per_country: bool = True,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Split the ledger into batches for the payment provider, ordered by the unique key ``key_cols``.

    A batch id is a one-to-one mapping of the batch's series and its seeded index in that series. Ids are
    deterministic across reruns and, for any seed, never collide within or between cycles and countries.
    """
    if cycle.number not in range(MAX_CYCLES):
        raise ValueError(
            f"cycle {cycle.name!r} needs a number of its own, below {MAX_CYCLES}"
        )
    numbered = with_row_numbers(ledger, key_cols, by=["country"] if per_country else [])
    country_index = (
        F.array_position(F.lit(list(COUNTRIES)), F.col("country")) if per_country else 0
    )
    n_series = MAX_CYCLES * _SERIES_PER_CYCLE
    batch_index = F.expr(f"position DIV {int(size)}")
    max_batches = _BATCH_ID_SPACE // n_series
    seeded_index = (
        batch_index + F.pmod(F.xxhash64(F.lit(seed)), max_batches)
    ) % max_batches
    serial = seeded_index * n_series + cycle.number * _SERIES_PER_CYCLE + country_index
    permuted_id = F.when(
        batch_index < max_batches, serial * _BATCH_ID_MULTIPLIER % _BATCH_ID_SPACE
    ).otherwise(
        F.raise_error(
            "the ledger has more batches than six-character ids can tell apart"
        )
    )
    return (
        numbered.withColumn(
            "batch_id", F.lower(F.lpad(F.conv(permuted_id, 10, 36), 6, "0"))
        )
        .withColumn("item_id", F.expr(f"concat(batch_id, '_', position % {int(size)})"))
        .drop("position", "group_rows")
    )


def format_for_payout(ledger: DataFrame) -> DataFrame:
    """Title-case first names, and add the currency and a null ``processed_code`` for the provider to fill in."""
    return ledger.withColumns(
        {
            "first_name": title_case("first_name"),
            "currency": currency_for_country("country"),
            "processed_code": F.lit(None).cast("string"),
        }
    )


def with_extra_plays(
    ledger: DataFrame,
    edits: DataFrame,
    cycle: Cycle = CYCLE1,
    rates: PayoutRates = STANDARD_RATES,
) -> DataFrame:
    """Set ``partic_extra`` from manually granted plays and recompute ``value``.

    Existing extra payments are overwritten rather than incremented, so this is idempotent.
    """
    extra_play_counts = (
        edits.filter("edit_kind = 'payment'")
        .groupBy(F.col("empanelment_id").alias(PERSON_KEY))
        .agg(*alias_columns(extra_plays="count(experiment_nbr)"))
    )
    components = [*cycle.components, "partic_extra"]
    extra_amount = F.expr(f"coalesce(extra_plays, 0) * {rates.extra_play}BD")
    return (
        ledger.join(extra_play_counts, PERSON_KEY, "left")
        .withColumn("partic_extra", extra_amount.cast(MONEY_TYPE))
        .withColumn("value", _sum_components(components))
        .select(*PAYEE_COLUMNS, *components, "value", *TRANSFER_COLUMNS)
    )


def _sum_components(components: Sequence[str]) -> Column:
    return F.expr(" + ".join(components)).cast(MONEY_TYPE)
