"""Configuration for a study's data collection cycles."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import datetime

_PILOT_PAYOUT_COMPONENTS = (
    "empanelment",
    "partic_exp1",
    "score_exp1",
    "partic_exp2",
    "score_exp2",
)


@dataclass(frozen=True)
class Cycle:
    """A cycle's log folders, questionnaire payment window and payout components.

    Each paying cycle needs a unique ``number`` so that batch ids do not collide across cycles.
    """

    name: str
    network_folder: str
    group_folder: str
    timed_folder: str
    number: int | None = None
    opens: datetime | None = None
    closes: datetime | None = None
    components: tuple[str, ...] = (*_PILOT_PAYOUT_COMPONENTS, "score_exp3")

    @property
    def pays(self) -> bool:
        return bool(self.opens and self.closes)


def _build_default_cycle(name: str) -> Cycle:
    match = re.fullmatch("Cycle([1-9][0-9]*)", name)
    return Cycle(
        name,
        *(f"{name}-Experiment{game}" for game in (1, 2, 3)),
        match and int(match[1]),
    )


PILOT = replace(
    _build_default_cycle("Pilot"),
    number=0,
    opens=datetime(2017, 6, 21),
    closes=datetime(2017, 7, 12),
    components=_PILOT_PAYOUT_COMPONENTS,
)
CYCLE1 = replace(
    _build_default_cycle("Cycle1"),
    opens=datetime(2017, 7, 17),
    closes=datetime(2017, 9, 15),
)


def resolve_cycle(name: str, **settings: object) -> Cycle:
    """A cycle with folders ``<name>-Experiment1`` to ``3``, but for the fields given in ``settings``.

    ``opens`` and ``closes`` may be ISO dates or times as text. A setting of None is ignored.
    """
    for game, field in enumerate(
        ("network_folder", "group_folder", "timed_folder"), start=1
    ):
        if settings.get(field) and not re.search(
            f"(Experiment|Overflow){game}", settings[field]
        ):
            raise ValueError(
                f"a folder's name tells its game, so the {field} must contain Experiment{game}"
            )
    overrides = {
        field: (
            datetime.fromisoformat(str(value))
            if field in ("opens", "closes")
            else value
        )
        for field, value in settings.items()
        if value is not None
    }
    return replace(
        {PILOT.name: PILOT, CYCLE1.name: CYCLE1}.get(name)
        or _build_default_cycle(name),
        **overrides,
    )
