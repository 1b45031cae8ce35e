"""Scoring policy: targets per tier, cohort rules, thresholds and limits.

Values are the programme's rules; a caller may pass another policy. A
target is ``per_day * present_days + fixed``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Target:
    per_day: int = 0
    fixed: int = 0


# Weekly targets by layer number when attendance is high enough:
# oak 3p/2p/p/p, observation p/3/2/2, coaching 3 for all,
# post event 0/7/3/1, real time 3p/7/3/1 (p = present days).
LAYER_TARGETS: dict[int, dict[str, Target]] = {
    1: {"oak": Target(3), "observation": Target(1), "coaching": Target(0, 3),
        "post_event": Target(0, 0), "real_time": Target(3)},
    2: {"oak": Target(2), "observation": Target(0, 3), "coaching": Target(0, 3),
        "post_event": Target(0, 7), "real_time": Target(0, 7)},
    3: {"oak": Target(1), "observation": Target(0, 2), "coaching": Target(0, 3),
        "post_event": Target(0, 3), "real_time": Target(0, 3)},
    4: {"oak": Target(1), "observation": Target(0, 2), "coaching": Target(0, 3),
        "post_event": Target(0, 1), "real_time": Target(0, 1)},
}


def even_last_digit(person_id: Column) -> Column:
    """Allow-list rule: person IDs whose last character is an even digit."""
    return F.substring(person_id, -1, 1).isin("0", "2", "4", "6", "8")


@dataclass(frozen=True)
class ScoringPolicy:
    # Present days at or below this gate every target to zero.
    gate_max_present_days: int = 4
    layer_targets: dict[int, dict[str, Target]] = field(
        default_factory=lambda: LAYER_TARGETS)
    # Ordinary inspection and hazard targets.
    base_inspection: int = 1
    base_hazard: int = 1
    # Special cohort split when no inspection or hazard was filed: 3/7 of p.
    default_split: tuple[int, int] = (3, 7)
    # Special cohort: tier 1 in a department containing this text ...
    operations_layer: int = 1
    operations_marker: str = "OPERATION"
    # ... or tier 3 in a department containing this text, on the allow-list.
    safety_layer: int = 3
    safety_marker: str = "HSE"
    allow_list: Callable[[Column], Column] | Sequence[str] | None = even_last_digit
    # Achievement cap in percent.
    cap: int = 100

    def allowed(self, person_id: Column) -> Column:
        if self.allow_list is None:
            return F.lit(False)
        if callable(self.allow_list):
            return self.allow_list(person_id)
        return person_id.isin(list(self.allow_list))


DEFAULT_POLICY = ScoringPolicy()

# Indicators in display order; the first six also name scorecard columns.
INDICATORS = ("inspection", "hazard", "flagged", "oak", "observation",
              "coaching", "post_event", "real_time")
# Indicators whose scores make up the composite total.
CORE_INDICATORS = ("inspection", "hazard", "oak", "observation", "coaching")
