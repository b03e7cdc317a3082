"""Business constants, held in frozen dataclasses so every job can be re-run with other values.

The defaults are the rates the cost model is defined with: the expected cost per unit, the prices
used to value rejects, waste and downtime, the priority weights and bins, and the cascade rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Canonical spellings of the three label columns. Ingest trims a raw label, matches it to one of
# these ignoring case, and writes this spelling; anything else is unrecognised.
SHIFTS = ("Morning", "Afternoon", "Night")
DEPARTMENTS = ("Assembly", "Machining", "Painting", "Welding")
DOWNTIME_REASONS = ("Breakdown", "Setup", "Maintenance", "No Power")

# Priority levels from least to most severe.
PRIORITY_LEVELS = ("Low", "Medium", "High", "Critical")

# Recommended action per downtime reason; any other reason gets DEFAULT_ACTION.
ACTIONS = (
    ("Breakdown", "Schedule preventive maintenance"),
    ("Setup", "Optimize setup procedure"),
    ("Maintenance", "Review maintenance schedule"),
)
DEFAULT_ACTION = "Investigate root cause"


@dataclass(frozen=True)
class LeakageRates:
    """Expected cost per unit and the prices behind the six leakage categories."""

    material_per_standard_unit: float = 10.0
    labor_per_planned_unit: float = 2.0
    energy_per_planned_unit: float = 1.5
    maintenance_per_planned_unit: float = 0.5
    labor_per_actual_unit: float = 5.0
    quality_per_rejected_unit: float = 5.0
    downtime_per_hour: float = 200.0


@dataclass(frozen=True)
class PriorityConfig:
    """Weights, caps and level edges of the run priority score."""

    impact_cap: float = 5000.0
    frequency_cap: float = 50.0
    trend_days: int = 90
    trend_min_rows: int = 3
    trend_gain: float = 10.0
    trend_base: float = 50.0
    preventable_reasons: tuple[str, ...] = ("Breakdown", "Maintenance")
    preventable_score: float = 80.0
    other_score: float = 50.0
    weight_impact: float = 0.4
    weight_frequency: float = 0.2
    weight_trend: float = 0.2
    weight_preventability: float = 0.2
    # Right-closed bins: (0, 40] Low, (40, 60] Medium, (60, 80] High, (80, 100] Critical.
    level_edges: tuple[float, ...] = (0.0, 40.0, 60.0, 80.0, 100.0)


@dataclass(frozen=True)
class CascadeRule:
    """A knock-on loss: when `effect` is positive, `cause` x coefficient x unit cost is added."""

    cause: str
    effect: str
    coefficient: float
    unit_cost: float


# The six default cascade rules, as (cause, effect, coefficient, unit cost of the effect).
DEFAULT_CASCADE_RULES = (
    CascadeRule("downtime_hrs", "overtime_hours", 0.3, 300.0),
    CascadeRule("downtime_hrs", "rejected_units", 0.2, 50.0),
    CascadeRule("rejected_units", "rework_units", 0.8, 40.0),
    CascadeRule("rejected_units", "material_waste", 0.4, 10.0),
    CascadeRule("overtime_hours", "rejected_units", 0.1, 50.0),
    CascadeRule("downtime_hrs", "maintenance_cost", 0.1, 1.0),
)


@dataclass(frozen=True)
class Scenario:
    """A what-if improvement: saving = sum(column) x cut x unit_value."""

    name: str
    column: str
    cut: float
    unit_value: float


# The four default improvement scenarios.
DEFAULT_SCENARIOS = (
    Scenario("Reduce Material Waste by 10%", "material_waste", 0.1, 10.0),
    Scenario("Reduce Downtime by 15%", "downtime_hrs", 0.15, 200.0),
    Scenario("Reduce Rejection Rate from 5% to 3%", "rejected_units", 0.4, 50.0),
    Scenario("Reduce Overtime by 20%", "overtime_cost", 0.2, 1.0),
)


@dataclass(frozen=True)
class Savings:
    """Shares of leakage judged recoverable."""

    severe_share: float = 0.7
    mild_share: float = 0.3
    severe_levels: tuple[str, ...] = ("Critical", "High")
    mild_levels: tuple[str, ...] = ("Medium", "Low")
    action_share: float = 0.7
    downtime_knock_on: float = 1.3
    lost_unit_value: float = 50.0


@dataclass(frozen=True)
class JobConfig:
    """Everything the batch job needs, bundled."""

    rates: LeakageRates = field(default_factory=LeakageRates)
    priority: PriorityConfig = field(default_factory=PriorityConfig)
    cascade_rules: tuple[CascadeRule, ...] = DEFAULT_CASCADE_RULES
    scenarios: tuple[Scenario, ...] = DEFAULT_SCENARIOS
    savings: Savings = field(default_factory=Savings)
