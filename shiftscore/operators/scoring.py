"""Targets, capped achievements and the composite total.

Scored roster rows (layer 1-4) receive their week's activity counts by a
left join on (week_key, person_id), then targets from present days and
tier, then one capped score per indicator and a total. Everything is
column arithmetic on integers inside one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.scores import capped_achievement
from shiftscore.operators.activity import COUNT_COLUMNS
from shiftscore.policy import CORE_INDICATORS, DEFAULT_POLICY, INDICATORS, ScoringPolicy

SCORECARD_COLUMNS = (
    "person_id", "name", "department", "layer", "job_title", "total_ach",
    *[f"{i}_{s}" for i in INDICATORS[:6] for s in ("plan", "actual", "ach")],
    "week_key", "block",
    *[f"{i}_{s}" for i in INDICATORS[6:] for s in ("plan", "actual", "ach")],
)


def with_cohort(scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``is_special``: operations tier-one supervisors and allow-listed
    tier-three safety staff. A NULL department counts as empty."""
    dept = F.upper(F.coalesce(F.col("department"), F.lit("")))
    ops = (F.col("layer_num") == policy.operations_layer) & dept.contains(policy.operations_marker)
    hse = ((F.col("layer_num") == policy.safety_layer) & dept.contains(policy.safety_marker)
           & F.coalesce(policy.allowed(F.col("person_id")), F.lit(False)))
    return scored.withColumn("is_special", F.coalesce(ops | hse, F.lit(False)))


def attach_actuals(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join the week's counts to each scored roster row (exact
    person_id match); missing counts become 0. Row count is unchanged."""
    joined = scored.join(counts, ["week_key", "person_id"], "left")
    return joined.select(
        *[c for c in joined.columns if c not in COUNT_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(f"{c}_actual")
          for c in COUNT_COLUMNS])


def _layer_target(name: str, policy: ScoringPolicy) -> str:
    """SQL text of the tier target ``name`` (``per_day * p + fixed``)."""
    cases = " ".join(
        f"WHEN layer_num = {layer} THEN present_days * {t[name].per_day} + {t[name].fixed}"
        for layer, t in sorted(policy.layer_targets.items()))
    return f"CASE {cases} ELSE 0 END"


def with_targets(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the eight ``*_plan`` columns.

    Ordinary staff: one inspection and one hazard. Special cohort: present
    days split in proportion to their inspection and hazard actuals
    (3/7 of p when they filed neither), rounded half-up, hazard takes the
    rest. Oak, observation, coaching and mode targets come from the tier
    table. Flagged = inspection + hazard. Low attendance zeroes all.
    """
    num, den = policy.default_split
    i, h, p = "inspection_actual", "hazard_actual", "present_days"
    special_insp = (f"CASE WHEN {i} + {h} = 0 THEN (2 * {num} * {p} + {den}) DIV (2 * {den}) "
                    f"ELSE (2 * {p} * {i} + ({i} + {h})) DIV (2 * ({i} + {h})) END")
    insp = f"CASE WHEN is_special THEN {special_insp} ELSE {policy.base_inspection} END"
    haz = f"CASE WHEN is_special THEN {p} - ({special_insp}) ELSE {policy.base_hazard} END"
    plans = {
        "inspection_plan": insp,
        "hazard_plan": haz,
        "oak_plan": _layer_target("oak", policy),
        "observation_plan": _layer_target("observation", policy),
        "coaching_plan": _layer_target("coaching", policy),
        "post_event_plan": _layer_target("post_event", policy),
        "real_time_plan": _layer_target("real_time", policy),
    }
    gate = f"{p} <= {policy.gate_max_present_days}"
    out = df.withColumns({k: F.expr(f"CAST(CASE WHEN {gate} THEN 0 ELSE {v} END AS INT)")
                          for k, v in plans.items()})
    return out.withColumn("flagged_plan", F.expr("CAST(inspection_plan + hazard_plan AS INT)"))


def with_scores(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the eight capped ``*_ach`` scores, ``n_active`` and ``total_ach``.

    The total is the half-up mean of the already rounded and capped core
    scores whose plan is above zero; NULL when none has a plan.
    """
    out = df.withColumns({f"{i}_ach": capped_achievement(f"{i}_plan", f"{i}_actual", policy.cap)
                          for i in INDICATORS})
    n_active = " + ".join(f"CASE WHEN {i}_plan > 0 THEN 1 ELSE 0 END" for i in CORE_INDICATORS)
    total = " + ".join(f"CASE WHEN {i}_plan > 0 THEN {i}_ach ELSE 0 END" for i in CORE_INDICATORS)
    out = out.withColumn("n_active", F.expr(f"CAST({n_active} AS INT)"))
    return out.withColumn("total_ach", F.expr(
        f"CAST(CASE WHEN n_active > 0 THEN (2 * ({total}) + n_active) DIV (2 * n_active) END AS INT)"))


def score(scored_roster: DataFrame, counts: DataFrame,
          policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Full scoring of scored roster rows (with ``week_key`` and
    ``layer_num``) against per-week counts; keeps helper columns."""
    df = with_cohort(scored_roster, policy)
    df = attach_actuals(df, counts)
    df = with_targets(df, policy)
    return with_scores(df, policy)


def scorecard_projection(scored: DataFrame) -> DataFrame:
    return scored.select(*SCORECARD_COLUMNS)


def shortfalls(scored: DataFrame) -> DataFrame:
    """Per scored row and indicator still below its target: plan, actual
    and how many activities remain. Rows at or above target are left out."""
    cells = F.inline(F.array(*[F.struct(
        F.lit(i).alias("indicator"), F.col(f"{i}_plan").alias("plan"),
        F.col(f"{i}_actual").alias("actual")) for i in INDICATORS]))
    out = scored.select("week_key", "person_id", "block", "department", cells)
    return (out.where(F.col("plan") > F.col("actual"))
            .withColumn("remaining", (F.col("plan") - F.col("actual")).cast("bigint")))
