"""Reference SQL (DuckDB dialect) stating what some jobs compute.

Each query is built from shared common table expressions (the fact load,
the roster load) and a final statement. Tests run the SQL over the same
Parquet tables, registered as views under their names, and compare.
"""

from __future__ import annotations

from importlib import resources

# Which shared expressions each statement needs, in order.
_FACTS = ("facts_cte",)
_ROSTER = ("roster_cte",)
_COUNTS = ("facts_cte", "counts_cte")
_WEEK = ("facts_cte", "counts_cte", "roster_cte", "weekly_scope_cte", "score_cte")
_ALL_WEEKS = ("facts_cte", "counts_cte", "roster_cte", "all_weeks_scope_cte", "score_cte")
_REPORT = (*_WEEK, "captions_cte")
_NEEDS = {
    "landed_rows_load": _FACTS, "lookup_flag": _FACTS, "open_age": _FACTS,
    "time_to_due": _FACTS, "company_overdue_summary": _FACTS, "activity_union": _FACTS,
    "finding_counts": _FACTS, "observation_counts": _FACTS, "coaching_counts": _FACTS,
    "oak_counts": _FACTS, "mode_counts": _FACTS, "dedup_keep_last": _FACTS,
    "lineage_stamp": _FACTS,
    "overdue_watchlist": (*_FACTS, "watch_cte"), "watchlist_order": (*_FACTS, "watch_cte"),
    "watchlist_by_reporter": (*_FACTS, "watch_cte"),
    "streaming_week_actuals": _COUNTS,
    "iso_week_key": (), "key_clean": (), "role_filter": (), "blank_key_filter": (),
    "load_rejects": (), "late_row_audit": (), "duplicate_key_audit": (),
    "finding_status_history": (), "overdue_daily_trend": (),
    "dataset_route": (), "fact_upsert": (), "stalled_findings": (),
    
    
    
    
    "active_week_scope": ("facts_cte", "roster_cte", "weekly_scope_cte"),
    "unrostered_activity": ("facts_cte", "roster_cte"),
    "uncredited_findings": ("facts_cte", "roster_cte"),
    "roster_coverage": ("facts_cte", "roster_cte"),
    "credit_rings": (*_FACTS, "credit_links_cte"),
    "roster_as_of": (*_FACTS, *_ROSTER, "as_of_cte"), "activity_rollup": (*_FACTS, *_ROSTER, "as_of_cte"),
    "open_while_absent": (*_FACTS, *_ROSTER, "status_periods_cte"),
    "weekly_scorecard": _WEEK, "roster_actuals_join": _WEEK, "attendance_gate": _WEEK,
    "proportional_target_split": _WEEK, "layer_targets": _WEEK, "mode_targets": _WEEK,
    "flagged_target": _WEEK, "composite_score": _WEEK, "capped_achievement": _WEEK,
    "report_projection": _WEEK, "report_order": _WEEK, "department_top_n": _WEEK,
    "report_departments": _WEEK, "achievement_band": _WEEK, "percent_format": _WEEK,
    "percent_parse": _WEEK, "report_cells": _WEEK, "weekly_shortfall": _WEEK,
    "localized_caption": _REPORT, "delivery_manifest": _REPORT, "daily_run": _REPORT,
    "department_reports": _REPORT,
    "scorecard_all_weeks": _ALL_WEEKS, "score_week_over_week": _ALL_WEEKS,
    "department_week_summary": _ALL_WEEKS,
}


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    ctes = [_strip_comments(_text(n)).strip().rstrip(",") for n in _NEEDS[name]]
    body = _strip_comments(_text(name)).strip()
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[len("WITH "):]
    if body.upper().startswith("SELECT"):
        return "WITH " + ",\n".join(ctes) + "\n" + body
    return "WITH " + ",\n".join(ctes) + ",\n" + body


def reference_names() -> tuple[str, ...]:
    return tuple(_NEEDS)
