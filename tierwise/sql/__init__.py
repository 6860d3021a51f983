"""DuckDB SQL stating what the deterministic queries return.

Each ``.sql`` file in this folder is named after what it computes and runs
over the input tables registered as views under their own names
(``member_activity``, ``weight_config``, ``brand_shards``). Files that use
weighted rows, member sums or totals are prefixed with the shared
definitions in ``_scoring_prelude.sql``. The tests run them in DuckDB and
compare the Spark results with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Query name -> file computing it, and whether it needs the scoring prelude.
_FILES = {
    "resolved_weights": ("resolved_weights", True),
    "weighted_activity": ("weighted_activity", True),
    "subject_totals": ("subject_totals", True),
    "member_scores": ("member_scores", True),
    "subject_status": ("subject_status", True),
    "code_contribution": ("code_contribution", True),
    "daily_subject_totals": ("daily_subject_totals", True),
    "brand_subject_totals": ("brand_subject_totals", True),
    "approx_heavy_members": ("heavy_member_shares", True),
    "member_code_counts": ("member_code_counts", False),
    "daily_member_code_rollup": ("daily_member_code_rollup", False),
    "daily_active_members": ("daily_active_members", False),
    "exact_duplicate_rows": ("exact_duplicate_rows", False),
    "late_rows_by_day": ("late_rows_by_day", False),
    "unscored_activity_rows": ("unscored_activity_rows", False),
    "member_name_conflicts": ("member_name_conflicts", False),
    "weight_config_check": ("weight_config_check", False),
    "activity_quality_report": ("activity_quality_report", False),
    "activity_intake": ("activity_intake", False),
    "stream_member_scores": ("member_scores", True),
    "stream_subject_totals": ("subject_totals", True),
    "stream_daily_rollup_upsert": ("daily_member_code_rollup", False),
    "stream_daily_code_counts": ("on_time_daily_code_counts", False),
    "member_retention_cohorts": ("member_retention_cohorts", False),
    "repaired_activity": ("repaired_activity", False),
    "stream_closed_days": ("closed_days_by_week", False),
    "stream_late_row_quarantine": ("late_rows_after_allowance", False),
}


def sql_text(file_name: str, with_prelude: bool) -> str:
    """The SQL of one file, prefixed with the shared definitions if asked."""
    body = (_HERE / f"{file_name}.sql").read_text()
    if not with_prelude:
        return body
    return (_HERE / "_scoring_prelude.sql").read_text() + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query stated here."""
    return {name: sql_text(f, pre) for name, (f, pre) in _FILES.items()}
