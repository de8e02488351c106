"""Reference SQL for DuckDB, as an independent statement of what queries return.

Each query's SQL is its own file in ``sql/``; files starting with ``_`` hold
shared common table expressions (message decoding, validation, the point
store, resampling) that are prefixed to the query's statement.  The tables are
expected as views named after them (``sensor_messages``, ``processed_messages``,
``stored_points``, ``threshold_rules``).
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

PROCESSED = {"validate_readings", "ingest_metrics", "flatten_features", "detection_delay", "rejudge_readings"}
STORE = {"current_points", "pivot_points", "scan_time_range", "store_daily_summary", "store_recent_readings"}
RESAMPLED = {"drop_sparse_series", "correlation_matrix", "paired_series"}
BOUNDS = {"histogram"}

# Queries that project columns of another query's statement.
DERIVED = {
    "rolling_summary": ("rolling_features", '"partition", "offset", sensor_id, n, mean, min, max, range'),
    "rolling_dispersion": ("rolling_features", '"partition", "offset", sensor_id, n, std, variance'),
    "rate_of_change": ("rolling_features", '"partition", "offset", sensor_id, n, rate_of_change'),
    "moving_average_spike": ("rolling_features", '"partition", "offset", sensor_id, value, moving_avg_5, above_moving_avg'),
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _statement(name: str, body: str) -> str:
    if name in STORE:
        ctes = [_read("_current")]
    else:
        topic = "processed_messages" if name in PROCESSED else "sensor_messages"
        ctes = [_read("_messages").replace("{topic}", topic)]
        if name in PROCESSED:
            ctes.append(_read("_writer"))
        if name in RESAMPLED:
            ctes.append(_read("_resampled"))
        if name in BOUNDS:
            ctes.append(_read("_value_bounds"))
    lines = [ln for ln in "\n,\n".join(ctes).splitlines() if not ln.lstrip().startswith("--")]
    body_lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    if body_lines and body_lines[0].startswith("WITH "):
        # The statement has its own common tables: append them to the shared ones.
        body_lines[0] = "," + body_lines[0][len("WITH"):]
    return "WITH " + "\n".join(lines) + "\n" + "\n".join(body_lines)


@cache
def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name.startswith("_"):
            continue
        out[name] = _statement(name, _read(name))
    for name, (base, cols) in DERIVED.items():
        out[name] = _statement(base, f"SELECT {cols} FROM ({_read(base)})")
    out["alerts_with_features"] = _statement(
        "rolling_features",
        "SELECT a.\"partition\", a.\"offset\", a.sensor_id, a.value, a.threshold, a.alert_level, f.n, f.mean, f.std, "
        "f.rate_of_change, f.moving_avg_5, f.above_moving_avg, f.window_complete "
        f"FROM alerts a LEFT JOIN ({_read('rolling_features')}) f "
        "ON a.\"partition\" = f.\"partition\" AND a.\"offset\" = f.\"offset\"",
    )
    return out
