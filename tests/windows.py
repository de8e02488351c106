"""Rolling features of one window in plain Python, as the tests expect them."""

from __future__ import annotations

import statistics

FEATURES = ("mean", "min", "max", "range", "std", "variance", "rate_of_change", "moving_avg_5", "above_moving_avg", "window_complete")


def window_features(times: list, values: list) -> dict:
    """The features of the newest reading; times and values of up to ten, oldest first."""
    n = len(values)
    if n < 3:
        return {"n": n, **dict.fromkeys(FEATURES)}
    span = (times[-1] - times[0]).total_seconds()
    average = statistics.fmean(values[-5:]) if n >= 5 else None
    return {
        "n": n, "mean": statistics.fmean(values), "min": min(values), "max": max(values), "range": max(values) - min(values),
        "std": statistics.stdev(values), "variance": statistics.variance(values),
        "rate_of_change": (values[-1] - values[0]) / span if span > 0 else 0.0, "moving_avg_5": average,
        "above_moving_avg": None if average is None else values[-1] > 1.2 * average, "window_complete": n == 10,
    }


def same_features(found, want: dict) -> bool:
    """Whether a result row has these features, numbers within rounding."""
    close = lambda a, b: a == b or not (a is None or b is None or isinstance(b, bool)) and abs(a - b) <= 1e-9 * max(1, abs(b))
    return all(close(found[name], value) for name, value in want.items())
