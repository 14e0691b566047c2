"""Thresholds that map numeric values to dashboard labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class LabelScale:
    """Labels and their threshold conditions, evaluated in order. Null and unmatched values get ``otherwise``."""

    steps: Mapping[str, str]
    otherwise: str

    def grade(self, value: str) -> str:
        """Build a SQL expression that maps ``value`` to its label."""
        branches = " ".join(
            f"WHEN {value} {condition} THEN '{label}'"
            for label, condition in self.steps.items()
        )
        return (
            f"CASE {branches} ELSE '{self.otherwise}' END"
            if branches
            else f"'{self.otherwise}'"
        )


# Interest score thresholds, on the source's scale of 0 to 100.
INTEREST_LEVEL = LabelScale(
    {"VERY_HIGH": "> 80", "HIGH": "> 60", "MEDIUM": "> 40", "LOW": "> 20"}, "VERY_LOW"
)
PREDICTED_LEVEL = LabelScale(
    {"VERY_HIGH": "> 70", "HIGH": "> 50", "MEDIUM": "> 30"}, "LOW"
)
INTEREST_LABEL = LabelScale(
    {"very high": "> 70", "high": "> 50", "moderate": "> 30"}, "low"
)

# Thresholds for per-term absolute z-score, growth rate, correlation with time and prediction interval width.
SEVERITY = LabelScale({"SEVERE": "> 3", "MODERATE": "> 2"}, "MILD")
GROWTH = LabelScale(
    {"RAPID_GROWTH": "> 0.5", "MODERATE_GROWTH": "> 0.2", "SLOW_GROWTH": "> 0"},
    "DECLINING",
)
TREND = LabelScale({"Growing": "> 0.3", "Declining": "< -0.3"}, "Stable")
CONFIDENCE = LabelScale(
    {"low confidence": "> 30", "moderate confidence": "> 15"}, "high confidence"
)
DIRECTION = LabelScale({"increasing": "> 0", "decreasing": "< 0"}, "stable")

# Status thresholds for monitoring metrics.
VOLUME_STATUS = LabelScale(
    {"OPTIMAL": "> 1000", "ACCEPTABLE": "> 100"}, "NEEDS_ATTENTION"
)
COVERAGE_STATUS = LabelScale(
    {"OPTIMAL": "> 50", "ACCEPTABLE": "> 10"}, "NEEDS_ATTENTION"
)
MISSING_STATUS = LabelScale({"CRITICAL": "> 100", "WARNING": "> 10"}, "NORMAL")
AIC_STATUS = LabelScale({"OPTIMAL": "< 100", "ACCEPTABLE": "< 500"}, "NEEDS_ATTENTION")
UNGRADED = LabelScale({}, "NORMAL")

INTEREST_ADVICE = {
    "very high": "Demand is strong and lasting, so invest in content for this term.",
    "high": "Demand is dependable, so time campaigns around its seasonal peaks.",
    "moderate": "Demand is modest but even, so keep the term in long-range plans.",
    "low": "Demand is thin, so wait for signs of growth before investing.",
}
ANOMALY_ADVICE = {
    "SEVERE": "Investigate this observation now.",
    "MODERATE": "Watch this term closely over the coming weeks.",
}


def advice_for_label(label: str, advice_by_label: Mapping[str, str]) -> str:
    """Build a CASE expression that maps ``label`` to its advice text, or null if it has none."""
    return (
        f"CASE {label} "
        + " ".join(
            f"WHEN '{key}' THEN '{text}'" for key, text in advice_by_label.items()
        )
        + " END"
    )
