"""Posture classification and labelling as plain Spark column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from posturelab.config import CATALOGUE, FALLBACK_ID, RULES, Posture, Rule


def rule_condition(rule: Rule, channels: Mapping[str, Column]) -> Column:
    """AND of the rule's strict bounds over the given channel columns."""
    cond = F.lit(True)
    for name, bound in rule.below:
        cond = cond & (channels[name] < F.lit(bound))
    for name, bound in rule.above:
        cond = cond & (channels[name] > F.lit(bound))
    return cond


def classify(
    channels: Mapping[str, Column],
    rules: Sequence[Rule] = RULES,
    fallback: int = FALLBACK_ID,
) -> Column:
    """Posture id of the first rule the reading matches, as one CASE WHEN chain.

    ``channels`` maps channel names (``pressure_one`` ... ``angle``) to integer
    columns.  The chain stays a single codegen'd expression.
    """
    expr = None
    for rule in rules:
        cond = rule_condition(rule, channels)
        expr = F.when(cond, F.lit(rule.posture_id)) if expr is None else expr.when(cond, F.lit(rule.posture_id))
    return (expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)).cast("int")


def _lookup(posture_id: Column, attr: str, catalogue: Sequence[Posture]) -> Column:
    expr = None
    for p in catalogue:
        cond = posture_id == F.lit(p.posture_id)
        val = F.lit(getattr(p, attr))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def grade_of(posture_id: Column, catalogue: Sequence[Posture] = CATALOGUE) -> Column:
    """Grade text of a posture id (null for an id outside the catalogue)."""
    return _lookup(posture_id, "grade", catalogue)


def recommendation_of(posture_id: Column, catalogue: Sequence[Posture] = CATALOGUE) -> Column:
    """Recommendation text of a posture id (null for an id outside the catalogue)."""
    return _lookup(posture_id, "recommendation", catalogue)


def is_alert(grade: Column, alert_grades: Sequence[str] | None = None) -> Column:
    """True when a grade raises an alert (exact, case-sensitive match)."""
    from posturelab.config import ALERT_GRADES

    return grade.isin(list(alert_grades or ALERT_GRADES))
