"""Constants of the posture domain: reading fields, rules, labels and alert texts."""

from __future__ import annotations

from dataclasses import dataclass

# The eight fields of a reading message, in message order.
CHANNELS = (
    "pressure_one",
    "pressure_two",
    "pressure_three",
    "pressure_four",
    "distance_one",
    "distance_two",
    "angle",
)
READING_FIELDS = CHANNELS + ("time",)

# Physical seat role of each numbered channel.
CHANNEL_ROLES = {
    "pressure_one": "backrest_top",
    "pressure_two": "backrest_bottom",
    "pressure_three": "lower_back",
    "pressure_four": "seat_edge",
    "distance_one": "distance_upper",
    "distance_two": "distance_lower",
    "angle": "angle",
}

# Length of a summary window and of an arrival batch, in milliseconds.
WINDOW_MS = 120_000

# Grades that raise an alert.
ALERT_GRADES = ("Poor", "Very Poor")

# Alert title and topics of the outgoing messages.
ALERT_TITLE = "Correct your Posture"
PUSH_TOPIC = "news"
DEFAULT_MQTT_TOPIC = "posture-alerts"


@dataclass(frozen=True)
class Posture:
    posture_id: int
    grade: str
    recommendation: str


# Posture catalogue: id, grade, recommendation text (exact texts).
CATALOGUE = (
    Posture(1, "Good", "You're doing good"),
    Posture(2, "Very Good", "You're doing good"),
    Posture(3, "Poor", "Lean towards the front"),
    Posture(4, "Poor", "Get into the chair more"),
    Posture(5, "Very Poor", "Sit Upright"),
    Posture(6, "Poor", "Get into the chair more"),
    Posture(7, "Very Poor", "Sit Upright"),
    Posture(8, "Not Sitting", "N/A"),
)

POSTURE_IDS = tuple(p.posture_id for p in CATALOGUE)


@dataclass(frozen=True)
class Rule:
    """One threshold rule: every bound must hold strictly; the first matching rule wins.

    ``below`` maps a channel to an exclusive upper bound, ``above`` to an exclusive
    lower bound.
    """

    posture_id: int
    below: tuple[tuple[str, int], ...] = ()
    above: tuple[tuple[str, int], ...] = ()


_PRESSURES = ("pressure_one", "pressure_two", "pressure_three", "pressure_four")

# Ordered posture rules, written with channel names; unmatched readings get FALLBACK_ID.
RULES = (
    # Not sitting: all four pressures below 200.
    Rule(8, below=tuple((c, 200) for c in _PRESSURES)),
    # Over-reclined: all pressures above 1000 and angle above 120.
    Rule(3, above=tuple((c, 1000) for c in _PRESSURES) + (("angle", 120),)),
    # Leaning forward: top of backrest below 600, the other pressures above 1000,
    # upper distance above 30, lower distance below 10.
    Rule(
        5,
        below=(("pressure_one", 600), ("distance_two", 10)),
        above=(("pressure_two", 1000), ("pressure_three", 1000), ("pressure_four", 1000), ("distance_one", 30)),
    ),
    # On the edge, slumped back: top of backrest and seat edge above 1000, bottom of
    # backrest and lower back below 600.
    Rule(
        7,
        below=(("pressure_two", 600), ("pressure_three", 600)),
        above=(("pressure_one", 1000), ("pressure_four", 1000)),
    ),
    # On the edge of the seat: back pressures below 600, seat edge above 1000.
    Rule(
        4,
        below=(("pressure_one", 600), ("pressure_two", 600), ("pressure_three", 600)),
        above=(("pressure_four", 1000),),
    ),
    # Mid-seat leaning forward.  It refines the rule before it, so it never matches
    # first; it is kept so that the rule list stays the documented one.
    Rule(
        6,
        below=(("pressure_one", 600), ("pressure_two", 600), ("pressure_three", 600), ("distance_two", 30)),
        above=(("pressure_four", 1000), ("distance_one", 50)),
    ),
    # Fully supported: all pressures above 1000.
    Rule(2, above=tuple((c, 1000) for c in _PRESSURES)),
)
FALLBACK_ID = 1
