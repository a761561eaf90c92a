"""Domain constants: sensor rules, plausibility bounds, time limits and defaults.

Every rule comparison is strict: a reading exactly on a bound is neither dropped
by the plausibility check nor flagged as an anomaly.
"""

from __future__ import annotations

from dataclasses import dataclass

# Plausibility range applied to every reading whose sensor has no rule of its own.
PLAUSIBLE_MIN = -100.0
PLAUSIBLE_MAX = 2000.0

# Epoch-millisecond range that maps to a valid timestamp:
# 0001-01-01 00:00:00.000 UTC to 9999-12-31 23:59:59.999 UTC.
MIN_EVENT_MILLIS = -62135596800000
MAX_EVENT_MILLIS = 253402300799999

TOPIC = "sensor-events"
WINDOW_SIZE = "5 minutes"
WATERMARK_DELAY = "2 minutes"


@dataclass(frozen=True)
class SensorRule:
    """Rules for one sensor type.

    A reading is plausible when ``plausible_min < value < plausible_max``; it is an
    anomaly when ``value < alert_below`` or ``value > alert_above``. A ``None``
    alert bound means there is no rule on that side.
    """

    sensor: str
    unit: str
    plausible_min: float = PLAUSIBLE_MIN
    plausible_max: float = PLAUSIBLE_MAX
    alert_below: float | None = None
    alert_above: float | None = None


# The three built-in sensor types with their units and alert thresholds:
# temperature in C above 35, humidity in % above 90, pressure in hPa below 990 or above 1030.
DEFAULT_RULES: tuple[SensorRule, ...] = (
    SensorRule("temperature", "C", alert_above=35.0),
    SensorRule("humidity", "%", alert_above=90.0),
    SensorRule("pressure", "hPa", alert_below=990.0, alert_above=1030.0),
)

CORE_SENSORS: tuple[str, ...] = tuple(rule.sensor for rule in DEFAULT_RULES)

# Largest small table (rows) that is broadcast to every task; larger ones take a shuffle path.
BROADCAST_ROW_LIMIT = 200_000


def check_core_sensor(sensor: str) -> str:
    """Return ``sensor`` if it is exactly one of the core sensor names, else raise ``ValueError``."""
    if sensor not in CORE_SENSORS:
        raise ValueError(
            f"unknown sensor type {sensor!r}; expected one of {', '.join(CORE_SENSORS)}"
        )
    return sensor
