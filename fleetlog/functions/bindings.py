"""Header binding rules: which column of a file feeds each canonical channel.

Exporter versions differ in column order, spelling and case, so channels are
found by rules over the lower-cased header array of each file:

* ``exact(a, b, ...)``: a header equal to a candidate (case ignored); earlier
  candidates win, then the leftmost header.
* ``containing(t1, t2, ...)``: the leftmost header containing every token as
  a substring, in any order.
* ``angle(word)``: ``containing(word)`` skipping headers with ``rate`` or ``gyro``.
* ``first_of(r1, r2, ...)``: the first rule that binds.

Substring matching is literal on purpose: ``controller`` contains ``roll`` and
``relativeHeight`` contains ``lat``, and such bindings are reproduced, not
second-guessed.  Every rule evaluates to a 1-based header position (INT) or
NULL, computed once per file with array higher-order functions.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]


def exact(*names: str) -> Rule:
    def rule(hl: Column) -> Column:
        found = [F.nullif(F.array_position(hl, F.lit(n.lower())), F.lit(0)) for n in names]
        return F.coalesce(*found).cast("int")
    rule.text = "exact(" + ", ".join(names) + ")"
    return rule


def containing(*tokens: str, avoid: tuple[str, ...] = ()) -> Rule:
    toks = [t.lower() for t in tokens]

    def rule(hl: Column) -> Column:
        def hit(h: Column) -> Column:
            cond = F.lit(True)
            for t in toks:
                cond = cond & F.contains(h, F.lit(t))
            for a in avoid:
                cond = cond & ~F.contains(h, F.lit(a))
            return cond
        return F.array_min(F.transform(hl, lambda h, i: F.when(hit(h), i + 1))).cast("int")
    rule.text = "+".join(tokens) + ("" if not avoid else " not " + "/".join(avoid))
    return rule


def angle(word: str) -> Rule:
    return containing(word, avoid=("rate", "gyro"))


def first_of(*rules: Rule) -> Rule:
    def rule(hl: Column) -> Column:
        return F.coalesce(*[r(hl) for r in rules]).cast("int")
    rule.text = "; ".join(getattr(r, "text", "?") for r in rules)
    return rule


def alternatives(*token_lists: tuple[str, ...]) -> Rule:
    """``first_of`` over ``containing`` rules, e.g. gps+latitude; latitude; lat."""
    return first_of(*[containing(*t) for t in token_lists])


def exact_then(header: str, *tokens: str) -> Rule:
    """A header equal to ``header``, else the leftmost containing all ``tokens``."""
    return first_of(exact(header), containing(*tokens))


# ---------------------------------------------------------------------------
# Channel specs.  Each maps an output name to a rule; order is output order.

DATE = exact("GPS:Date")
TIME = exact("GPS:Time")
# Tick counter header names, most specific first.
TICK = exact("Clock:Tick#", "Clock:Tick", "Tick#", "tick")

LATITUDE = alternatives(("gps", "latitude"), ("latitude",), ("lat",))
LONGITUDE = alternatives(("gps", "longitude"), ("longitude",), ("lon",))
ALTITUDE = first_of(exact("IMU_ATTI(0):alti:D[meters]"),
                    alternatives(("gps", "alt"), ("absoluteheight",), ("alti",), ("height",)))
RELATIVE_HEIGHT = alternatives(("relativeheight",), ("relative", "height"), ("height", "takeoff"),
                               ("height", "home"), ("agl",), ("relative", "alt"), ("rel", "height"))
NUM_SATS = alternatives(("gps", "numsats"), ("numsats",), ("satellites",), ("num", "sat"))

CLOCK_CHANNELS: dict[str, Rule] = {"gps_date": DATE, "gps_time": TIME, "tick": TICK}

# Position, height and attitude channels of the track.
TRACK_CHANNELS: dict[str, Rule] = {
    "latitude": LATITUDE,
    "longitude": LONGITUDE,
    "altitude": ALTITUDE,
    "relative_height": RELATIVE_HEIGHT,
    "roll": angle("roll"),
    "pitch": angle("pitch"),
    "yaw": angle("yaw"),
}

# The same channels in tables that the extraction jobs wrote, with the time those jobs worked out.
EXTRACTED_CHANNELS: dict[str, Rule] = {
    **TRACK_CHANNELS,
    "unix": exact("unix"),
    "fractional_seconds": exact("fractional_seconds"),
    "latitude": alternatives(("latitude",), ("lat",)),
    "longitude": alternatives(("longitude",), ("lon",)),
    "altitude": first_of(exact("altitude"), alternatives(("altitude",), ("gps", "alt"), ("height",))),
    "relative_height": alternatives(("relative", "height"), ("height", "takeoff"), ("height", "home")),
}

# Columns 4-10 shared by the magnetometer and attitude tables (after tick, unix, fractional_seconds).
SHARED_TIDY: dict[str, Rule] = {
    "gps_date": DATE,
    "gps_time": TIME,
    "gps_num_sats": NUM_SATS,
    "latitude": LATITUDE,
    "longitude": LONGITUDE,
    "altitude": ALTITUDE,
    "relative_height": RELATIVE_HEIGHT,
}

MAGNETOMETER_CHANNELS: dict[str, Rule] = {
    "mag_x": containing("mag", "x"),
    "mag_y": containing("mag", "y"),
    "mag_z": containing("mag", "z"),
}

# Motors in report order, with the spelling used in exporter headers.
MOTORS = ("RFront", "LFront", "LBack", "RBack")


def _motor_rules() -> dict[str, Rule]:
    rules: dict[str, Rule] = {}
    # (output metric, exact header template, fallback tokens)
    metrics = [
        ("speed", "Motor:Speed:{M}[rpm]", ("motor", "speed")),
        ("pwm", "MotorCtrl:PWM:{M}[%]", ("motorctrl", "pwm")),
        ("ppm", "Motor:PPMrecv:{M}[%]", ("motor", "ppmrecv")),
        ("current", "Motor:Current:{M}[Amperes]", ("motor", "current")),
        ("volts", "Motor:Volts:{M}[volts]", ("motor", "volts")),
        ("vout", "Motor:V_out:{M}[volts]", ("motor", "v_out")),
        ("esctemp", "Motor:EscTemp:{M}[degrees]", ("motor", "esctemp")),
    ]
    for metric, template, tokens in metrics:
        for m in MOTORS:
            rules[f"motor_{metric}_{m.lower()}"] = exact_then(template.format(M=m), *tokens, m.lower())
    return rules


MOTOR_CHANNELS = _motor_rules()

# Columns 11-65 of the attitude table, in output order.
ATTITUDE_CHANNELS: dict[str, Rule] = {
    "roll": angle("roll"),
    "pitch": angle("pitch"),
    "yaw": angle("yaw"),
    "controller_signal_level": exact_then("Controller:sig_level:D", "controller", "sig_level"),
    "gps_hdop": exact_then("GPS:hDOP", "gps", "hdop"),
    "gps_pdop": exact_then("GPS:pDOP", "gps", "pdop"),
    "gps_num_gps": exact_then("GPS:numGPS", "gps", "numgps"),
    "gps_num_glnas": exact_then("GPS:numGLNAS", "gps", "numglnas"),
    "gps_num_sv": exact_then("GPS:numSV", "gps", "numsv"),
    "gps_hw_noiseperms": exact_then("gps_hw_status:noiseperms:D", "gps_hw_status", "noiseperms"),
    "gps_hw_agccnt": exact_then("gps_hw_status:agccnt:D", "gps_hw_status", "agccnt"),
    "gps_hw_jamind": exact_then("gps_hw_status:jamind:D", "gps_hw_status", "jamind"),
    "gps_hw_flag": exact_then("gps_hw_status:flag:D", "gps_hw_status", "flag"),
    "gps_hw_jamming_state": exact_then("gps_hw_status:jammingState:D", "gps_hw_status", "jammingstate"),
    "gps_hw_spoof_state": exact_then("gps_hw_status:spoofState:D", "gps_hw_status", "spoofstate"),
    "rtk_gps_state": exact_then("raw_rtk_data:GpsState:D", "raw_rtk_data", "gpsstate"),
    "rtk_hdop": exact_then("raw_rtk_data:hdop:D", "raw_rtk_data", "hdop"),
    **{f"rtk_posflg_{i}": exact_then(f"raw_rtk_data:posFlg_{i}:D", "raw_rtk_data", f"posflg_{i}")
       for i in range(6)},
    **MOTOR_CHANNELS,
    "battery_voltage": exact_then("battery_info:Voltage:D", "battery_info", "voltage"),
    "battery_current": exact_then("battery_info:Current:D", "battery_info", "current"),
    "battery_percent": exact_then("battery_info:CapPercentage:D", "battery_info", "cappercentage"),
    "battery_temp": exact_then("battery_info:BatTemperature:D", "battery_info", "battemperature"),
}

# Radio-interference channels of the RFI report (before battery scaling).
RFI_CHANNELS: dict[str, Rule] = {
    name: ATTITUDE_CHANNELS[name]
    for name in ("gps_num_sv", "gps_hw_noiseperms", "gps_hw_agccnt", "gps_hw_jamind",
                 "gps_hw_jamming_state", "battery_voltage", "battery_current")
}

# Channels bound by exact header only.
BATTERY_EXACT: dict[str, Rule] = {
    "voltage": exact("battery_info:Voltage:D"),
    "current": exact("battery_info:Current:D"),
    "percent": exact("battery_info:CapPercentage:D"),
    "temp": exact("battery_info:BatTemperature:D"),
}
GNSS_QUALITY_EXACT: dict[str, Rule] = {"sats": exact("GPS:numSats"), "hdop": exact("GPS:hDOP")}
RTK_EXACT: dict[str, Rule] = {"rtk_state": exact("raw_rtk_data:GpsState:D"), "rtk_hdop": exact("raw_rtk_data:hdop:D")}
