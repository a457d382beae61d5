"""The sensor registry: one declaration per JSON sensor type drives validation,
extraction, the stored tables and the reject reasons."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    column: str      # stored column name
    path: str        # JSON path inside a reading
    kind: str        # "number" (JSON number -> double) or "text" (scalar -> string)


@dataclass(frozen=True)
class Sensor:
    type_name: str                 # value of the reading's "type" member
    table: str                     # history table
    fields: tuple[Field, ...]      # required fields, in stored column order
    dated_by_record: bool = False  # date = message timestamp, payload date ignored

    @property
    def keyed_by_arrival(self) -> bool:
        """Record-dated tables keep every reading: their key includes the arrival."""
        return self.dated_by_record

    @property
    def columns(self) -> list[str]:
        return ["deviceid", "date"] + [f.column for f in self.fields if f.column != "date"]


def _n(column: str, path: str | None = None) -> Field:
    return Field(column, path or f"$.{column}", "number")


def _t(column: str, path: str | None = None) -> Field:
    return Field(column, path or f"$.{column}", "text")


_DATE = _t("date")
_Q = "$.attitude.quaternion."
_M = "$.attitude.rotationMatrix."

# The eight sensor types of the wire format, their tables and required fields.
ACCELEROMETER = Sensor("Accelerometer", "accelerometer",
                       (_n("x"), _n("y"), _n("z")), dated_by_record=True)
BAROMETER = Sensor("Barometer", "barometer",
                   (_n("relativealtitude", "$.relativeAltitude"), _n("pressure")),
                   dated_by_record=True)
BATTERY = Sensor("Battery", "batteryhistory",
                 (_DATE, _t("batterystate", "$.batteryState"),
                  _n("batterylevel", "$.batteryLevel")))
GYRO = Sensor("Gyro", "gyro", (_DATE, _n("x"), _n("y"), _n("z")))
MAGNETOMETER = Sensor("Magnetometer", "magnetometer", (_DATE, _n("x"), _n("y"), _n("z")))
MOTION = Sensor("DeviceMotion", "motion", (
    _DATE,
    _n("x", _Q + "x"), _n("w", _Q + "w"), _n("y", _Q + "y"), _n("z", _Q + "z"),
    _n("m13", _M + "m13"), _n("m12", _M + "m12"), _n("m33", _M + "m33"),
    _n("m32", _M + "m32"), _n("m31", _M + "m31"), _n("m21", _M + "m21"),
    _n("m11", _M + "m11"), _n("m22", _M + "m22"), _n("m23", _M + "m23"),
    _n("pitch", "$.attitude.pitch"),
))
MICROPHONE = Sensor("Microphone", "microphone",
                    (_DATE, _n("peakpower", "$.peakPower"),
                     _n("averagepower", "$.averagePower")))
LIGHT = Sensor("Light", "light", (_DATE, _n("brightnes")))

SENSORS: tuple[Sensor, ...] = (ACCELEROMETER, BAROMETER, BATTERY, GYRO,
                               MAGNETOMETER, MOTION, MICROPHONE, LIGHT)
BY_TYPE = {s.type_name: s for s in SENSORS}
BY_TABLE = {s.table: s for s in SENSORS}

# Current-value tables: one row per device, the last written reading wins.
CURRENT_TABLES = {"batterycurrent": BATTERY, "gyrocurrent": GYRO}


def sensor(type_name: str) -> Sensor:
    try:
        return BY_TYPE[type_name]
    except KeyError:
        raise ValueError(f"unknown sensor type {type_name!r}") from None
