"""WGS84 geodesy and attitude rotation as column expressions."""
from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)


def ecef(lat_deg: Column, lon_deg: Column, h_m: Column) -> tuple[Column, Column, Column]:
    """Earth-centred, Earth-fixed x, y, z (m) of geodetic latitude, longitude, height."""
    phi, lam = F.radians(lat_deg), F.radians(lon_deg)
    sphi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sphi * sphi)
    x = (n + h_m) * F.cos(phi) * F.cos(lam)
    y = (n + h_m) * F.cos(phi) * F.sin(lam)
    z = (n * F.lit(1.0 - WGS84_E2) + h_m) * sphi
    return x, y, z


def enu(lat_deg: Column, lon_deg: Column, h_m: Column,
        lat0_deg: Column, lon0_deg: Column, h0_m: Column) -> tuple[Column, Column, Column]:
    """East, north, up (m) of a point about a geodetic origin."""
    x, y, z = ecef(lat_deg, lon_deg, h_m)
    x0, y0, z0 = ecef(lat0_deg, lon0_deg, h0_m)
    dx, dy, dz = x - x0, y - y0, z - z0
    phi0, lam0 = F.radians(lat0_deg), F.radians(lon0_deg)
    sp, cp, sl, cl = F.sin(phi0), F.cos(phi0), F.sin(lam0), F.cos(lam0)
    e = -sl * dx + cl * dy
    n = -sp * cl * dx - sp * sl * dy + cp * dz
    u = cp * cl * dx + cp * sl * dy + sp * dz
    return e, n, u


MATRIX_COLUMNS = ("r00", "r01", "r02", "r10", "r11", "r12", "r20", "r21", "r22")


def rotation(roll_deg: Column, pitch_deg: Column, yaw_deg: Column, yaw_is_heading: bool = True) -> list[Column]:
    """Row-major body-to-world matrix R = Rz(y)·Ry(p)·Rx(r).

    With a compass heading, y = 90° − yaw so that heading 90 (east) is the
    identity.  Any null angle gives nulls.  Positive pitch turns the body x axis down (r20 = −sin p).
    """
    r, p = F.radians(roll_deg), F.radians(pitch_deg)
    y = F.radians(F.lit(90.0) - yaw_deg) if yaw_is_heading else F.radians(yaw_deg)
    cr, sr, cp, sp, cy, sy = F.cos(r), F.sin(r), F.cos(p), F.sin(p), F.cos(y), F.sin(y)
    entries = [cy * cp, cy * sp * sr - sy * cr, cy * sp * cr + sy * sr,
               sy * cp, sy * sp * sr + cy * cr, sy * sp * cr - cy * sr,
               -sp, cp * sr, cp * cr]
    known = roll_deg.isNotNull() & pitch_deg.isNotNull() & yaw_deg.isNotNull()
    return [F.when(known, m) for m in entries]


