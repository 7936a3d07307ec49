"""Spherical geometry on unit vectors, as NumPy kernels for per-polygon preparation.

Earth is a sphere of radius ``EARTH_RADIUS_M``; polygon edges are great-circle arcs.
Rings may be closed (last vertex repeating the first) or open, in either orientation;
ring 0 of each part is its shell and later rings are holes, so areas follow the
even-odd rule when holes lie inside their shell.

Every polygon is also described in the gnomonic projection about its mean vertex,
where great circles become straight lines: containment is an even-odd crossing count
on straight segments there, and clipping by great circles is planar half-plane clipping.
"""

from __future__ import annotations

import math

import numpy as np

EARTH_RADIUS_M = 6_371_008.8


def to_xyz(lon, lat) -> np.ndarray:
    lon = np.radians(np.asarray(lon, dtype=float))
    lat = np.radians(np.asarray(lat, dtype=float))
    c = np.cos(lat)
    return np.stack([c * np.cos(lon), c * np.sin(lon), np.sin(lat)], axis=-1)


def to_lonlat(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    v = np.asarray(v, dtype=float)
    lon = np.degrees(np.arctan2(v[..., 1], v[..., 0]))
    lat = np.degrees(np.arctan2(v[..., 2], np.hypot(v[..., 0], v[..., 1])))
    return lon, lat


def normalize(v: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(v, axis=-1, keepdims=True)
    return v / np.where(n == 0, 1.0, n)


def chord_of_distance(metres: float) -> float:
    """Straight-line (chord) length between unit vectors whose great-circle distance is ``metres``."""
    return 2.0 * math.sin(metres / (2.0 * EARTH_RADIUS_M))


def distance_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    chord = np.linalg.norm(np.asarray(a) - np.asarray(b), axis=-1)
    return 2.0 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, chord / 2.0))


def open_ring(xyz: np.ndarray) -> np.ndarray:
    """Drop the repeated closing vertex (and consecutive duplicates) of a ring."""
    if len(xyz) == 0:
        return xyz
    keep = np.ones(len(xyz), dtype=bool)
    keep[1:] = np.any(xyz[1:] != xyz[:-1], axis=1)
    xyz = xyz[keep]
    if len(xyz) > 1 and np.all(xyz[0] == xyz[-1]):
        xyz = xyz[:-1]
    return xyz


def ring_signed_area(ring: np.ndarray, center: np.ndarray) -> float:
    """Signed area (steradians) of a ring by triangles fanned from ``center``; counter-clockwise is positive.

    Each triangle (c, a, b) uses tan(E/2) = c.(a x b) / (1 + c.a + a.b + b.c).
    """
    a = ring
    b = np.roll(ring, -1, axis=0)
    num = np.einsum("ij,ij->i", np.broadcast_to(center, a.shape), np.cross(a, b))
    den = 1.0 + a @ center + np.einsum("ij,ij->i", a, b) + b @ center
    return float(np.sum(2.0 * np.arctan2(num, den)))


def ring_moment(ring: np.ndarray) -> np.ndarray:
    """Integral of the position vector over the region a ring encloses, oriented like its area.

    By Stokes' theorem it is half the sum over edges of the edge's unit normal times its arc angle.
    """
    a = ring
    b = np.roll(ring, -1, axis=0)
    cr = np.cross(a, b)
    s = np.linalg.norm(cr, axis=1)
    theta = np.arctan2(s, np.einsum("ij,ij->i", a, b))
    n = cr / np.where(s == 0, 1.0, s)[:, None]
    return 0.5 * np.sum(n * theta[:, None], axis=0)


def tangent_basis(center: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ref = np.array([0.0, 0.0, 1.0]) if abs(center[2]) < 0.9 else np.array([1.0, 0.0, 0.0])
    e1 = normalize(np.cross(ref, center))
    e2 = np.cross(center, e1)
    return e1, e2


def gnomonic(v: np.ndarray, center: np.ndarray, e1: np.ndarray, e2: np.ndarray) -> np.ndarray:
    d = v @ center
    return np.stack([(v @ e1) / d, (v @ e2) / d], axis=-1)


def inverse_gnomonic(xy: np.ndarray, center: np.ndarray, e1: np.ndarray, e2: np.ndarray) -> np.ndarray:
    xy = np.asarray(xy, dtype=float).reshape(-1, 2)
    return normalize(center[None, :] + xy[:, :1] * e1[None, :] + xy[:, 1:2] * e2[None, :])


def arc_lat_extent(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Lowest and highest latitude (radians) reached along the great-circle arc from ``a`` to ``b``."""
    zs = [a[2], b[2]]
    cr = np.cross(a, b)
    s = np.linalg.norm(cr)
    if s > 0:
        n = cr / s
        top = np.array([0.0, 0.0, 1.0]) - n[2] * n
        t = np.linalg.norm(top)
        if t > 1e-15:
            top = top / t
            for cand in (top, -top):
                if np.dot(np.cross(a, cand), n) >= 0 and np.dot(np.cross(cand, b), n) >= 0:
                    zs.append(cand[2])
    zs = np.clip(np.array(zs), -1.0, 1.0)
    return float(np.arcsin(zs.min())), float(np.arcsin(zs.max()))


def split_rings(lons, lats, ring_sizes) -> list[np.ndarray]:
    xyz = to_xyz(np.asarray(lons, dtype=float), np.asarray(lats, dtype=float))
    out, start = [], 0
    for size in ring_sizes:
        out.append(open_ring(xyz[start:start + int(size)]))
        start += int(size)
    return out


def polygon_summary(rings: list[np.ndarray], shell: list[bool]) -> dict:
    """Area (m²), area centroid, mean-vertex frame, straight edges in that frame, arcs and box.

    Ring orientation is normalised: shells count positive and holes negative whatever
    order their vertices come in.
    """
    rings_ok = [(r, s) for r, s in zip(rings, shell) if len(r) >= 3]
    allv = np.concatenate([r for r, _ in rings_ok]) if rings_ok else np.zeros((0, 3))
    if len(allv) == 0:
        return {"area_m2": 0.0, "centroid": None, "center": np.array([1.0, 0.0, 0.0]), "edges": np.zeros((0, 4)),
                "arcs": np.zeros((0, 15)), "bbox": None, "rings": [], "vertices": 0}
    center = normalize(allv.mean(axis=0))
    e1, e2 = tangent_basis(center)
    area = 0.0
    moment = np.zeros(3)
    edges, arcs = [], []
    lat_lo, lat_hi = math.inf, -math.inf
    oriented = []
    for ring, is_shell in rings_ok:
        a_signed = ring_signed_area(ring, center)
        sign = 1.0 if a_signed >= 0 else -1.0
        weight = 1.0 if is_shell else -1.0
        area += weight * abs(a_signed)
        moment += weight * sign * ring_moment(ring)
        ccw = ring if (sign > 0) == is_shell else ring[::-1]
        oriented.append((ccw, is_shell))
        a = ring
        b = np.roll(ring, -1, axis=0)
        pa, pb = gnomonic(a, center, e1, e2), gnomonic(b, center, e1, e2)
        edges.append(np.concatenate([pa, pb], axis=1))
        n = normalize(np.cross(a, b))
        u = np.cross(n, a)
        v = np.cross(b, n)
        arcs.append(np.concatenate([a, b, n, u, v], axis=1))
        for i in range(len(a)):
            lo, hi = arc_lat_extent(a[i], b[i])
            lat_lo, lat_hi = min(lat_lo, lo), max(lat_hi, hi)
    lon, _ = to_lonlat(allv)
    c_lon, c_lat = to_lonlat(normalize(moment)) if np.linalg.norm(moment) > 0 else (None, None)
    return {
        "area_m2": area * EARTH_RADIUS_M ** 2,
        "centroid": (float(c_lon), float(c_lat)) if c_lon is not None else None,
        "center": center,
        "e1": e1,
        "e2": e2,
        "edges": np.concatenate(edges),
        "arcs": np.concatenate(arcs),
        "bbox": (float(lon.min()), math.degrees(lat_lo), float(lon.max()), math.degrees(lat_hi)),
        "rings": oriented,
        "vertices": int(sum(len(r) for r, _ in rings_ok)),
    }


def triangle_fan_area(poly_xyz: np.ndarray) -> float:
    """Area (steradians) of a convex spherical polygon given by its vertices in order."""
    if len(poly_xyz) < 3:
        return 0.0
    return abs(ring_signed_area(poly_xyz, normalize(poly_xyz.mean(axis=0))))
