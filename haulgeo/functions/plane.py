"""Planar polygon kernels for the gnomonic plane, where great-circle edges are straight.

``clip_ring`` is Sutherland-Hodgman against one half-plane at a time (Sutherland and
Hodgman, 1974). A concave ring clipped by a convex region keeps its exact area; where
the result falls apart into pieces they stay joined by zero-width bridges along the
clipping line, which change neither area nor even-odd containment. ``clip_polygon``
is for results that are kept as shapes: it gives each piece a ring of its own.
"""

from __future__ import annotations

import numpy as np


def clip_ring(ring: np.ndarray, a: float, b: float, k: float) -> np.ndarray:
    """Part of ``ring`` (n x 2, open) where ``a*x + b*y + k >= 0``."""
    n = len(ring)
    if n == 0:
        return ring
    vals = ring[:, 0] * a + ring[:, 1] * b + k
    if np.all(vals >= 0):
        return ring
    if np.all(vals < 0):
        return ring[:0]
    out = []
    for i in range(n):
        j = (i + 1) % n
        p, q = ring[i], ring[j]
        vp, vq = vals[i], vals[j]
        if vp >= 0:
            out.append(p)
        if (vp >= 0) != (vq >= 0):
            t = vp / (vp - vq)
            out.append(p + t * (q - p))
    return np.array(out) if out else ring[:0]


def clip_ring_all(ring: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Clip by every half-plane row ``(a, b, k)`` of ``planes``."""
    for a, b, k in planes:
        ring = clip_ring(ring, a, b, k)
        if len(ring) < 3:
            return ring[:0]
    return ring


def clip_polygon(rings: list[np.ndarray], a: float, b: float, k: float) -> list[np.ndarray]:
    """Part of a polygon where ``a*x + b*y + k >= 0``, as rings without bridges.

    ``rings`` are open, with the inside on their left: shells counter-clockwise, holes
    clockwise; so are the results. The boundary leaves the kept side and comes back in turns
    along the clipping line, so the i-th exit along it is joined to the i-th entry. This also
    opens holes that the line cuts.
    """
    kept, chains = [], []
    for ring in rings:
        vals = ring @ (a, b) + k
        inside = vals >= 0
        if inside.all():
            kept.append(ring)
        if inside.all() or not inside.any():
            continue
        n, nxt = len(ring), np.roll(inside, -1)
        cuts = np.flatnonzero(inside != nxt)
        after = (cuts + 1) % n
        share = vals[cuts] / (vals[cuts] - vals[after])
        points = ring[cuts] + share[:, None] * (ring[after] - ring[cuts])
        for i in np.flatnonzero(nxt[cuts]):
            j = (i + 1) % len(cuts)
            length = (cuts[j] - cuts[i]) % n
            chains.append(np.concatenate([points[i:i + 1], ring[(cuts[i] + 1 + np.arange(length)) % n], points[j:j + 1]]))
    if not chains:
        return kept
    along = np.array([[c[0] @ (b, -a), c[-1] @ (b, -a)] for c in chains])
    following = np.empty(len(chains), int)
    following[np.argsort(along[:, 1], kind="stable")] = np.argsort(along[:, 0], kind="stable")
    left = set(range(len(chains)))
    while left:
        at, pieces = min(left), []
        while at in left:
            left.remove(at)
            pieces.append(chains[at])
            at = following[at]
        ring = np.concatenate(pieces)
        ring = ring[np.any(ring != np.roll(ring, 1, axis=0), axis=1)]
        if len(ring) >= 3 and signed_area(ring) != 0:
            kept.append(ring)
    return kept


def clip_polygon_convex(rings: list[np.ndarray], clip: np.ndarray) -> list[np.ndarray]:
    """``clip_polygon`` against every side of the convex counter-clockwise polygon ``clip``."""
    for a, b, k in _sides(clip):
        rings = clip_polygon(rings, a, b, k)
    return rings


def signed_area(ring: np.ndarray) -> float:
    if len(ring) < 3:
        return 0.0
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def point_in_rings(x: float, y: float, rings: list[np.ndarray], tol: float = 1e-12) -> bool:
    """Even-odd containment over all rings; points on an edge are outside."""
    inside = False
    for ring in rings:
        if len(ring) < 3:
            continue
        x1, y1 = ring[:, 0], ring[:, 1]
        x2, y2 = np.roll(x1, -1), np.roll(y1, -1)
        dx, dy = x2 - x1, y2 - y1
        cross = (x - x1) * dy - (y - y1) * dx
        on = (np.abs(cross) <= tol * (np.abs(dx) + np.abs(dy))) & (x >= np.minimum(x1, x2) - tol) & (x <= np.maximum(x1, x2) + tol) \
            & (y >= np.minimum(y1, y2) - tol) & (y <= np.maximum(y1, y2) + tol)
        if np.any(on):
            return False
        straddle = (y1 > y) != (y2 > y)
        crossing = straddle & (cross * np.sign(dy) < 0)
        if int(np.count_nonzero(crossing)) % 2 == 1:
            inside = not inside
    return inside


def _sides(clip: np.ndarray) -> np.ndarray:
    """Half-planes ``(a, b, k)`` whose intersection is the convex counter-clockwise polygon ``clip``."""
    step = np.roll(clip, -1, axis=0) - clip
    a, b = -step[:, 1], step[:, 0]
    return np.stack([a, b, -(a * clip[:, 0] + b * clip[:, 1])], axis=1)


def convex_intersection(ring: np.ndarray, clip: np.ndarray) -> np.ndarray:
    """Intersection of ``ring`` with the convex counter-clockwise polygon ``clip``."""
    return clip_ring_all(ring, _sides(clip))


def fan_triangles(ring: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Signed fan triangles (counter-clockwise vertices, sign) whose signed sum is the ring's winding."""
    out = []
    o = ring[0]
    for i in range(1, len(ring) - 1):
        tri = np.array([o, ring[i], ring[i + 1]])
        s = signed_area(tri)
        if s > 0:
            out.append((tri, 1.0))
        elif s < 0:
            out.append((tri[::-1], -1.0))
    return out
