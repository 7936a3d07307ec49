"""Clipping keeps every piece of a polygon as a ring of its own."""

import numpy as np

from haulgeo.functions import plane

# A U whose gap opens to the north, and the same with a hole in its base.
U = np.array([(0, 0), (10, 0), (10, 10), (7, 10), (7, 3), (3, 3), (3, 10), (0, 10)], float)
HOLE = np.array([(4, 1), (4, 2), (6, 2), (6, 1)], float)


def areas(rings):
    return sorted(round(plane.signed_area(r), 9) for r in rings)


def test_pieces_have_rings_of_their_own():
    assert areas(plane.clip_polygon([U], 0, 1, -5)) == [15, 15]
    assert areas(plane.clip_polygon([U], 0, -1, 5)) == [42]
    assert areas(plane.clip_polygon([U, HOLE], 0, 1, -5)) == [15, 15]
    assert areas(plane.clip_polygon([U, HOLE], 0, 1, -0.5)) == [-2, 67]
    # A line through the hole opens it, so that its edges become part of the shell.
    assert areas(plane.clip_polygon([U, HOLE], 0, -1, 1.5)) == [14]
    assert areas(plane.clip_polygon([U, HOLE], 0, 1, -1.5)) == [56]


def test_area_and_containment_match_the_bridged_ring():
    rng = np.random.default_rng(4)
    for _ in range(200):
        angles = np.sort(rng.uniform(0, 2 * np.pi, 30))
        star = np.stack([np.cos(angles), np.sin(angles)], axis=1) * rng.uniform(0.2, 1, (30, 1))
        a, b, k = rng.normal(size=2).tolist() + [rng.uniform(-0.5, 0.5)]
        rings, bridged = plane.clip_polygon([star], a, b, k), plane.clip_ring(star, a, b, k)
        assert np.isclose(sum(map(plane.signed_area, rings)), plane.signed_area(bridged))
        for x, y in rng.uniform(-1, 1, (20, 2)):
            assert plane.point_in_rings(x, y, rings) == (plane.point_in_rings(x, y, [star]) and a * x + b * y + k > 0)
