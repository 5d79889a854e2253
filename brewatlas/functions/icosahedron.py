"""Geometry of the H3 grid: an icosahedron with a hexagonal lattice on each face.

A lattice point (i, j) lies at i + j * OMEGA in its face's plane, in units of the resolution 0 cell spacing. Only the
face orientations and each base cell's home face are hard-coded; the lookup tables are derived from them.
"""

import cmath
import math
from functools import cache
from itertools import product

import numpy as np

# H3 constants for faces 0 to 19: latitude and longitude of the centre, azimuth of the i axis, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# H3 constants for base cells 0 to 121: the face whose axes define the orientation of the cell's digits.
HOME_FACES = """
     1  2  1  2  0  1  1  2  0  2  1  1  3  3 11  4  0  6  0  2
     7  2  0  6 10  6  3 11  4  3  0  4  5  0  7 11  7 10 12  6
     7  4  3  3  4  6 11  8  5 14  5 12 10  4 12  7 11 10 13 10
    11  9  8  6  8  9 14  5 16  8  5 12  7 12 10  9 13 16 15 15
    16 14 13  5  8 14  9 14 17 12 16 17 15 16  9 15 13  8 13 17
    19 14 19 17 13 17 16  9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
"""

# The H3 digits of the six lattice directions, counter-clockwise from the i axis. Digit 0 is the centre.
DIRECTION_DIGITS = (4, 6, 2, 3, 1, 5)

OMEGA = cmath.rect(1, math.tau / 3)

# Base cell spacing in the plane tangent to the unit sphere at a face's centre.
BASE_SPACING = (3 - math.sqrt(5)) / 2

# Maximum absolute i or j of a base cell in a face's coordinate system.
BASE_REACH = 2

# A pentagon has no direction for digit 1. These are its five sectors, counter-clockwise from its home face's sector.
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)


def refinement(resolution: int) -> complex:
    """Return the factor from the parent resolution's lattice coordinates to this one's. Rotation direction alternates."""
    return 2 - OMEGA if resolution % 2 else 3 + OMEGA


def lattice_factor(resolution: int) -> complex:
    """Return the factor that converts face plane coordinates to lattice coordinates at the given resolution."""
    return math.prod(
        map(refinement, range(1, resolution + 1)), start=1 / BASE_SPACING + 0j
    )


def lattice_coordinates(point: complex) -> tuple[int, int]:
    j = point.imag / OMEGA.imag
    return round(point.real + j / 2), round(j)


@cache
def frames() -> tuple[np.ndarray, np.ndarray]:
    """Return each face's centre as a unit vector, and its two plane axes as the real and imaginary parts of a vector."""
    lat, lon, azimuth = np.array(FACES).T
    centres = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)], axis=1)
    i_axis = (
        np.cos(azimuth)[:, None] * np.cross(centres, east)
        + np.sin(azimuth)[:, None] * east
    )
    return centres, i_axis + 1j * np.cross(centres, i_axis)


@cache
def base_centres() -> np.ndarray:
    """Return the centres of the 122 base cells as unit vectors, indexed from north to south."""
    face_points = [
        0,
        *(scale * OMEGA**rotation for scale in (1, -1, 2) for rotation in range(3)),
    ]
    points = np.array(
        [_to_sphere(face, point) for face in range(len(FACES)) for point in face_points]
    )
    points = points[np.argsort(-points[:, 2])]
    return points[np.diff(points[:, 2], prepend=2) < -1e-9]


@cache
def base_cell_table() -> tuple[tuple[int, int], ...]:
    """Map face, i, j and leading non-zero digit to the base cell and the 60-degree rotations into its orientation."""
    home_faces = [int(face) for face in HOME_FACES.split()]
    coord_range = range(-BASE_REACH, BASE_REACH + 1)
    table = []
    for face, i, j in product(range(len(FACES)), coord_range, coord_range):
        point = i + j * OMEGA
        vector = _to_sphere(face, point)
        base_cell = int(np.argmax(base_centres() @ vector))
        home_face = home_faces[base_cell]
        if abs(_to_plane(home_face, base_centres()[base_cell]) - 2) > 1e-6:
            rotations = [
                _direction_index(
                    _to_plane(home_face, _to_sphere(face, point + 1e-3))
                    - _to_plane(home_face, vector)
                )
            ] * 7
        else:
            rotations = [
                0,
                *(
                    _pentagon_rotations(face, point, home_face, digit)
                    for digit in range(1, 7)
                ),
            ]
        table += [(base_cell, rotation % 6) for rotation in rotations]
    return tuple(table)


def _pentagon_rotations(face: int, vertex: complex, home_face: int, digit: int) -> int:
    """Return the number of 60-degree rotations for a leading digit in a pentagon base cell.

    Five faces meet at a pentagon. Each covers one sector and part of the two adjacent sectors.
    """
    axis = _to_sphere(home_face, 2)
    to_home, to_face = (
        frames()[0][face_id] - axis * (frames()[0][face_id] @ axis)
        for face_id in (home_face, face)
    )
    face_offset = round(
        math.atan2(np.cross(to_home, to_face) @ axis, to_home @ to_face)
        / (math.tau / 5)
    )
    direction = DIRECTION_DIGITS.index(digit)
    sector_offset = (direction - _direction_index(-vertex) + 3) % 6 - 3
    return _PENTAGON_DIRECTIONS[(face_offset + sector_offset) % 5] - direction


def _direction_index(direction: complex) -> int:
    return round(cmath.phase(direction) / (math.tau / 6))


def _to_sphere(face: int, point: complex) -> np.ndarray:
    centres, axes = frames()
    vector = centres[face] + (axes[face].conj() * point * BASE_SPACING).real
    return vector / np.linalg.norm(vector)


def _to_plane(face: int, vector: np.ndarray) -> complex:
    centres, axes = frames()
    return (axes[face] @ vector) / (centres[face] @ vector) / BASE_SPACING
