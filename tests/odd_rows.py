"""Hand-written synthetic rows covering the edge cases that can occur in the input tables."""

from tests.support import MapBuilder, checkin, feature, message, square, update

# Shortly after the timestamps of the generated messages.
START_MS = 1_716_597_000_000
FIRST_OFFSET = 10**12

# Deliberately corrupted synthetic payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    f"[{checkin(1)}]",
    checkin(1)[:-1],
    checkin(1) + "}",
    checkin(1) + "]",
    checkin(1) + " trailing",
    checkin(1) + checkin(1),
    f"{checkin(1)},{checkin(1)}",
    f"{checkin(1)},1]",
    checkin(1).replace('"', "'"),
    checkin(1).replace(":1,", ":01,"),
    checkin(1).replace("city_id", "City_id"),
    checkin(1).replace("Town", "To\twn"),
    checkin(1).replace("}", ",}"),
    checkin("1"),
    checkin(1.5),
    checkin(None),
    checkin(True),
    checkin(2**63),
    checkin(1, style=17),
    checkin(1, style=["ale"]),
    checkin(1, city_name=None),
    checkin(1, timestamp=float("nan")),
]


def make_edge_case_map() -> list[tuple]:
    m = MapBuilder()
    shared_border = m.way((10, 100), (10, 110))
    outer_border = m.way((10, 100), (0, 100), (0, 110), (10, 110))
    west_city = m.city(
        "Twin", ("node", 9999), ("node", m.node(5, 105)), shared_border, outer_border
    )
    m.city(
        "East",
        m.way((10, 110), (20, 110), (20, 110), (20, 100), (10, 100)),
        shared_border,
        shared_border,
        level=" 08 ",
    )
    m.city("Twin", m.ring(square(5, 105, 10)), ("node", m.node(50, 50)))
    m.city(
        "Holed",
        m.ring(square(30, 100, 30)),
        m.ring(square(35, 105, 20)),
        m.ring(square(40, 110, 10)),
    )
    m.city(
        "Hook",
        m.ring(
            [(-30, 100), (-10, 100), (-10, 103), (-27, 103), (-27, 120), (-30, 120)]
        ),
    )
    m.city(None, m.ring([(-8, -7), (9, -6), (0, 11)]), ("way", None), ("way", 9999))
    m.city(None, m.ring([(70, 100), (80, 100), (90, 100), (80, 120)]))
    m.city("Gap", m.way((100, 100), (110, 100), (110, 110), (100, 110), (100, 102)))
    m.city(
        "Spur", m.ring(square(120, 100, 10)), m.way((120, 100), (118, 98), (117, 98))
    )
    connecting_way = m.way((150, 100), (155, 99), (160, 100))
    m.city(
        "Linked",
        m.ring(square(140, 100, 10)),
        m.ring(square(160, 100, 10)),
        connecting_way,
    )
    m.city("Halved", m.ring(square(180, 100, 10)), m.way((180, 100), (190, 110)))
    m.city(
        " ÉLAN ",
        m.way(
            (200, 100),
            9999,
            (210, 100),
            m.node(),
            m.node(1),
            None,
            (210, 111),
            (200, 100),
        ),
    )
    m.city("", m.ring([(-17990, -8000), (-17970, -8000), (-17980, -7990)]))
    m.city("Dot", m.way((1, 1)), m.way())
    m.city("Line", m.way((2, 2), (3, 4)))
    m.city("Empty")
    m.city("Not a city", m.ring(square(0, 100, 10)), level="8;9")
    m.city("Not a city", m.ring(square(0, 100, 10)), level="8\n")
    m.city("Not a city", m.ring(square(0, 100, 10)), level="9" * 30)
    province = m.city(
        "Province",
        m.ring(square(-40, 90, 52)),
        ("relation", west_city),
        ("relation", 9999),
        level="4",
    )
    m.city(
        None,
        m.ring(square(12, 90, 300)),
        ("relation", west_city),
        ("relation", west_city),
        level="04",
    )
    m.city(
        "World",
        m.ring([(-18000, -9000), (18000, -9000), (18000, 9000)]),
        ("relation", province),
        level="2",
    )
    cycle_start_id = m.relation() + 1
    for step in range(1, 8):
        m.relation(
            ("relation", cycle_start_id + step % 7),
            ("relation", cycle_start_id + step - 1),
            (None, 1),
        )

    border_points = [(0, 105), (10, 105), (5, 100), (5, 110), (85, 110), (75, 110)]
    border_points += [(0, 100), (0, 110), (10, 110), (20, 110)]
    other_points = [
        (7, 107),
        (32, 102),
        (37, 107),
        (45, 115),
        (-20, 110),
        (-29, 110),
        (1, 1),
        (105, 105),
        (125, 105),
    ]
    for x, y in [
        *border_points,
        *other_points,
        (20.2, 105),
        (20.20001, 105),
        (-17980, -7995),
        (17999, 8999),
        (182, 108),
    ]:
        m.brewery(x, y)
    for city in ("Twin", " twin ", "", " ", "Elsewhere", None, None):
        m.brewery(3, 103, city)
        m.brewery(18, 102, city)
    m.brewery(208, 102, "élan")
    m.brewery(1, 0)
    m.brewery(None, 5)
    for tags in (
        {"buliding": "brewery"},
        {"building": "brewery"},
        {"brewery": "*"},
        {"brewery": "yes"},
        {},
    ):
        m.node(4, 104, tags)
    for tags in (
        {"craft": "Brewery"},
        {"brewery": None},
        {"shop": "alcohol"},
        {"microbrewery": "yes", "name": "Vat"},
    ):
        m.node(14, 101, tags)
    outline = m.ring(square(1, 101, 2), {"building": "brewery", "addr:city": "Twin"})
    m.relation(
        outline, outline, m.way((6, 106), (7, 106)), tags={"industrial": "brewery"}
    )
    m.way(9999, tags={"craft": "brewery"})
    m.rows += [
        (1, "Node", {"craft": "brewery"}, None, None, None, None),
        (1, "", None, None, None, [{"ref": 1}], []),
    ]
    return m.rows + m.rows[::3] + m.rows[::9]


def make_edge_case_features() -> list[tuple]:
    payloads = [
        feature("1", "First"),
        feature("0001", 'Last "one"', 2174, (0.05, 1.05)),
        feature("2", None, 0, (0.1, 1.1)),
        feature("3", "Nowhere", 2173, None),
        feature("4", "Odd point", "5000", (0.05, "1.05")),
        feature("5", "Off the globe", 2500.5, (1e30, -4000)),
        feature("6", "Huge", 2**62, (1, 2, 3)),
        feature("7", 7, -1, (0.05,)),
        feature(str(2**63 - 1), "Highest id", 2**63),
        feature(str(2**63)),
        feature(8),
        feature("-8"),
        feature(" 8"),
        feature("8\n"),
        feature(""),
        feature("8") + " trailing",
        feature("8")[:-1],
        f"[{feature('8')}]",
        '{"type":"Feature","geometry":{"type":"LineString","coordinates":[1,2]},"properties":{"geoname_id":"9"}}',
        '{"type":"Feature","geometry":null,"properties":null}',
        "null",
        "",
    ]
    return [(100_000 + 700 * i, payload) for i, payload in enumerate(payloads)]


def make_edge_case_checkins() -> list[tuple]:
    arrivals = [
        (0, 1),
        (0, 1),
        (0, 2),
        (20_000, 1),
        (20_000, 1),
        (20_001, 1),
        (300_000, 2),
        (600_001, 2),
        (600_001, -5),
    ]
    events = [
        (elapsed_ms, checkin(city_id, timestamp=START_MS))
        for elapsed_ms, city_id in arrivals
    ]
    events += [
        (60_000, checkin(3, "", START_MS + delta_ms))
        for delta_ms in (-1, 0, 120_000, 120_001)
    ]
    events += [
        (590_000, checkin(3, timestamp=timestamp_ms))
        for timestamp_ms in (2**63 - 1, -(2**63))
    ]
    events += [
        (
            590_001,
            ' { "style" : "\\u0061le", "x": [{}], "city_name":"\\"", "city_id":1, "timestamp":-0 }\n',
        )
    ]
    events += [(610_000, payload) for payload in MALFORMED_PAYLOADS]
    return [
        message(FIRST_OFFSET - i, START_MS + elapsed_ms, payload)
        for i, (elapsed_ms, payload) in enumerate(events)
    ]


def make_edge_case_updates() -> list[tuple]:
    city_counts = [
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 2**63 - 1),
        (3, 1),
        (2, 0),
        (2, 1),
        (1, 1),
    ]
    city_counts += [(404, 9), (1, -1), (-1, 1), (1, "3")]
    payloads = [
        *(update(*pair) for pair in city_counts),
        '{ "count": 0, "city_id": 4 }',
        *MALFORMED_PAYLOADS,
    ]
    return [
        message(FIRST_OFFSET * (i + 1), START_MS, payload)
        for i, payload in enumerate(payloads)
    ]


def make_edge_case_history() -> list[tuple]:
    timestamps = [
        -60_000,
        -40_001,
        -20_001,
        -1,
        0,
        0,
        0,
        10,
        20_000,
        40_000,
        40_001,
        60_000,
        80_001,
        2**62,
    ]
    rows = [(timestamp_ms, 1, 'Last "one"', "ale") for timestamp_ms in timestamps]
    rows += [
        (5, 2, None, ""),
        (5, 2, "a/b\\c\n😀", " ALE "),
        (None, 1, "x", "ale"),
        (5, None, "x", "ale"),
    ]
    return [*rows, (5, 404, None, None), (None, None, None, None)]


def tables() -> dict[str, list[tuple]]:
    return {
        "map_elements": make_edge_case_map(),
        "city_features": make_edge_case_features(),
        "beer_styles": [("ale",), ("ale",), ("",), ("never drunk",)],
        "checkin_messages": make_edge_case_checkins(),
        "checkin_history": make_edge_case_history(),
        "update_messages": make_edge_case_updates(),
    }
