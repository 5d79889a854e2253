"""Independent reference results for polygons, from the JTS geometry library that ships with Spark."""


def geometry(spark, wkt: str):
    return getattr(spark._jvm, "org.locationtech.jts.io.WKTReader")().read(wkt)


def polygonize(spark, edges) -> list[list[list[tuple[int, int]]]]:
    """Return the polygons enclosed by the edges, each as a list of closed rings: the shell, then any holes."""
    polygonizer = getattr(
        spark._jvm, "org.locationtech.jts.operation.polygonize.Polygonizer"
    )()
    lines = ", ".join(f"({x1} {y1}, {x2} {y2})" for x1, y1, x2, y2 in edges)
    polygonizer.add(geometry(spark, f"MULTILINESTRING ({lines})"))
    return [
        [
            [tuple(map(int, point.split())) for point in ring.split(",")]
            for ring in polygon.toText()
            .removeprefix("POLYGON ((")
            .removesuffix("))")
            .split("), (")
        ]
        for polygon in polygonizer.getPolygons()
    ]
