"""Jobs that write reusable lookup tables mapping nodes and grid cells to cities."""

from pyspark.sql import DataFrame

from brewatlas.functions.hexgrid import DEFAULT_RESOLUTION, validate_resolution
from brewatlas.operators.areas import Areas
from brewatlas.operators.cells import cells_inside
from brewatlas.operators.elements import select_nodes
from brewatlas.sources.stores import write_table
from brewatlas.workspace import small_tasks


def assign_nodes(elements: DataFrame, output: str) -> DataFrame:
    """Write and return, per node with coordinates, the number of containing `cities` and their smallest relation_id."""
    with small_tasks(elements):
        assignments = Areas.of_map(elements).assign(select_nodes(elements))
        return write_table(
            assignments.selectExpr("node_id", "areas AS cities", "relation_id"), output
        )


def index_cities(
    elements: DataFrame, output: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Write and return relation_id, cell and name for every cell whose centre lies inside a closed city boundary."""
    cities = Areas.of_map(elements)
    cells = cities.with_labels(
        cells_inside(cities.edges, validate_resolution(resolution))
    )
    return write_table(
        cells.select("relation_id", "cell", "name"), output, replace=True
    )
