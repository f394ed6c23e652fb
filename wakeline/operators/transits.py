"""Count track line transits per grid cell, including cells crossed between two fixes.

Coordinates are rounded to integer units, so every crossing is computed exactly, even through a cell corner. Cells are
half-open: they include their western and southern edges and exclude their eastern and northern edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sign,
    struct,
    transform,
    when,
)

from wakeline.frames import with_columns_no_pushdown
from wakeline.operators import movement
from wakeline.operators.sequences import Sequences

UNITS_PER_DEGREE = 100_000


def count_transits(tracks: Sequences, cell_units: int = 1000) -> DataFrame:
    """Count transits (continuous visits), distinct vessels, and transits containing no fix (``n_unseen``) per cell.

    A transit starts where a line starts or where a step enters the cell, so steps can be processed independently.
    """
    fixes = movement.with_line_breaks(
        movement.drop_consecutive_duplicates(tracks, "base_date_time")
    ).rows
    endpoint_columns = {
        "x": "lon",
        "y": "lat",
        "from_x": "previous.lon",
        "from_y": "previous.lat",
    }
    steps = with_columns_no_pushdown(
        fixes,
        **{
            name: F.round(col(axis) * UNITS_PER_DEGREE).cast("bigint")
            for name, axis in endpoint_columns.items()
        },
    )
    fix_cell = struct(
        *[_floor_div(col(axis), lit(cell_units)).alias(axis) for axis in "xy"]
    )
    # A diagonal step through a corner crosses both edges at once; drop its y-axis entry to avoid double counting.
    y_entries = F.filter(
        _entered_cells("y", "x", cell_units), lambda entry: ~entry["is_diagonal"]
    )
    entered_cells = concat(_entered_cells("x", "y", cell_units), y_entries)["cell"]
    transits = steps.withColumn(
        "cell",
        explode(when(col("starts_line"), array(fix_cell)).otherwise(entered_cells)),
    )
    return transits.groupBy(
        *[col("cell")[axis].cast("int").alias(f"cell_{axis}") for axis in "xy"]
    ).agg(
        count("*").alias("n_transits"),
        count_distinct("mmsi").alias("n_vessels"),
        count_if(col("cell") != fix_cell).alias("n_unseen"),
    )


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def _entered_cells(axis: str, other_axis: str, cell_units: int) -> Column:
    """Return the cells that a step enters by crossing grid lines perpendicular to ``axis``."""
    start = col(f"from_{axis}")
    other_start = col(f"from_{other_axis}")
    run = col(axis) - start
    rise = col(other_axis) - other_start
    first_index, last_index = (
        _floor_div(coord, lit(cell_units)) for coord in (start, col(axis))
    )

    def build_entry(index: Column) -> Column:
        edge = when(run > 0, index).otherwise(index + 1) * cell_units
        # The other coordinate at this edge, measured in cells, is numerator / denominator.
        numerator = other_start * F.abs(run) + rise * F.abs(edge - start)
        denominator = cell_units * F.abs(run)
        cell = {
            axis: index,
            other_axis: _floor_div(
                numerator - ((run < 0) & (rise < 0)).cast("int"), denominator
            ),
        }
        is_diagonal = (pmod(numerator, denominator) == 0) & (sign(run) == sign(rise))
        cell_struct = struct(cell["x"].alias("x"), cell["y"].alias("y"))
        return struct(cell_struct.alias("cell"), is_diagonal.alias("is_diagonal"))

    return transform(
        F.slice(
            sequence(first_index, last_index),
            2,
            F.abs(last_index - first_index).cast("int"),
        ),
        build_entry,
    )
