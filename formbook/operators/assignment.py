"""Match names to headings by globally optimal assignment rather than greedily."""

from collections.abc import Sequence
from math import inf

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)


def solve_min_cost_assignment(costs: Sequence[Sequence[int]]) -> list[int]:
    """Assign each row a distinct column at minimum total cost. Ties go to the lexicographically smallest assignment.

    Uses the Hungarian algorithm (Kuhn, 1955): rows are added one at a time along the shortest augmenting path, and
    column potentials keep the reduced costs non-negative. Tie-breaking is encoded in the costs: the assigned
    columns form the digits of a number that is smaller than one unit of the original cost after scaling.
    """
    n_rows, n_cols = len(costs), len(costs[0])
    scaled_costs = [
        [
            cost * n_cols**n_rows + column * n_cols ** (n_rows - 1 - row)
            for column, cost in enumerate(row_costs)
        ]
        for row, row_costs in enumerate(costs)
    ]
    potentials, row_by_column = [0] * n_cols, {}
    for new_row in range(n_rows):
        unvisited = dict.fromkeys(range(n_cols), inf)
        visited = {}
        predecessors = {}
        column, row, base_distance = None, new_row, 0
        while row is not None:
            for candidate, best_distance in unvisited.items():
                if (
                    distance := base_distance
                    + scaled_costs[row][candidate]
                    + potentials[candidate]
                ) < best_distance:
                    unvisited[candidate], predecessors[candidate] = distance, column
            column = min(unvisited, key=unvisited.get)
            visited[column] = unvisited.pop(column)
            if (row := row_by_column.get(column)) is not None:
                base_distance = (
                    visited[column] - scaled_costs[row][column] - potentials[column]
                )
        for visited_column, distance in visited.items():
            potentials[visited_column] += visited[column] - distance
        while column is not None:
            row_by_column[column] = row_by_column.get(predecessors[column], new_row)
            column = predecessors[column]
    return sorted(row_by_column, key=row_by_column.get)


def _solve_assignment_batch(matrices: pa.Array) -> pa.Array:
    def solve(matrix: pa.ListScalar) -> dict:
        if (costs := matrix.as_py()) is None:
            return {}
        assignment = solve_min_cost_assignment(costs)
        return {
            "places": assignment,
            "cost": sum(
                row_costs[column] for row_costs, column in zip(costs, assignment)
            ),
        }

    result_type = pa.struct([("places", pa.list_(pa.int32())), ("cost", pa.int32())])
    return pa.array(map(solve, matrices), result_type)


def match_headings(names: Sequence[str], headings: Column) -> Column:
    """Match each name to a distinct heading, minimising the total Levenshtein distance.

    Returns each name's zero-based heading index in ``places`` and the total ``cost``. Both are null if there are
    fewer headings than names.
    """

    def edit_distances(name: str) -> Column:
        return F.transform(
            headings, lambda heading: F.levenshtein(F.lit(name), heading)
        )

    assign_udf = F.arrow_udf(_solve_assignment_batch, "places array<int>, cost int")
    return assign_udf(
        F.when(
            F.array_size(headings) >= len(names), F.array(*map(edit_distances, names))
        )
    )
