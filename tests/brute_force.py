"""Brute-force reference implementations used to verify the distributed algorithms."""

import numpy as np


def edit_distance(source: str, target: str, max_distance: int) -> int:
    """Return the Levenshtein distance, or any value above ``max_distance`` if it exceeds that limit."""
    if abs(len(source) - len(target)) > max_distance:
        return max_distance + 1
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
        if min(row) > max_distance:
            return max_distance + 1
    return row[-1]


def page_rank(
    edges: list[tuple[str, str, float]], damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[node_index[target], node_index[source]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(nodes)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition_matrix, teleport),
        )
    )
