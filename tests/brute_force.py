"""Reference implementations for small inputs, used where SQL cannot express the expected result."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the connected components of an undirected graph using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    components = defaultdict(set)
    for node in list(parent):
        components[find_root(node)].add(node)
    return set(map(frozenset, components.values()))


def compute_page_rank(
    weights: Mapping[tuple[str, str], int], damping: float
) -> dict[str, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(300):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def parse_csv_line(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "inside":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "inside"
        elif character != '"' and state != "closed":
            fields[-1] += character
            state = "bare"
        else:
            return None
    return None if state == "inside" else [field or None for field in fields]
