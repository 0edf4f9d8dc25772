"""A directed graph over vectors whose edges lead a greedy search to the nearest ones.

Vectors are compared by inner product.  A further coordinate lifts all of
them to one length, so that the largest inner product also is the smallest
distance, and the pruning rule, which needs distances, applies.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 512
_STARTS = 16


def lifted(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that gives all of them the length of the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))])


def beam_search(
    points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int, step: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points met by a greedy search for each query, best first, with their inner products.

    ``edges`` holds each point's neighbours, filled up with -1.  In every
    round the ``step`` best points not yet visited are visited, and their
    neighbours compete for a place in the beam.  Places left over are -1.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True  # where -1 leads
    seen[:, starts] = True
    found = np.full((n, beam), -1)
    found[:, : len(starts)] = starts
    score = np.full((n, beam), -np.inf)
    score[:, : len(starts)] = queries @ points[starts].T
    visited = found < 0
    active = np.arange(n)
    while len(active):
        open_score = np.where(visited[active], -np.inf, score[active])
        pick = np.argpartition(-open_score, min(step, beam) - 1, axis=1)[:, :step]
        chosen = np.where(np.take_along_axis(open_score, pick, 1) > -np.inf, np.take_along_axis(found[active], pick, 1), -1)
        visited[active[:, None], pick] = True
        near = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        row, column = np.nonzero(near >= 0)
        new_score = np.full(near.shape, -np.inf)
        new_score[row, column] = np.einsum("ij,ij->i", points[near[row, column]], queries[active[row]])
        all_found = np.concatenate([found[active], near], axis=1)
        all_score = np.concatenate([score[active], new_score], axis=1)
        all_visited = np.concatenate([visited[active], near < 0], axis=1)
        best = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        found[active] = np.take_along_axis(all_found, best, 1)
        score[active] = np.take_along_axis(all_score, best, 1)
        visited[active] = np.take_along_axis(all_visited, best, 1)
        active = active[~visited[active].all(axis=1)]
    order = np.argsort(-score, axis=1, kind="stable")
    return found[rows, order], score[rows, order]


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` neighbours for each owner, near ones first and in different directions.

    The nearest candidate is kept, and every other one goes that is closer to
    it, by the factor ``slack``, than to the owner; then the next.
    """
    vectors = points[candidates]
    square = float(points[owners[0]] @ points[owners[0]])
    to_owner = 2 * np.maximum(square - np.einsum("ncd,nd->nc", vectors, points[owners]), 0)
    alive = (candidates >= 0) & (candidates != owners[:, None])
    order = np.argsort(np.where(alive, to_owner, np.inf), axis=1)
    candidates, to_owner, alive = (np.take_along_axis(x, order, 1) for x in (candidates, to_owner, alive))
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    between = 2 * np.maximum(square - vectors @ vectors.transpose(0, 2, 1), 0)
    rows = np.arange(len(owners))
    kept = np.full((len(owners), degree), -1)
    for place in range(degree):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        kept[some, place] = candidates[rows, first][some]
        alive &= slack * slack * between[rows, first] > to_owner
        alive[rows, first] = False
    return kept


def build_graph(points: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.1) -> tuple[np.ndarray, np.ndarray]:
    """Edges and starting points of the graph over ``points``, which must be distinct and of one length.

    Points join in random order, in blocks of at most as many as are there
    already: each searches the graph for neighbours, prunes them and is
    offered to them in return.
    """
    n = len(points)
    order = np.random.default_rng(0).permutation(n)
    starts = order[:_STARTS]
    edges = np.full((n + 1, degree), -1)
    everyone = np.broadcast_to(starts, (len(starts), len(starts)))
    edges[starts] = robust_prune(points, starts, everyone, degree, slack)
    done = len(starts)
    while done < n:
        new = order[done : done + min(done, _BLOCK)]
        near, _ = beam_search(points, edges, starts, points[new], max(beam, len(starts)))
        edges[new] = robust_prune(points, new, near, degree, slack)
        _offer(points, edges, new, degree, slack)
        done += len(new)
    return edges[:-1], starts


def _offer(points: np.ndarray, edges: np.ndarray, new: np.ndarray, degree: int, slack: float) -> None:
    """Adds the edges back from the neighbours of ``new`` points; full lists are pruned again."""
    source, target = np.repeat(new, degree), edges[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    closeness = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-closeness, target))
    source, target = source[order], target[order]
    owners, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    # Of many offers at once the nearest count: the others keep their own edge to the point.
    taken = place < 2 * degree
    offers = np.full((len(owners), 2 * degree), -1)
    offers[np.repeat(np.arange(len(owners)), counts)[taken], place[taken]] = source[taken]
    for at in range(0, len(owners), _BLOCK):
        part = slice(at, at + _BLOCK)
        every = np.concatenate([edges[owners[part]], offers[part]], axis=1)
        full = (every >= 0).sum(axis=1) > degree
        # Those that fit are only moved to the front.
        edges[owners[part]] = np.take_along_axis(every, np.argsort(every < 0, axis=1, kind="stable"), 1)[:, :degree]
        if full.any():
            edges[owners[part][full]] = robust_prune(points, owners[part][full], every[full], degree, slack)
