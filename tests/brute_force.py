"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np


def split_csv_line(line: str) -> list[str] | None:
    """Split a semicolon-delimited line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "closed" and character == '"':
            fields[-1], state = fields[-1] + '"', "quoted"
        elif state != "quoted" and character == ";":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        elif state == "start" and character == '"':
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, (
                "quoted" if state == "quoted" else "plain"
            )
    return None if state == "quoted" else fields


def split_csv_records(text: str) -> list[tuple[int, str]]:
    """Return the starting line number and text of each CSV record. Quoted fields may contain newlines."""
    records = []
    record = ""
    state = "start"
    first_line = 1
    for character in text.removesuffix("\n"):
        if character == "\n" and state != "quoted":
            records.append((first_line, record))
            record, state, first_line = "", "start", first_line + record.count("\n") + 1
            continue
        record += character
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
        elif character == ";":
            state = "start"
        else:
            state = "quoted" if character == '"' and state != "plain" else "plain"
    return [*records, (first_line, record)] if text else []


def classify_point_in_ring(lon: float, lat: float, ring: list[list[float]]) -> str:
    """Classify a point as inside, outside or on a ring, using ray casting with exact arithmetic."""
    x, y, crossings = Fraction(lon), Fraction(lat), 0
    for (x1, y1), (x2, y2) in pairwise(
        [tuple(map(Fraction, vertex[:2])) for vertex in [*ring, ring[0]]]
    ):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "on"
        crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return "inside" if crossings % 2 else "outside"


def metres_to_ring(lon: float, lat: float, ring: list[list[float]]) -> float:
    def to_web_mercator(coords: list[float]) -> complex:
        return 6_378_137 * complex(
            math.radians(coords[0]), math.asinh(math.tan(math.radians(coords[1])))
        )

    point, distances = to_web_mercator([lon, lat]), []
    for start, end in pairwise(map(to_web_mercator, [*ring, ring[0]])):
        edge_fraction = (
            0
            if start == end
            else min(max(((point - start) / (end - start)).real, 0), 1)
        )
        distances.append(abs(point - start - edge_fraction * (end - start)))
    return min(distances)


def binomial_p_value(trials: int, successes: int, rate: Fraction) -> float:
    success_weight = rate.numerator
    failure_weight = rate.denominator - rate.numerator
    masses = [
        math.comb(trials, i) * success_weight**i * failure_weight ** (trials - i)
        for i in range(trials + 1)
    ]
    return sum(
        mass for mass in masses if mass * 10**7 <= masses[successes] * (10**7 + 1)
    ) / sum(masses)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = squared_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        centroids, squared_shift = updated, ((updated - centroids) ** 2).sum()
        if squared_shift <= tolerance:
            break
    return centroids, iteration


def best_inertia(points: np.ndarray, k: int, n_starts: int = 10) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_starts):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, centroids, 1e-6)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    masks = {cluster: labels == cluster for cluster in set(labels)}
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        intra_dist = distances[masks[label]].sum() / max(masks[label].sum() - 1, 1)
        inter_dist = min(
            distances[mask].mean()
            for cluster, mask in masks.items()
            if cluster != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if masks[label].sum() > 1
            else 0.0
        )
    return np.array(scores)
