"""Centroids of WKT geometries, computed for whole Arrow columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_S = r"[ \t-\r]"
_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PAIR = rf"{_S}*{_NUM}{_S}+{_NUM}{_S}*"
_RING = rf"\({_PAIR}(?:,{_PAIR})*\)"


def _list(item: str) -> str:
    return rf"\({_S}*{item}(?:{_S}*,{_S}*{item})*{_S}*\)"


# Complete and numeric geometries of the four supported types.
_VALID = rf"^{_S}*(?:(?i:POINT|LINESTRING){_S}*{_RING}|(?i:POLYGON){_S}*{_list(_RING)}|(?i:MULTIPOLYGON){_S}*{_list(_list(_RING))}){_S}*$"
_NUMBER_BYTES = np.isin(np.arange(256), list(b"0123456789+-.eE"))


def _numbers(body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a text, given as bytes, and where each starts."""
    inside = np.concatenate([[False], _NUMBER_BYTES[body], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(body[inside[1:-1]]))
    try:
        return texts.cast(pa.float64()).to_numpy(), starts
    except pa.ArrowInvalid:  # a leading plus sign, or a number beyond the largest double
        return np.array([float(x) for x in texts.to_pylist()]), starts


def centroids(wkt: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which texts are geometries, by row number, and the latitude and longitude of the centroid of each.

    A ring's area counts with its sign (+1 shell, -1 hole) whatever its winding. Sums are taken from
    each ring's first vertex on, in the order of the text.
    """
    rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(wkt, _VALID), False).to_numpy(zero_copy_only=False))
    if not len(rows):
        return rows, np.zeros(0), np.zeros(0)
    texts = wkt.take(pa.array(rows)).cast(pa.string())
    areal = pc.match_substring_regex(texts, rf"^{_S}*(?i:MULTI)?(?i:POLYGON)").to_numpy(zero_copy_only=False)
    bodies = pc.replace_substring_regex(texts, rf"^{_S}*[A-Za-z]+", "", max_replacements=1)
    _, offsets, data = bodies.buffers()
    bounds = np.frombuffer(offsets, np.int32)[bodies.offset : bodies.offset + len(bodies) + 1]
    body = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    values, starts = _numbers(body)
    xs, ys, at = values[::2], values[1::2], starts[::2]

    # A ring ends at the next closing parenthesis. Two or more open before a shell, one before a hole.
    ring = np.searchsorted(np.flatnonzero(body == ord(")")), at)
    first = np.flatnonzero(np.diff(ring, prepend=-1))
    sizes = np.diff(np.append(first, len(xs)))
    ring = np.repeat(np.arange(len(first)), sizes)
    text = np.searchsorted(bounds - bounds[0], at[first], side="right") - 1
    opened = np.diff(np.searchsorted(np.flatnonzero(body == ord("(")), at[first]), prepend=0)
    closed, sign = areal[text], np.where(opened > 1, 1.0, -1.0)

    def ring_sum(v: np.ndarray) -> np.ndarray:
        return np.bincount(ring, v, len(first))

    def text_sum(*v: np.ndarray) -> np.ndarray:
        return np.bincount(np.repeat(text, len(v)), np.column_stack(v).ravel(), len(rows))

    with np.errstate(all="ignore"):
        x0, y0 = xs[first], ys[first]
        ax, ay = xs - x0[ring], ys - y0[ring]
        after, last = np.arange(1, len(xs) + 1), first + sizes - 1
        after[last] = first
        bx, by = ax[after], ay[after]
        cross, length = ax * by - bx * ay, np.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
        # An open line has no edge back to its start, and encloses no area.
        length[last[~closed]] = 0.0
        area = np.where(closed, ring_sum(cross), 0.0)
        weight, safe, long = sign * np.abs(area) / 2, np.where(area != 0, area, 1.0), ring_sum(length)
        total, edges, points = text_sum(weight), text_sum(long), text_sum(sizes.astype(float))

        def middle(start: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            by_area = text_sum(weight * (start + ring_sum((a + b) * cross) / (3 * safe))) / total
            by_length = text_sum(ring_sum(length * (a + b) / 2), long * start) / edges
            return np.where(total != 0, by_area, np.where(edges > 0, by_length, text_sum(ring_sum(a), sizes * start) / points))

        return rows, middle(y0, ay, by), middle(x0, ax, bx)
