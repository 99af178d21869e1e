"""Peak lists of powder patterns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.operators.patterns import merge_pattern_params
from cifharvest.operators.reports import NUMBER

#: Smaller peaks than one in this many parts of the highest intensity are noise.
NOISE_PARTS = 20


def _whole(numbers: list[str]) -> tuple[list[int], int]:
    """Decimal numbers as whole ones and what they were all multiplied by, so that they compare exactly."""
    parts = [n.partition(".") for n in numbers]
    places = max((len(p[2]) for p in parts), default=0)
    return [int(whole + part.ljust(places, "0") or "0") for whole, _, part in parts], 10 ** places


def _lows(heights: list[int]) -> list[int]:
    """For each point the lowest height between it and the last higher one before it."""
    lows, open_points = [], []
    for height in heights:
        low = height
        while open_points and open_points[-1][0] <= height:
            low = min(low, open_points.pop()[1])
        open_points.append((height, low))
        lows.append(low)
    return lows


def peaks_of(text: str) -> list[tuple[float, float, float]]:
    """Angle, intensity and prominence of the peaks in lines of angle and intensity."""
    numbers = re.findall(NUMBER, text)
    angles, angle_unit = _whole(numbers[::2])
    heights, unit = _whole(numbers[1::2])
    highest: dict[int, int] = {}
    for angle, height in zip(angles, heights):
        highest[angle] = max(height, highest.get(angle, height))
    points: list[tuple[int, int]] = []
    for angle in sorted(highest):
        if not points or points[-1][1] != highest[angle]:  # a plateau is one point
            points.append((angle, highest[angle]))
    heights = [height for _, height in points]
    lows = [max(pair) for pair in zip(_lows(heights), _lows(heights[::-1])[::-1])]
    return [(points[i][0] / angle_unit, heights[i] / unit, (heights[i] - lows[i]) / unit) for i in range(1, len(points) - 1)
            if heights[i - 1] < heights[i] > heights[i + 1] and NOISE_PARTS * (heights[i] - lows[i]) >= max(heights)]


def pattern_peaks(patterns: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per peak of each valid XY export, with its lattice spacing.

    A peak is higher than the points beside it, and stands out from the higher
    of the lows around it by a twentieth of the highest intensity or more.
    ``d_spacing`` follows from Bragg's law with the wavelength that the run
    asked for, so patterns of different wavelengths can be compared; it is null
    where that wavelength or the scale of the angles is not known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, n, *peak) for i, content in enumerate(batch.column("content").to_pylist())
                     for n, peak in enumerate(peaks_of(content.decode()), 1)]
            row, *values = zip(*found) if found else [()] * 5
            kept = [batch.column(c).take(pa.array(row, pa.int64())) for c in ("response_id", "run_id", "id")]
            types = (pa.int32(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, values, types)],
                                             ["response_id", "run_id", "id", "peak", "angle", "intensity", "prominence"])

    # Landed copies have equal peaks.
    peaks = patterns.select("response_id", "run_id", "id", "content").mapInArrow(
        run, "response_id long, run_id string, id string, peak int, angle double, intensity double, prominence double").distinct()
    params = merge_pattern_params(runs).filter(F.col("kind") == "xy")
    wave = F.col("params.lambda_val").try_cast("double")
    usable = (F.col("params.plot") == "THETA2") & (wave > 0) & (wave < float("inf"))
    waves = params.select("run_id", F.when(usable, wave).alias("wave"))
    angle = F.when((F.col("angle") > 0) & (F.col("angle") < 180), F.radians("angle"))
    return peaks.join(waves, "run_id", "left").select(
        "response_id", "run_id", "id", "peak", "angle", "intensity", "prominence", (F.col("wave") / (2 * F.sin(angle / 2))).alias("d_spacing"))
