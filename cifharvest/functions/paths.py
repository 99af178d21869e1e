"""Artifact folder and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cifharvest.operators.common import integer_text


def run_folder(anions: Column, counts: Column) -> Column:
    """``{anions joined by _}_elements_{counts joined by _}``, in the given order."""
    return F.concat(F.array_join(anions, "_"), F.lit("_elements_"),
                    F.array_join(F.transform(counts, lambda c: c.cast("string")), "_"))


def artifact_path(folder: Column, kind: Column, id_col: Column) -> Column:
    """Structure files keep the id as given; pattern files use its integer value."""
    n = integer_text(id_col)
    return (F.when(kind == "cif", F.concat(folder, F.lit("/cifs/"), id_col, F.lit(".cif")))
            .when(kind == "image", F.concat(folder, F.lit("/images/"), n, F.lit("_powder_pattern.jpg")))
            .when(kind == "xy", F.concat(folder, F.lit("/xy_exports/"), n, F.lit("_xy_export.csv"))))
