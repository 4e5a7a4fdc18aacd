"""Current versions of sign-ups and de-duplicated evaluation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ("updated_at", "exported_at", "src_order", "export_file")


def current_registrations(regs: DataFrame, keys: tuple[str, ...] = ("registration_id",)) -> DataFrame:
    """One row per registration_id, or whatever ``keys`` name: the version with the greatest updated_at,
    then exported_at, then src_order.  Whole-row repeats count once.

    Rows are hash-partitioned by registration_id and each partition is sorted
    and filtered in parallel; a registration has only a few versions, so no
    partition is hot.  (A sort-based ``max_by`` aggregate would sort every
    scan task's rows before the shuffle for little reduction.)
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    )
    return (
        regs.withColumn("__version", F.row_number().over(newest_first))
        .where(F.col("__version") == 1)
        .drop("__version")
    )


def distinct_evaluations(evals: DataFrame, sheet: str | None = None) -> DataFrame:
    """Distinct (workbook, sheet, sheet_row) evaluation rows of one sheet choice.

    sheet=None keeps each workbook's first sheet (sheet_index 1); a name keeps
    the sheets with exactly that name, whatever their position.
    """
    chosen = evals.where(F.col("sheet_index") == 1) if sheet is None else evals.where(
        F.col("sheet") == F.lit(sheet)
    )
    # Copies agree in every column, so the long comments aren't needed to tell rows apart.
    return chosen.drop("comments").distinct()


def all_distinct_evaluations(evals: DataFrame) -> DataFrame:
    """Distinct evaluation rows.  Rows sharing (workbook, sheet, sheet_row) are
    whole-row copies of one row, so a hash ``distinct`` over the columns keeps
    one per key without sorting."""
    return evals.distinct()
