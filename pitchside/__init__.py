"""pitchside: a PySpark library that turns youth-sports registrations and coach
evaluations into balanced team rosters.

The work is split the way a Spark job is built:

* ``functions``  - Column -> Column expressions (name keys, dates, ages, leagues,
  exact half-even rounding, note scrubbing, team slot keys).
* ``operators``  - DataFrame -> DataFrame building blocks (current versions,
  rating join, birth-year corrections, distributed ranking, team dealing).
* ``plans``      - the end-to-end jobs and reports built from the operators.
* ``sources``    - readers and writers: Parquet tables, CSV exports, XLSX
  workbooks, roster CSV and split-by-key output.
* ``streaming``  - Structured Streaming jobs for sign-up exports as they land.
"""

from pitchside.config import DraftConfig, APP, SCRIPT

__all__ = ["DraftConfig", "APP", "SCRIPT"]
