"""Writers for job outputs.

Every writer replaces what its path held (``mode("overwrite")``), so rerunning
a job after a stop leaves exactly one run's outputs.  Outputs are folders of
part files, as Spark writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> str:
    """CSV folder with a header row; quotes inside fields are doubled."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_json(df: DataFrame, path: str) -> str:
    """JSON lines folder (one record per line)."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path
