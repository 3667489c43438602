"""Job that validates every published decision and quarantines the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.times import MINUTE
from chatpulse.operators.decision_audit import validate_decisions
from chatpulse.sources.files import write_table


def write_validation_results(
    records: DataFrame, output: str, quarantine: str, window_seconds: int = MINUTE
) -> DataFrame:
    """Write and return all records with their validation result, and quarantine invalid ones."""
    results = write_table(validate_decisions(records, window_seconds), output)
    write_table(results.filter(F.col("verdict") != "ok"), quarantine)
    return results
