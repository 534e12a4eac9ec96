"""Write report results to their output directories."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedlens.operators.ordering import preview
from deedlens.scratch import resolve_job_dir
from deedlens.sources.csv import write_csv

log = logging.getLogger(__name__)


def publish(
    summary: DataFrame,
    root: str | None,
    name: str,
    shown: int = 3,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite ``root/name`` with one CSV file, log a preview, and return the written data."""
    output_dir = resolve_job_dir(summary.sparkSession, root, name)
    written = write_csv(summary, output_dir, order_by=order_by, columns=columns)
    preview_rows = [str(row.asDict()) for row in preview(written, shown).collect()]
    log.info("wrote %s, beginning with:\n%s", output_dir, "\n".join(preview_rows))
    return written
