"""Default reader options for streaming file sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lakewright.session import parallelism

BATCH_BYTES_PER_TASK = 256 * 1024 * 1024


def build_file_stream_options(
    spark: SparkSession, options: Mapping[str, object]
) -> dict[str, object]:
    """Merge ``options`` with file stream defaults for batch size and maximum file age.

    A backlog is processed in micro-batches sized to the cluster, so a failure loses one batch
    rather than the whole run. ``maxFileAge`` is effectively disabled: by default Spark ignores a
    new file dated a week before the latest it has seen, which would skip late-arriving files copied
    from another system.
    """
    user_options = {name.lower(): value for name, value in options.items()}
    defaults: dict[str, object] = {"maxfileage": "36500d"}
    if "maxfilespertrigger" not in user_options:
        defaults["maxbytespertrigger"] = BATCH_BYTES_PER_TASK * parallelism(spark)
    return {**defaults, **user_options}
