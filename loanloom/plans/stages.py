"""Sequential execution of job stages, with progress tracking so an interrupted job can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from loanloom.sources.storage import read_json, write_json

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    progress_file: str,
    run_key: str,
    max_retries: int = 1,
) -> list[str]:
    """Run the pending stages and return their names. Each stage must be idempotent.

    An incomplete run with the same ``run_key`` is resumed; otherwise all stages are run.
    """
    progress = read_json(spark, progress_file) or {}
    finished = progress["finished"] if progress.get("run_key") == run_key else []
    if finished == list(stages):
        finished = []

    pending = [name for name in stages if name not in finished]
    write_json(spark, progress_file, {"run_key": run_key, "finished": finished})
    for name in pending:
        _run_with_retries(name, stages[name], max_retries)
        finished.append(name)
        write_json(spark, progress_file, {"run_key": run_key, "finished": finished})
    return pending


def _run_with_retries(name: str, stage: Callable[[], object], max_retries: int) -> None:
    log.info("stage %s started", name)
    for _ in range(max_retries):
        try:
            stage()
            return
        except Exception:
            log.warning("stage %s failed and is tried again", name, exc_info=True)
    stage()
