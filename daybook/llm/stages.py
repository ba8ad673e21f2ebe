"""Run pipeline stages over a corpus, each reading the previous stage's materialized output."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from daybook.llm.frames import shuffles_freed, stored
from daybook.sources import files
from daybook.sources.scratch import release, scratch_scope

# A stage name and a function that takes the session, the documents and the corpus directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_log = logging.getLogger(__name__)


def run_stages(docs: DataFrame, stages: Sequence[Stage], data_dir: str) -> DataFrame:
    """Run the stages in order and return the final output, releasing intermediate data after use."""
    spark = docs.sparkSession
    outer_context = copy_context()
    previous_outputs = []
    for _, stage in stages:
        with scratch_scope(spark):
            docs = outer_context.run(stored, stage(spark, docs, data_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def resume_stages(
    docs: DataFrame,
    stages: Sequence[Stage],
    data_dir: str,
    work_dir: str,
    input_paths: Sequence[str],
) -> DataFrame:
    """Like ``run_stages``, but checkpoint outputs in ``work_dir`` so reruns skip completed stages.

    Each attempt writes to a new directory and records it in a marker file on success, so partial
    writes are never read. Raises ``ValueError`` if the stage names or the files under
    ``input_paths`` have changed since ``work_dir`` was first used.
    """
    spark = docs.sparkSession
    _claim(
        spark,
        work_dir,
        " ".join(
            [*(name for name, _ in stages), _fingerprint_files(spark, input_paths)]
        ),
    )
    for name, stage in stages:
        marker_path = f"{work_dir}/{name}/_finished"
        if (attempt_id := files.read_text(spark, marker_path)) is None:
            attempt_id = uuid.uuid4().hex
            with scratch_scope(spark), shuffles_freed(spark):
                stage(spark, docs, data_dir).write.parquet(
                    f"{work_dir}/{name}/{attempt_id}"
                )
            files.write_note(spark, marker_path, attempt_id)
        _log.info("%s: result in %s/%s/%s", name, work_dir, name, attempt_id)
        docs = spark.read.parquet(f"{work_dir}/{name}/{attempt_id}")
    return docs


def _claim(spark: SparkSession, work_dir: str, job_signature: str) -> None:
    if (existing_signature := files.read_text(spark, f"{work_dir}/_job")) is None:
        files.write_note(spark, f"{work_dir}/_job", job_signature)
    elif existing_signature != job_signature:
        raise ValueError(
            f"{work_dir} holds the work of other inputs or stages; name a new folder"
        )


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths`` without opening them."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
