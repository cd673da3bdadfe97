"""Incrementally ingest CSV files in chunks, accepting or rejecting each chunk atomically."""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from remitlens.defaults import CHUNK_SIZE
from remitlens.functions.arithmetic import coalesce_zero, integer_divide
from remitlens.jobs import ledger
from remitlens.jobs.delivery import Delivery, judge_chunks, payments_of_chunks
from remitlens.jobs.load import AuditTable
from remitlens.sources import scratch
from remitlens.sources.delivery import list_batch_files, list_files, stream_new_files
from remitlens.sources.facts import FactTable
from remitlens.streaming.batches import StreamPosition, start_foreach_batch

_log = logging.getLogger(__name__)


def load_incremental(
    spark: SparkSession,
    input_folder: str,
    facts: FactTable,
    audit: AuditTable,
    chunk_size: int = CHUNK_SIZE,
    chunks_per_commit: int = 1000,
    files_per_batch: int = 1000,
    every: str | None = None,
    in_parts: bool = False,
) -> StreamingQuery:
    """Start ingesting the files in a folder. Chunks with an invalid line are rejected and audited.

    Each commit covers the next `chunks_per_commit` chunks of every file in the batch and survives
    later failures. A restart resumes after the last commit. Files already ingested by any loader
    are skipped. Raises DataCheckError at startup if a file is hidden or was modified after loading,
    or if a part arrives after its file was loaded.
    """
    if min(chunk_size, chunks_per_commit) < 1:
        raise ValueError("chunk_size and chunks_per_commit must be at least 1")
    input_files = list_files(spark, input_folder, in_parts)
    initial_plan = ledger.plan_ingestion(
        input_files, input_folder, facts, in_parts, facts.version
    )
    initial_plan.require_complete()
    for name in initial_plan.repaired:
        _log.warning(
            "A stream sees each path only once; use a batch load for repaired %s", name
        )

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        batch_config = {
            "size": chunk_size,
            "per_commit": chunks_per_commit,
            "begun_at": facts.version,
        }
        if not position.is_new_to(facts):
            # Resume a partially committed batch with its original sizes and file set.
            batch_config = facts.properties["batch"]
        files = list_batch_files(batch_df, input_folder, in_parts)
        plan = ledger.plan_ingestion(
            files, input_folder, facts, in_parts, batch_config["begun_at"]
        )
        plan.require_complete()
        if plan.new:
            delivery = Delivery(spark, input_folder, plan.new, True, in_parts)
            _commit_in_steps(delivery, facts, audit, position, batch_config)

    return start_foreach_batch(
        stream_new_files(spark, input_folder, files_per_batch),
        facts,
        process_batch,
        every,
    )


def _commit_in_steps(
    delivery: Delivery,
    facts: FactTable,
    audit: AuditTable,
    position: StreamPosition,
    batch_config: dict[str, int],
) -> None:
    lines_df = delivery.with_file_ids(delivery.in_chunks(batch_config["size"]))
    chunks = scratch.save(judge_chunks(lines_df), most=coalesce_zero(F.max("chunk_no")))
    last_step = max(
        math.ceil(chunks.figures["most"] / batch_config["per_commit"]) - 1, 0
    )
    step_expr = integer_divide(col("chunk_no") - 1, batch_config["per_commit"])
    lines_df = lines_df.withColumn("step", step_expr)
    if last_step:
        lines_df = scratch.materialize_partitioned(lines_df, "step")
    for step in range(last_step + 1):
        step_position = replace(position, step=step)
        audit_df = chunks.rows.filter(step_expr == step)
        if step_position.is_new_to(facts):
            records = {}
            if step in (0, last_step):
                status = {
                    "status": ledger.LOADED if step == last_step else ledger.LOADING
                }
                records = ledger.to_journal_records(
                    facts.spark, (file | status for file in delivery.verdicts)
                )
            step_lines_df = lines_df.filter(col("step") == step)
            payments_df = payments_of_chunks(
                step_lines_df, audit_df, facts.highest_id() + 1
            )
            facts.append(
                payments_df,
                records=records,
                batch=batch_config,
                **step_position.properties
            )
        if step_position.is_new_to(audit):
            audit.append(audit_df, **step_position.properties)
