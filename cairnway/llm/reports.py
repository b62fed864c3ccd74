"""Per-conversation and per-document digests of large results, for comparing the output of two runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cairnway.functions import named_columns
from cairnway.llm.chat import CHATML, ChatTemplate, extract_loss_text, parse_turns

_CHAT_REPORT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_BATCH_ROWS = 2**12


def chat_report(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse the output of `format_chats` and return counts and digests for each conversation.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_sha256` hashes
    the text selected by the loss mask. Parts are hashed incrementally, so conversations can be any size.
    """
    lines_expr = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    parsed = sorted_parts.select(
        "*",
        *named_columns(turns=parse_turns("text", template), loss=extract_loss_text()),
    )
    parts = parsed.select(
        "conv_id",
        "loss",
        *named_columns(lines=lines_expr, n_turns="size(turns)", chars="length(text)"),
    )

    def digest_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for rows in batched(
            (_digest_parts(*conversation) for conversation in conversations),
            _BATCH_ROWS,
        ):
            yield pa.RecordBatch.from_pylist(list(rows))

    return parts.mapInArrow(digest_conversations, _CHAT_REPORT_SCHEMA)


def _digest_parts(conv_id: int, parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    n_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns = n_turns + part["n_turns"]
        loss_chars = loss_chars + len(part["loss"])
        n_chars = n_chars + part["chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": n_chars,
    }


def periodic_run_report(collapsed: DataFrame) -> DataFrame:
    """Report the longest run and digests of all runs and remaining words for each `collapse_periodic_runs` row.

    Ties go to the first run. If there are no runs, the four longest-run columns are null.
    """
    longest_run_expr = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    normalized_text_expr = r"trim(regexp_replace(text, r'[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+', ' '))"
    return collapsed.withColumn("longest", expr(longest_run_expr)).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        f"sha2({normalized_text_expr}, 256) AS collapsed_sha256",
    )
