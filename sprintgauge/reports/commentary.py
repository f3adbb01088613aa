"""Call a language model from the executors without repeating completed calls after a restart."""

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    current_timestamp,
    get_json_object,
    lit,
    max_by,
    sha2,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sprintgauge.functions.dates import to_utc_ntz
from sprintgauge.operators.joins import union_all
from sprintgauge.reports.contexts import REPORT_KINDS, SPRINT, build_reports
from sprintgauge.reports.prompts import MODEL_FIELD, read_template, with_report_request
from sprintgauge.reports.replies import (
    COMMENTARY_TAG,
    FALLBACK_INSIGHTS,
    REPORT_KEYS,
    SUCCESS_STATUSES,
    get_latest_insights,
    with_answer,
    with_recorded_insights,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources import files
from sprintgauge.sources.readers import Source
from sprintgauge.sources.schemas import SCHEMAS
from sprintgauge.sources.tables import VERSION_COLUMN, StoredTable
from sprintgauge.sources.workspace import materialize, resolve_output_folder

Response = tuple[int | None, str | None]

# Model name used in dry-run requests, to keep their replies separate from real ones.
DRY_RUN = "dry-run"


@dataclass(frozen=True)
class LanguageModel:
    """A caller-supplied client for a model service.

    Attributes:
        call: sends one JSON request and returns the HTTP status and body. It runs on the executors and
            should enforce its own timeout. If it raises, the request is marked as failed and the run continues.
        concurrency: maximum number of concurrent calls; `None` allows one per cluster core.
    """

    call: Callable[[str], Response]
    concurrency: int | None = 8


def model_commentary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Request model commentary for every active-sprint report and persist the replies.

    A rerun with the same output repeats only calls that failed, were in flight when a run stopped, or
    whose request has changed. Without a model this is a dry run that makes no external calls.
    """
    requests = _build_requests(spark, source, REPORT_KINDS, settings, model)
    results = with_commentary(
        source, requests, resolve_output_folder(spark, output), model or dry_run_model()
    )
    return results.select(
        *REPORT_KEYS, "prompt", _model_name(), "usable", "answer", "insights"
    )


def refresh_commentary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Refresh the stored commentary for active sprints and report which sprints required a model call.

    A stored reply is `reused` as long as the sprint's prompt, the model name and the generation settings are
    unchanged. Runs are numbered per output folder, and `answered_in` is the run that made the call. A failed call
    leaves the answer null and is retried on the next run. Without a model this is a dry run.
    """
    requests = materialize(
        _build_requests(spark, source, [SPRINT], settings, model).dropna(
            subset="prompt"
        )
    )
    table = reply_table(spark, resolve_output_folder(spark, output))
    replies = with_answer(call_model(requests, model or dry_run_model(), table))
    latest_replies = replies.groupBy("request_id").agg(
        F.max(VERSION_COLUMN).alias("answered_in"),
        max_by("answer", VERSION_COLUMN).alias("answer"),
    )
    run_number = lit(table.latest().number).alias("run")
    action = (
        when(col("answered_in") < run_number, "reused")
        .otherwise("called")
        .alias("action")
    )
    results = requests.withColumn("request_id", _request_id()).join(
        latest_replies, "request_id"
    )
    return results.select(
        run_number,
        "sprint_name",
        _model_name(),
        "prompt",
        "request",
        "request_id",
        action,
        "answered_in",
        "answer",
    )


def with_commentary(
    source: Source, requests: DataFrame, output: str, model: LanguageModel | None
) -> DataFrame:
    """Add `usable`, `answer` and `insights` to requests by calling the model, or from recorded replies if it is `None`."""
    if model is None:
        return with_recorded_insights(requests, source)
    requests = materialize(requests)
    replies = call_model(
        requests.dropna(subset="prompt"),
        model,
        reply_table(requests.sparkSession, output),
    )
    results = requests.join(get_latest_insights(replies), list(REPORT_KEYS), "left")
    return results.fillna({"usable": False, "insights": FALLBACK_INSIGHTS})


def call_model(
    requests: DataFrame, model: LanguageModel, table: StoredTable
) -> DataFrame:
    """Send each request that has no usable stored reply yet, and return all replies to the given requests.

    A single Spark job makes all calls and appends the replies to the table. While it runs, each successful call is
    also checkpointed to its own file in the table's `_journal` folder, so a retried task or restarted run can reuse it.
    """
    spark = requests.sparkSession
    now = to_utc_ntz(current_timestamp())
    requests = requests.select(
        *REPORT_KEYS, "request", _request_id().alias("request_id"), _model_name()
    )
    prior_attempts = with_answer(table.read()).groupBy("request_id")
    prior_attempts = prior_attempts.agg(
        bool_or("usable").alias("answered"), count("*").alias("attempts")
    )
    # Include the attempt count so that a retry does not replay an unusable reply from the journal.
    call_id = concat_ws("-", "request_id", zeroifnull("attempts")).alias("call_id")
    pending = requests.join(prior_attempts, "request_id", "left").where(
        ~col("answered").eqNullSafe(True)
    )

    journal_path = f"{table.location}/_journal"
    num_partitions = model.concurrency or spark.sparkContext.defaultParallelism
    files.make_folder(spark, journal_path)
    calls = pending.select(*requests.columns, call_id).repartition(
        num_partitions, "call_id"
    )
    responses = _send_requests(calls, model.call, files.to_uri(spark, journal_path))
    table.append(
        responses.withColumns({"received_at": now, "reply_id": xxhash64("call_id")})
    )
    stored_replies = table.read_folders(
        [version.folder for version in table.live_versions()]
    )
    return stored_replies.join(requests, "request_id", "left_semi")


def reply_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the reply table in an output folder. Other jobs can use it as their `model_replies` input."""
    schema = (
        StructType(list(SCHEMAS["model_replies"]))
        .add("request_id", "string")
        .add("model", "string")
    )
    return StoredTable(spark, f"{output}/model_replies", schema)


def dry_run_model() -> LanguageModel:
    """Return a stub model that responds to each request with the size of its prompt."""

    def describe_prompt(request: str) -> Response:
        prompt = json.loads(request)["input"]
        note = f"<p>Dry run: the prompt has {len(prompt.splitlines())} lines and {len(prompt)} characters.</p>"
        return 200, json.dumps(
            {"response": {"answer": f"<{COMMENTARY_TAG}>{note}</{COMMENTARY_TAG}>"}}
        )

    return LanguageModel(describe_prompt, concurrency=None)


def _build_requests(
    spark: SparkSession,
    source: Source,
    kinds: Sequence[str],
    settings: Settings,
    model: LanguageModel | None,
) -> DataFrame:
    if model is None:
        settings = replace(
            settings, generation=replace(settings.generation, model_name=DRY_RUN)
        )
    reports = union_all(build_reports(spark, source, kinds, settings))
    requests = with_report_request(
        reports, read_template(spark, source, "report"), settings
    )
    return requests.select(*REPORT_KEYS, "sprint_name", "prompt", "request")


def _request_id() -> Column:
    return sha2(concat_ws("\n", *REPORT_KEYS, "request"), 256)


def _model_name() -> Column:
    return get_json_object("request", f"$.{MODEL_FIELD}").alias("model")


def _send_requests(
    calls: DataFrame, call_fn: Callable[[str], Response], journal_uri: str
) -> DataFrame:
    def try_call(request: str) -> Response:
        try:
            status, body = call_fn(request)
            if not isinstance(status, int | None) or not isinstance(body, str | None):
                raise TypeError("A model call must return a status number and a text")
        except Exception as error:
            # The error message may contain a URL with credentials, so keep it out of the reply table.
            logging.getLogger("sprintgauge").exception("A model call failed")
            return None, type(error).__name__
        return status, body

    def call_with_journal(fs: FileSystem, entry_path: str, request: str) -> Response:
        # A journal entry truncated by a crash is invalid JSON and is treated as missing.
        with suppress(FileNotFoundError, json.JSONDecodeError), fs.open_input_stream(
            entry_path
        ) as stream:
            return json.load(stream)
        status, body = try_call(request)
        if status in SUCCESS_STATUSES:
            with fs.open_output_stream(entry_path) as stream:
                stream.write(json.dumps([status, body]).encode())
        return status, body

    def send_batches(batches):
        fs, journal_path = FileSystem.from_uri(journal_uri)
        for batch in batches:
            entry_paths = (
                f"{journal_path}/{call_id}.json" for call_id in batch["call_id"]
            )
            responses = [
                call_with_journal(fs, *pair)
                for pair in zip(entry_paths, batch.pop("request"), strict=True)
            ]
            yield batch.assign(
                status=[status for status, _ in responses],
                body=[body for _, body in responses],
            )

    schema = (
        StructType(list(calls.drop("request").schema))
        .add("status", "integer")
        .add("body", "string")
    )
    return calls.mapInPandas(send_batches, schema)
