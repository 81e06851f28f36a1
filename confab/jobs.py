"""One entry point per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input and store tables as
``<name>.parquet``.  Each job reads what it needs, runs the operators with
their default parameters and returns the result.  Jobs that must leave
something behind (a new store version, written documents, a quarantine table,
an export, a stream checkpoint) write it below a fresh work folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.functions.durations import label_minutes
from confab.functions.paths import folder_of
from confab.operators import documents, manifest, network, pages, reports, search, speakers, summaries, transcripts
from confab.plans import batch, export, load, repair, report, search_index, sql, store, unify
from confab.session import checkpoint_root, work_dir
from confab.sources import documents as document_sources
from confab.sources import pages as page_sources
from confab.sources.tables import read_table
from confab.streaming import extract, ingest

AS_OF = "2025-07-01"
NOW = "2025-07-01T00:00:00Z"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# --------------------------------------------------------------------------- reports


def top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_hosts(_t(spark, tables_dir, "calls"))


def basic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.basic_stats(_t(spark, tables_dir, "calls"))


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_activity(_t(spark, tables_dir, "calls"))


def top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_topics(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_topics"))


def topic_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.topic_frequency(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_topics"))


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_distribution(_t(spark, tables_dir, "calls"))


def top_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_participants(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"))


def participant_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.participant_activity(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"))


def call_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.call_stats(_t(spark, tables_dir, "calls"))


def host_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.host_statistics(_t(spark, tables_dir, "calls"))


def company_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_statistics(_t(spark, tables_dir, "calls"))


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.table_stats(
        _t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"), _t(spark, tables_dir, "call_topics")
    )


def call_child_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.call_child_counts(
        _t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"), _t(spark, tables_dir, "call_topics")
    )


def child_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.child_count_mismatches(
        _t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"), _t(spark, tables_dir, "call_topics")
    )


def calls_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.calls_summary(
        _t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"), _t(spark, tables_dir, "call_topics")
    )


def call_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.call_by_id(_t(spark, tables_dir, "calls"))


def recent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_calls(_t(spark, tables_dir, "calls"), AS_OF, 30)


def list_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_calls(_t(spark, tables_dir, "calls"), 100, 0)


def frequent_takeaways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.frequent_takeaways(_t(spark, tables_dir, "calls"))


def approx_unique_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_unique_counts(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_duration_quantiles(_t(spark, tables_dir, "calls"))


def collaboration_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.collaboration_network(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"))


def collaboration_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return network.collaboration_groups(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "call_participants"))


def analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _t(spark, tables_dir, "calls")
    row = report.analytics_report(calls, _t(spark, tables_dir, "call_participants"), _t(spark, tables_dir, "call_topics"))
    out = work_dir(spark, "analytics_report")
    report.write_report(row, out)
    return spark.read.schema(row.schema).json(out)


# --------------------------------------------------------------------------- manifest, ledger, files


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries, rejects = manifest.split_manifest(_t(spark, tables_dir, "call_manifest"))
    rejects.write.mode("errorifexists").parquet(work_dir(spark, "manifest_rejects"))
    return entries


def normalize_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.normalize_manifest(_t(spark, tables_dir, "call_manifest"), AS_OF)


def artifact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.artifact_keys(_t(spark, tables_dir, "call_manifest"), AS_OF)


def missing_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.missing_artifacts(
        _t(spark, tables_dir, "call_manifest"), _t(spark, tables_dir, "artifact_files"), AS_OF
    )


def pending_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.pending_calls(_t(spark, tables_dir, "call_manifest"), _t(spark, tables_dir, "run_ledger"))


def batch_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.batch_progress(_t(spark, tables_dir, "call_manifest"), _t(spark, tables_dir, "run_ledger"))


def storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.storage_usage(_t(spark, tables_dir, "artifact_files"))


def ready_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = _t(spark, tables_dir, "call_manifest")
    listed_pages = manifest.files_of_calls(_t(spark, tables_dir, "call_pages"), listed)
    return manifest.ready_calls(listed, speakers.page_metadata_per_call(listed_pages), _t(spark, tables_dir, "transcripts"))


def process_manifest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.process_manifest_batch(
        spark,
        _t(spark, tables_dir, "call_manifest"),
        _t(spark, tables_dir, "run_ledger"),
        _t(spark, tables_dir, "call_pages"),
        _t(spark, tables_dir, "transcripts"),
        work_dir(spark, "batch"),
        NOW,
    )


def record_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "batch")
    base = _t(spark, tables_dir, "run_ledger")
    batch.process_manifest_batch(
        spark,
        _t(spark, tables_dir, "call_manifest"),
        base,
        _t(spark, tables_dir, "call_pages"),
        _t(spark, tables_dir, "transcripts"),
        out,
        NOW,
    )
    return batch.ledger_state(spark, base, f"{out}/ledger")


def write_call_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages_df = _t(spark, tables_dir, "call_pages")
    transcripts_df = _t(spark, tables_dir, "transcripts")
    docs_df = unify.unify_calls(_t(spark, tables_dir, "call_manifest"), pages_df, transcripts_df)
    return batch.write_call_documents(docs_df, pages_df, transcripts_df, work_dir(spark, "documents"))


# --------------------------------------------------------------------------- pages and transcripts


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_sources.read_pages(_t(spark, tables_dir, "call_pages"))


def extract_call_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_call_metadata(_t(spark, tables_dir, "call_pages"))


def extract_page_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_page_participants(_t(spark, tables_dir, "call_pages"))


def extract_cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_cues(_t(spark, tables_dir, "call_pages"))


def transcript_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.transcript_preview(_t(spark, tables_dir, "call_pages"))


def derive_call_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.derive_call_fields(pages.extract_call_metadata(_t(spark, tables_dir, "call_pages")))


def call_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Pages are parsed once, for the texts and for the result.
    found, rows = pages.call_digest(_t(spark, tables_dir, "call_pages")), work_dir(spark, "digest_rows")
    found.write.mode("errorifexists").parquet(rows)
    digest = spark.read.schema(found.schema).parquet(rows)
    texts = digest.select(
        F.coalesce(folder_of(F.col("path")), F.lit("")).alias("folder"), pages.digest_text(digest).alias("value")
    )
    # Opening a file for each folder takes the time, not the few bytes in it: without a number, Spark would give small texts to few tasks.
    dealt = texts.repartition(4 * spark.sparkContext.defaultParallelism, "folder")
    dealt.write.mode("errorifexists").partitionBy("folder").text(work_dir(spark, "digests"))
    return digest


def read_utterances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_sources.read_utterances(_t(spark, tables_dir, "transcripts"))


def speaker_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = transcripts.speaker_stats(_t(spark, tables_dir, "transcripts"))
    transcripts.write_speaker_summaries(stats, work_dir(spark, "speaker_summaries"))
    return stats


def chronological_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.chronological_transcript(_t(spark, tables_dir, "transcripts"))


def assemble_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.assemble_transcript(_t(spark, tables_dir, "transcripts"))


def detect_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.detect_questions(_t(spark, tables_dir, "transcripts"))


def call_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.call_dynamics(_t(spark, tables_dir, "transcripts"))


def speaker_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.speaker_turns(_t(spark, tables_dir, "call_pages"))


def map_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speakers.map_speakers(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "call_pages"))


def resolve_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speakers.resolve_participants(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "call_pages"))


def named_talk_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speakers.named_talk_time(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "call_pages"))


def monthly_talk_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speakers.monthly_talk_time(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "call_pages"))


def name_speakers_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speakers.name_speakers_by_text(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "call_pages"))


def summarize_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.summarize_calls(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "call_pages"))


def unify_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = unify.unify_calls(
        _t(spark, tables_dir, "call_manifest"), _t(spark, tables_dir, "call_pages"), _t(spark, tables_dir, "transcripts")
    )
    return out.select(*unify.DOCUMENT_COLUMNS)


# --------------------------------------------------------------------------- documents


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "call_documents")


def read_call_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_sources.read_call_documents(_documents(spark, tables_dir))


def validate_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = documents.validate_calls(document_sources.parse_documents(_documents(spark, tables_dir)))
    result.filter(F.size("warnings") > 0).write.mode("errorifexists").parquet(work_dir(spark, "validation_warnings"))
    return result


def enforce_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = document_sources.parse_documents(_documents(spark, tables_dir))
    documents.rejected_documents(parsed).write.mode("errorifexists").parquet(work_dir(spark, "quarantine"))
    return documents.enforce_constraints(parsed)


def prepare_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = document_sources.parse_documents(_documents(spark, tables_dir))
    out = documents.prepare_calls(documents.accepted_documents(parsed))
    return out.select("path", "written_at", *documents.CALL_ROW_COLUMNS)


def _winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.store_rows(_documents(spark, tables_dir))[1]


def latest_call_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.latest_call_documents(documents.store_rows(_documents(spark, tables_dir))[0])


def explode_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.explode_participants(_winners(spark, tables_dir))


def explode_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.explode_topics(_winners(spark, tables_dir))


def explode_takeaways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.explode_takeaways(_winners(spark, tables_dir))


def explode_next_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.explode_next_steps(_winners(spark, tables_dir))


def explode_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.explode_questions(_winners(spark, tables_dir))


def normalize_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _t(spark, tables_dir, "calls")
    return calls.select("id", "duration_raw", label_minutes(F.col("duration_raw")).alias("minutes"))


# --------------------------------------------------------------------------- the store


def open_store(spark: SparkSession, tables_dir: str) -> store.CallStore:
    """A new store that starts with the given calls, participant and topic tables."""
    tables = [_t(spark, tables_dir, name) for name in ("calls", "call_participants", "call_topics")]
    return store.CallStore.create(spark, work_dir(spark, "store"), *tables, NOW)


def _import(spark: SparkSession, tables_dir: str) -> tuple[store.CallStore, dict]:
    s = open_store(spark, tables_dir)
    version = store.import_documents(s, _documents(spark, tables_dir), NOW, quarantine=f"{s.root}/quarantine")
    return s, version


def import_call_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    _import(spark, tables_dir)
    return store.import_summary(store.import_outcomes(_documents(spark, tables_dir)))


def bulk_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    _import(spark, tables_dir)
    return store.import_outcomes(_documents(spark, tables_dir))


def upsert_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, version = _import(spark, tables_dir)
    return s.tables(version)["calls"]


def replace_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, version = _import(spark, tables_dir)
    return s.tables(version)["call_participants"]


def purge_old_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, removed = store.purge_old_calls(open_store(spark, tables_dir), AS_OF, 365)
    return removed.agg(F.count(F.lit(1)).alias("removed"))


def delete_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir)
    before = s.tables()
    _, ids = store.delete_test_calls(s)
    gone = ids.select(F.col("id").alias("call_id")).distinct()
    return reports.combine_rows(
        ids.agg(F.count(F.lit(1)).alias("deleted_calls")),
        before["call_participants"].join(gone, "call_id", "left_semi").agg(F.count(F.lit(1)).alias("deleted_participants")),
        before["call_topics"].join(gone, "call_id", "left_semi").agg(F.count(F.lit(1)).alias("deleted_topics")),
    )


def backfill_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [_t(spark, tables_dir, name) for name in ("calls", "call_participants", "call_topics")]
    s = store.CallStore.create(spark, work_dir(spark, "store"), *tables, NOW, derive=False)
    added = repair.backfill_child_rows(s, f"{s.root}/quarantine", f"{s.root}/added", NOW)
    sql.register_store_views(spark, {name: s.table(name) for name in ["calls", *repair.CHILD_LISTS]})
    return added


def recover_lost_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir)
    return repair.recover_lost_calls(s, _t(spark, tables_dir, "run_ledger"), _documents(spark, tables_dir), f"{s.root}/recovery", NOW)


def load_pending_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir)
    tables = [_t(spark, tables_dir, name) for name in ("call_manifest", "run_ledger", "call_pages", "transcripts")]
    return load.load_pending_calls(s, *tables, f"{s.root}/runs", NOW)


def rebuild_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [_t(spark, tables_dir, name) for name in ("call_manifest", "call_pages", "transcripts", "call_documents")]
    return load.rebuild_documents(*tables, work_dir(spark, "rebuilt"), NOW)


def export_calls_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.export_calls(_t(spark, tables_dir, "calls"), work_dir(spark, "export_json"), "json")


def export_calls_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.export_calls(_t(spark, tables_dir, "calls"), work_dir(spark, "export_csv"), "csv")


# --------------------------------------------------------------------------- search and SQL

SAMPLE_QUERY = "proposta"


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.build_search_index(_t(spark, tables_dir, "calls"))


def match_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _t(spark, tables_dir, "calls")
    query = 'proposta or "cliente novo" -cancelamento'
    return search.match_calls(calls, search.query_index(calls, query), query)


def search_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _t(spark, tables_dir, "calls")
    return search.search_calls(calls, search.query_index(calls, SAMPLE_QUERY), SAMPLE_QUERY, 20)


def search_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all calls by term, then search the index alone; ranks count rare words more."""
    calls = _t(spark, tables_dir, "calls")
    index = search_index.write_index(calls, work_dir(spark, "search_index"))
    return index.search(calls, 'proposta or "cliente novo" -cancelamento')


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sql.register_store_views(
        spark,
        {
            "calls": _t(spark, tables_dir, "calls"),
            "call_participants": _t(spark, tables_dir, "call_participants"),
            "call_topics": _t(spark, tables_dir, "call_topics"),
        },
    )
    return sql.sql_query(
        spark,
        "SELECT c.id, c.title, c.host_name, count(p.call_id) AS participant_rows "
        "FROM calls c LEFT JOIN call_participants p ON p.call_id = c.id "
        "WHERE c.status = :status GROUP BY c.id, c.title, c.host_name",
        {"status": "extracted"},
    )


def monthly_call_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: _t(spark, tables_dir, name) for name in ("calls", "call_participants", "call_topics")}
    sql.register_store_views(spark, tables)
    sql.register_summary_function(spark)
    return reports.monthly_call_summaries(*tables.values())


def jdbc_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from confab.sources import jdbc

    return jdbc.round_trip_counts(
        spark,
        {
            "calls": _t(spark, tables_dir, "calls"),
            "call_participants": _t(spark, tables_dir, "call_participants"),
            "call_topics": _t(spark, tables_dir, "call_topics"),
        },
    )


# --------------------------------------------------------------------------- streams


def stream_page_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "page_stream")
    return extract.stream_page_extraction(
        spark, tables_dir, f"{out}/out", f"{out}/checkpoint", pattern="call_pages.parquet"
    )


def stream_transcript_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "transcript_stream")
    return extract.stream_transcript_stats(
        spark, tables_dir, f"{out}/speaker_summary", f"{out}/checkpoint", pattern="transcripts.parquet"
    )


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir)
    return ingest.incremental_ingest(
        spark,
        tables_dir,
        s,
        f"{s.root}/ingest_checkpoint",
        f"{s.root}/ingest_ledger",
        NOW,
        pattern="call_documents.parquet",
    )


def talk_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speakers.talk_balance(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "call_pages"))


def question_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.question_responses(_t(spark, tables_dir, "transcripts"))


def orphan_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_child_rows(
        _t(spark, tables_dir, "calls"),
        {"call_participants": _t(spark, tables_dir, "call_participants"), "call_topics": _t(spark, tables_dir, "call_topics")},
    )
