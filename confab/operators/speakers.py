"""Per-call summaries of pages and transcripts, and naming anonymous speakers.

Each side is first reduced, map-side, to one small row per file (label list,
cue-name list, per-speaker totals), then to one row per call id by a
``max_by`` on the path (the greatest path wins when a call has several
files).  The html and utterance arrays never cross a shuffle, and the
per-call frames are all hash-partitioned on ``call_id``, so the joins between
them reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confab.functions.paths import call_id_from_path
from confab.operators.pages import (
    METADATA_COLUMNS,
    SPEAKERS_TYPE,
    cue_array,
    derived_field_columns,
    extract_call_metadata,
    metadata_struct,
    page_payload,
    with_payload,
)
from confab.operators.transcripts import _indexed, question_array, transcript_text


def _latest_per_call(df: DataFrame, value_cols: list[str], path_name: str) -> DataFrame:
    """One row per ``call_id``: the values of the row with the greatest ``path``."""
    return (
        df.filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(F.max_by(F.struct("path", *value_cols), F.col("path")).alias("w"))
        .select("call_id", F.col("w.path").alias(path_name), *[F.col(f"w.{c}").alias(c) for c in value_cols])
    )


SUMMARY_PARTS = ("labels", "stats", "questions", "transcript_text")


def transcript_summaries(transcripts: DataFrame, parts: tuple[str, ...] = SUMMARY_PARTS) -> DataFrame:
    """Per call id (greatest transcript path): labels in order of first appearance,
    per-label talk time, detected questions and the assembled text.

    ``parts`` names the summaries to compute (labels always come along); values
    packed for the per-call choice are not pruned by the optimizer, so callers
    ask only for what they use.
    """
    utts = _indexed(F.col("utterances"))
    per_file = transcripts.select(
        "path",
        call_id_from_path(F.col("path")).alias("call_id"),
        F.col("utterances"),
        utts.alias("_utts"),
    ).withColumn("labels", F.filter(F.array_distinct(F.transform("_utts", lambda x: x["u"]["speaker"])), lambda s: s.isNotNull()))
    stats = F.transform(
        F.col("labels"),
        lambda s: F.struct(
            s.alias("speaker"),
            F.aggregate(
                F.filter(F.col("_utts"), lambda x: x["u"]["speaker"] == s),
                F.struct(F.lit(0).cast("bigint").alias("ms"), F.lit(0).cast("bigint").alias("n")),
                lambda acc, x: F.struct(
                    (acc["ms"] + F.coalesce(x["u"]["end"] - x["u"]["start"], F.lit(0))).alias("ms"), (acc["n"] + 1).alias("n")
                ),
            ).alias("t"),
        ),
    )
    wanted = ["labels"] + [p for p in parts if p != "labels"]
    exprs = {
        "stats": lambda: F.transform(
            stats,
            lambda x: F.struct(
                x["speaker"].alias("speaker"), x["t"]["ms"].alias("total_ms"), x["t"]["n"].alias("utterance_count")
            ),
        ),
        "questions": lambda: question_array(F.col("utterances")),
        "transcript_text": lambda: transcript_text(F.col("utterances")),
    }
    per_file = per_file.select(
        "path", "call_id", "labels", *[exprs[p]().alias(p) for p in wanted if p != "labels"]
    )
    return _latest_per_call(per_file, wanted, "transcript_path")


def page_cue_names(pages: DataFrame) -> DataFrame:
    """Per call id (greatest page path): distinct cue speaker names in order of first appearance."""
    per_file = pages.select(
        "path",
        call_id_from_path(F.col("path")).alias("call_id"),
        F.array_distinct(F.transform(cue_array(F.col("html")), lambda c: c["speaker_name"])).alias("names"),
    )
    return _latest_per_call(per_file, ["names"], "page_path")


def page_metadata_per_call(pages: DataFrame) -> DataFrame:
    """Per call id (from the folder name): the metadata row of the greatest page path that has one."""
    meta = extract_call_metadata(pages)
    cols = [c for c in meta.columns if c != "path"]
    keyed = meta.withColumnRenamed("call_id", "page_call_id").withColumn("call_id", call_id_from_path(F.col("path")))
    cols = ["page_call_id"] + [c for c in cols if c != "call_id"]
    return _latest_per_call(keyed, cols, "page_path")


def page_summaries(pages: DataFrame) -> DataFrame:
    """Both per-call page summaries from one scan of the pages.

    Per call id (from the folder name): ``cue_page_path`` and ``names``, the
    distinct cue names of the greatest page path, and ``page_path`` plus the
    metadata fields of the greatest page path that has readable metadata
    (``page_call_id`` is the payload's own id).  ``max_by`` skips pages whose
    ordering is NULL, which is how pages without metadata drop out of the
    second choice.
    """
    per_page = with_payload(pages).select(
        call_id_from_path(F.col("path")).alias("call_id"),
        "path",
        F.when(F.col("_v").isNotNull(), metadata_struct()).alias("meta"),
        F.array_distinct(F.transform(cue_array(F.col("html")), lambda c: c["speaker_name"])).alias("names"),
    )
    agg = (
        per_page.filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(
            F.max_by(F.struct("path", "names"), F.col("path")).alias("c"),
            F.max_by(F.struct("path", "meta"), F.when(F.col("meta").isNotNull(), F.col("path"))).alias("m"),
        )
    )
    meta_cols = [f for f in metadata_struct_fields() if f != "call_id"]
    return agg.select(
        "call_id",
        F.col("c.path").alias("cue_page_path"),
        F.col("c.names").alias("names"),
        F.col("m.path").alias("page_path"),
        F.col("m.meta.call_id").alias("page_call_id"),
        *[F.col(f"m.meta.{f}").alias(f) for f in meta_cols],
    )


def metadata_struct_fields() -> list[str]:
    return [c for c in METADATA_COLUMNS if c != "path"]


def _mapping(transcript_sums: DataFrame, cue_names: DataFrame) -> DataFrame:
    joined = transcript_sums.select("call_id", "labels").join(cue_names.select("call_id", "names"), "call_id")
    return (
        joined.filter(F.size("names") > 0)
        .select("call_id", "names", F.posexplode("labels").alias("label_rank", "speaker"))
        .select(
            "call_id",
            "speaker",
            F.when(F.col("label_rank") < F.size("names"), F.element_at("names", F.col("label_rank") + 1))
            .otherwise(F.concat(F.lit("Speaker "), F.col("speaker")))
            .alias("name"),
            F.col("label_rank").cast("int"),
        )
    )


def map_speakers(transcripts: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair the i-th transcript label with the i-th distinct cue name, both by first appearance.

    Labels beyond the names become ``Speaker <label>``; surplus names are
    dropped; a call without cues or without utterances gets no rows.
    """
    return _mapping(transcript_summaries(transcripts, ("labels",)), page_cue_names(pages))


def _resolve(mapping: DataFrame, metadata: DataFrame) -> DataFrame:
    host = metadata.select("call_id", "host_name")
    return mapping.join(host, "call_id").select(
        "call_id",
        F.col("speaker").alias("speaker_id"),
        "name",
        "label_rank",
        F.coalesce(F.col("name") == F.col("host_name"), F.lit(False)).alias("is_host"),
    )


def page_flagged_hosts(pages: DataFrame) -> DataFrame:
    """Per call id (greatest page path with metadata): the names the page's speaker list flags as host."""
    speakers = F.try_variant_get(F.col("_v"), "$.props.call.speakers", SPEAKERS_TYPE)
    per_page = page_payload(pages).select(
        "path",
        call_id_from_path(F.col("path")).alias("call_id"),
        F.transform(
            F.filter(F.coalesce(speakers, F.array().cast(SPEAKERS_TYPE)), lambda s: F.coalesce(s["is_host"], F.lit(False))),
            lambda s: s["name"],
        ).alias("host_names"),
    )
    return _latest_per_call(per_page, ["host_names"], "page_path")


def _names_and_metadata(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per call id, the cue names and the page metadata, from one scan of the pages."""
    found = page_summaries(pages)
    return found.select("call_id", "names"), found.where("page_path is not null").drop("cue_page_path", "names")


def resolve_participants(transcripts: DataFrame, pages: DataFrame, host_source: str = "viewer") -> DataFrame:
    """Participants from the speaker mapping, with a host flag.

    By default ``is_host`` means the name equals the page's logged-in viewer
    (which is how pages name their "host"); ``host_source="speakers"`` flags
    the names the page's own speaker list marks as host instead.
    """
    if host_source == "viewer":
        names, metadata = _names_and_metadata(pages)
        return _resolve(_mapping(transcript_summaries(transcripts, ("labels",)), names), metadata)
    mapping = map_speakers(transcripts, pages)
    if host_source != "speakers":
        raise ValueError("host_source must be 'viewer' or 'speakers'")
    hosts = page_flagged_hosts(pages).select("call_id", "host_names")
    return mapping.join(hosts, "call_id").select(
        "call_id",
        F.col("speaker").alias("speaker_id"),
        "name",
        "label_rank",
        F.coalesce(F.array_contains("host_names", F.col("name")), F.lit(False)).alias("is_host"),
    )


def _talk_time(resolved: DataFrame, transcript_sums: DataFrame) -> DataFrame:
    stats = transcript_sums.select(
        "call_id",
        F.aggregate("stats", F.lit(0).cast("bigint"), lambda acc, s: acc + s["total_ms"]).alias("call_ms"),
        F.inline("stats"),
    )
    return resolved.join(stats.withColumnRenamed("speaker", "speaker_id"), ["call_id", "speaker_id"], "left").select(
        "call_id",
        "speaker_id",
        "name",
        "is_host",
        "total_ms",
        "utterance_count",
        F.when(F.col("call_ms") > 0, F.col("total_ms") / F.col("call_ms")).alias("share"),
    )


def named_talk_time(transcripts: DataFrame, pages: DataFrame) -> DataFrame:
    """Talk time per resolved participant and its share of the call's total speaking time."""
    sums = transcript_summaries(transcripts, ("labels", "stats"))
    names, metadata = _names_and_metadata(pages)
    resolved = _resolve(_mapping(sums, names), metadata)
    return _talk_time(resolved, sums)


def monthly_talk_time(transcripts: DataFrame, pages: DataFrame) -> DataFrame:
    """``month, name, minutes``: speech of every resolved participant; calls without a readable date have month NULL."""
    names, metadata = _names_and_metadata(pages)
    dates = metadata.select("call_id", *derived_field_columns()).select("call_id", F.to_date(F.nullif("date_formatted", F.lit(""))).alias("date"))
    sums = transcript_summaries(transcripts, ("labels", "stats"))
    talk = _talk_time(_resolve(_mapping(sums, names), metadata), sums)
    return talk.join(dates, "call_id").groupBy(F.trunc("date", "month").alias("month"), "name").agg(
        (F.coalesce(F.sum("total_ms"), F.lit(0)) / 60000).alias("minutes")
    )


def best_assignment(gains: list[list[int]]) -> list[int | None]:
    """The column given to each row so that the total gain is greatest; a column goes to one row at most.

    Only positive gains are used.  Of several best assignments, the first row gets
    the smallest column that it has in any of them (none counts as the largest),
    then the second row, and so on.  Shortest augmenting paths, after Jonker and Volgenant.
    """
    rows, columns = len(gains), len(gains[0]) if gains else 0
    base = columns + 1
    scale = base**rows
    never = scale * (1 + sum(max([0, *own]) for own in gains)) * 2
    # The order of preference is added below the smallest difference in gain; the last columns mean "none".
    cost = [
        [-gain * scale + j * base ** (rows - 1 - i) if gain > 0 else never for j, gain in enumerate(own)] + [columns * base ** (rows - 1 - i)] * rows
        for i, own in enumerate(gains)
    ]
    width = columns + rows
    row_price, price, owner = [0] * (rows + 1), [0] * (width + 1), [0] * (width + 1)
    for row in range(1, rows + 1):
        owner[0], at, before = row, 0, [0] * (width + 1)
        slack: list[int | None] = [None] * (width + 1)
        done = [False] * (width + 1)
        while owner[at]:
            done[at] = True
            i, step, nearest = owner[at], None, 0
            for j in range(1, width + 1):
                if not done[j]:
                    reduced = cost[i - 1][j - 1] - row_price[i] - price[j]
                    if slack[j] is None or reduced < slack[j]:
                        slack[j], before[j] = reduced, at
                    if step is None or slack[j] < step:
                        step, nearest = slack[j], j
            for j in range(width + 1):
                if done[j]:
                    row_price[owner[j]] += step
                    price[j] -= step
                elif slack[j] is not None:
                    slack[j] -= step
            at = nearest
        while at:
            owner[at] = owner[before[at]]
            at = before[at]
    found: list[int | None] = [None] * rows
    for j in range(1, columns + 1):
        if owner[j]:
            found[owner[j] - 1] = j - 1
    return found


def _word_counts(texts: DataFrame, by: str) -> DataFrame:
    """``call_id, <by>, word, n`` of the file with the greatest path of each call (``call_id, path, said``: name and text)."""
    latest = texts.groupBy("call_id").agg(F.max("path").alias("path"))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{Nd}]+"), 0)).alias("word")
    words = texts.join(latest, ["call_id", "path"], "left_semi").select("call_id", F.inline("said")).where("name is not null")
    return words.select("call_id", F.col("name").alias(by), word).groupBy("call_id", by, "word").agg(F.count("*").alias("n"))


def name_speakers_by_text(transcripts: DataFrame, pages: DataFrame) -> DataFrame:
    """Names for transcript labels by what they say: ``call_id, speaker, name, shared_words``.

    Labels and names are those of ``map_speakers``.  Each label gets the name of the
    page's cues with which it shares most words, so that the call's total is the
    greatest possible; a label left without one becomes ``Speaker <label>``.  Unlike
    the order of first appearance, this holds when the page and the recording start
    at different points.
    """
    call_id = call_id_from_path(F.col("path")).alias("call_id")
    said = F.transform(F.coalesce("utterances", F.array()), lambda u: F.struct(u["speaker"].alias("name"), u["text"].alias("text")))
    cues = F.transform(cue_array(F.col("html")), lambda c: F.struct(c["speaker_name"].alias("name"), c["text"].alias("text")))
    of_labels = _word_counts(transcripts.select(call_id, "path", said.alias("said")).where("call_id is not null"), "speaker")
    of_names = _word_counts(pages.select(call_id, "path", cues.alias("said")).where("call_id is not null"), "name")
    shared = of_labels.join(of_names.withColumnRenamed("n", "m"), ["call_id", "word"]).groupBy("call_id", "speaker", "name").agg(F.sum(F.least("n", "m")).alias("shared"))
    ranks = page_cue_names(pages).select("call_id", F.posexplode("names").alias("name_rank", "name"))
    pairs = shared.join(ranks, ["call_id", "name"]).groupBy("call_id", "speaker").agg(F.collect_list(F.struct("name_rank", "name", "shared")).alias("pairs"))
    labels = map_speakers(transcripts, pages).select("call_id", "speaker", "label_rank").join(pairs, ["call_id", "speaker"], "left")
    calls = labels.groupBy("call_id").agg(F.array_sort(F.collect_list(F.struct("label_rank", "speaker", "pairs"))).alias("labels"))

    @F.udf("array<struct<speaker string, name string, shared_words long>>")
    def assign(labels):
        names = sorted({(p.name_rank, p.name) for label in labels for p in label.pairs or []})
        gains = [[{p.name_rank: p.shared for p in label.pairs or []}.get(rank, 0) for rank, _ in names] for label in labels]
        chosen = best_assignment(gains)
        return [
            (label.speaker, f"Speaker {label.speaker}", 0) if j is None else (label.speaker, names[j][1], own[j])
            for label, own, j in zip(labels, gains, chosen)
        ]

    return calls.select("call_id", F.inline(assign("labels")))


def talk_balance(transcripts: DataFrame, pages: DataFrame) -> DataFrame:
    """Per call: speaking time of the host versus everyone else, and who spoke most.

    Built on ``named_talk_time``: ``host_ms`` sums the resolved participants
    flagged as host, ``guest_ms`` the others; ``host_share`` is the host's
    part of their sum (NULL when that sum is not positive); the dominant
    speaker has the most talk time, ties to the smallest name.
    """
    talk = named_talk_time(transcripts, pages).fillna({"total_ms": 0})
    return talk.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("speakers"),
        F.sum(F.when(F.col("is_host"), F.col("total_ms")).otherwise(F.lit(0))).cast("bigint").alias("host_ms"),
        F.sum(F.when(~F.col("is_host"), F.col("total_ms")).otherwise(F.lit(0))).cast("bigint").alias("guest_ms"),
        F.min_by("name", F.struct((-F.col("total_ms")).alias("k"), F.col("name").alias("n"))).alias("dominant_speaker"),
    ).withColumn(
        "host_share",
        F.when((F.col("host_ms") + F.col("guest_ms")) > 0, F.col("host_ms") / (F.col("host_ms") + F.col("guest_ms"))),
    ).select("call_id", "speakers", "host_ms", "guest_ms", "host_share", "dominant_speaker")
