"""Transcript operators over speech-to-text files and page cues.

A file's utterances (and a page's cues) arrive as one array in one row, so
every per-transcript computation here is done inside that row with
higher-order functions: no shuffle, no window, and the work of one file is
bounded by that file.  Results cannot depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab.functions.paths import call_id_from_path
from confab.operators.pages import cue_array

QUESTION_INDICATORS = ["?", "como", "qual", "quando", "onde", "por que", "o que"]
QUESTION_CHARS = 150


def _indexed(utterances: Column) -> Column:
    """Utterances with their 0-based position, nulls in the list dropped."""
    return F.filter(
        F.transform(F.coalesce(utterances, F.array()), lambda u, i: F.struct(i.alias("pos"), u.alias("u"))),
        lambda x: x["u"].isNotNull(),
    )


def _base(transcripts: DataFrame) -> DataFrame:
    return transcripts.select(
        "path", call_id_from_path(F.col("path")).alias("call_id"), _indexed(F.col("utterances")).alias("_utts")
    )


def speaker_stats(transcripts: DataFrame, time_scale: float = 1.0) -> DataFrame:
    """Per file and speaker label: talk time, utterance count, first channel and ordered segments.

    ``total_ms`` sums ``end - start`` (negative differences included, utterances
    without a start or end left out) and
    ``total_minutes`` is that over 60000.  Times are taken as given by
    default; when the audio was sped up before transcription, ``time_scale``
    (for example 1.75) converts them back to real time.
    """
    df = _base(transcripts).select(
        "path",
        "call_id",
        "_utts",
        F.explode(F.array_distinct(F.transform("_utts", lambda x: x["u"]["speaker"]))).alias("speaker"),
    )
    df = df.select(
        "path", "call_id", "speaker", F.filter("_utts", lambda x: x["u"]["speaker"].eqNullSafe(F.col("speaker"))).alias("_mine")
    )
    mine = F.col("_mine")
    raw_total = F.aggregate(mine, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["u"]["end"] - x["u"]["start"], F.lit(0)))
    total = raw_total if time_scale == 1.0 else F.round(raw_total * F.lit(time_scale)).cast("bigint")

    def scaled(c: Column) -> Column:
        return c if time_scale == 1.0 else F.round(c * F.lit(time_scale)).cast("bigint")

    return df.select(
        "path",
        "call_id",
        "speaker",
        F.element_at(mine, 1)["u"]["channel"].alias("channel"),
        total.alias("total_ms"),
        F.size(mine).cast("bigint").alias("utterance_count"),
        (total / 60000.0).alias("total_minutes"),
        F.transform(
            mine,
            lambda x: F.struct(
                scaled(x["u"]["start"]).alias("start"),
                scaled(x["u"]["end"]).alias("end"),
                x["u"]["text"].alias("text"),
                x["u"]["confidence"].alias("confidence"),
            ),
        ).alias("segments"),
    )


def call_dynamics(transcripts: DataFrame) -> DataFrame:
    """How each conversation ran: speech, overlap, silence, changes of speaker and the longest turn.

    One row per file with utterances that have a start and a later end.
    ``overlap_ms`` is the time that two or more speaker labels cover at once; a
    turn is a run of utterances with one label, NULL being a label too.  One
    pass over a file's utterances in order of their start: it carries the latest
    end so far, whose label that is, and the latest end of all other labels.
    """
    timed = F.filter("_utts", lambda x: x["u"]["end"] > x["u"]["start"])
    in_order = F.array_sort(F.transform(timed, lambda x: F.struct(
        x["u"]["start"].alias("start"), x["pos"].alias("pos"), x["u"]["end"].alias("end"), x["u"]["speaker"].alias("speaker")
    )))
    rows = _base(transcripts).select("path", "call_id", in_order.alias("_said")).where(F.size("_said") > 0)
    first = F.element_at("_said", 1)
    none, start = F.lit(0).cast("bigint"), first["start"]
    begin = {
        "speech": none, "overlap": none, "turns": none, "longest": none, "turn_label": first["speaker"], "turn_start": start,
        "turn_end": start, "last_label": first["speaker"], "last_end": start, "other_end": start,
    }

    def state(values: dict[str, Column]) -> Column:
        return F.struct(*(value.alias(name) for name, value in values.items()))

    def step(acc: Column, x: Column) -> Column:
        leads = x["end"] > acc["last_end"]
        same = x["speaker"].eqNullSafe(acc["last_label"])
        last_end = F.greatest(acc["last_end"], x["end"])
        other_end = F.when(same, acc["other_end"]).when(leads, acc["last_end"]).otherwise(F.greatest(acc["other_end"], x["end"]))
        goes_on = x["speaker"].eqNullSafe(acc["turn_label"])
        turn_start = F.when(goes_on, acc["turn_start"]).otherwise(x["start"])
        turn_end = F.when(goes_on, F.greatest(acc["turn_end"], x["end"])).otherwise(x["end"])
        return state({
            "speech": acc["speech"] + F.greatest(none, last_end - F.greatest(x["start"], acc["last_end"])),
            "overlap": acc["overlap"] + F.greatest(none, other_end - F.greatest(x["start"], acc["other_end"])),
            "turns": acc["turns"] + F.when(goes_on, none).otherwise(none + 1),
            "longest": F.greatest(acc["longest"], turn_end - turn_start),
            "turn_label": x["speaker"], "turn_start": turn_start, "turn_end": turn_end,
            "last_label": F.when(leads, x["speaker"]).otherwise(acc["last_label"]), "last_end": last_end, "other_end": other_end,
        })

    ran = rows.select("path", "call_id", start.alias("start"), F.aggregate("_said", state(begin), step).alias("r"))
    return ran.select(
        "path",
        "call_id",
        F.col("r.speech").alias("speech_ms"),
        F.col("r.overlap").alias("overlap_ms"),
        (F.col("r.last_end") - F.col("start") - F.col("r.speech")).alias("silence_ms"),
        F.col("r.turns").alias("speaker_changes"),
        F.col("r.longest").alias("longest_turn_ms"),
    )


def write_speaker_summaries(stats: DataFrame, out_dir: str) -> None:
    """Write speaker summaries as JSON Lines and as readable text, one block per file and speaker.

    Both are flat datasets (no folder per call), so the number of output
    files follows the number of tasks, not the number of calls.
    """
    stats.write.mode("errorifexists").json(f"{out_dir}/json")
    block = F.concat_ws(
        "\n",
        F.concat(F.lit("== "), F.col("path")),
        F.concat(F.lit("Speaker "), F.coalesce("speaker", F.lit("")), F.lit(":")),
        F.when(F.col("channel").isNotNull() & (F.col("channel") != ""), F.concat(F.lit("  Canal: "), F.col("channel"))),
        F.format_string("  Tempo total: %.1f minutos", F.col("total_minutes")),
        F.concat(F.lit("  Segmentos: "), F.col("utterance_count").cast("string")),
        F.lit(""),
    )
    stats.select(block.alias("value")).write.mode("errorifexists").text(f"{out_dir}/text")


def _two_digits(n: Column) -> Column:
    return F.format_string("%02d", n)


def chronological_transcript(transcripts: DataFrame) -> DataFrame:
    """Time-ordered lines ``[MM:SS] Speaker X (Canal c): text``; equal starts keep input order.

    Minutes never wrap at 60 (7505000 ms is ``[125:05]``).
    """
    ordered = F.array_sort(
        F.transform(_indexed(F.col("utterances")), lambda x: F.struct(x["u"]["start"].alias("s"), x["pos"].alias("p"), x["u"].alias("u")))
    )
    df = transcripts.select(
        "path", call_id_from_path(F.col("path")).alias("call_id"), F.posexplode(ordered).alias("line_no", "x")
    )
    start = F.col("x.u.start")
    channel = F.col("x.u.channel")
    line = F.concat(
        F.lit("["),
        _two_digits(F.floor(start / 60000)),
        F.lit(":"),
        _two_digits(F.pmod(F.floor(start / 1000), F.lit(60))),
        F.lit("] Speaker "),
        F.coalesce(F.col("x.u.speaker"), F.lit("")),
        F.when(channel.isNotNull() & (channel != ""), F.concat(F.lit(" (Canal "), channel, F.lit(")"))).otherwise(F.lit("")),
        F.lit(": "),
        F.coalesce(F.col("x.u.text"), F.lit("")),
    )
    return df.select("path", "call_id", F.col("line_no").cast("int"), line.alias("line"))


def transcript_text(utterances: Column) -> Column:
    """``Speaker <label>: <text>`` per utterance in input order, joined by a blank line."""
    lines = F.transform(
        _indexed(utterances),
        lambda x: F.concat(
            F.lit("Speaker "), F.coalesce(x["u"]["speaker"], F.lit("")), F.lit(": "), F.coalesce(x["u"]["text"], F.lit(""))
        ),
    )
    return F.array_join(lines, "\n\n")


def assemble_transcript(transcripts: DataFrame) -> DataFrame:
    """Each file's full text in service order with speaker labels ('' when it has no utterances)."""
    return transcripts.select(
        "path", call_id_from_path(F.col("path")).alias("call_id"), transcript_text(F.col("utterances")).alias("transcript_text")
    )


def is_question(text: Column, indicators: list[str] = QUESTION_INDICATORS, whole_words: bool = False) -> Column:
    """True when the lower-cased text contains an indicator.

    By default indicators match as plain substrings (``qualidade`` counts);
    ``whole_words=True`` requires word indicators to stand as whole words.
    """
    low = F.lower(text)
    cond = F.lit(False)
    for word in indicators:
        if whole_words and word[0].isalpha():
            cond = cond | low.rlike(r"(?U)(^|\W)" + word + r"(\W|$)")
        else:
            cond = cond | low.contains(word)
    return text.isNotNull() & cond


def question_text(text: Column) -> Column:
    return F.when(F.length(text) > QUESTION_CHARS, F.concat(F.substring(text, 1, QUESTION_CHARS), F.lit("..."))).otherwise(text)


def question_array(utterances: Column, whole_words: bool = False) -> Column:
    """Question-like utterances in input order as ``(speaker_id, question)`` structs."""
    found = F.filter(_indexed(utterances), lambda x: is_question(x["u"]["text"], whole_words=whole_words))
    return F.transform(
        found, lambda x: F.struct(x["u"]["speaker"].alias("speaker_id"), question_text(x["u"]["text"]).alias("question"))
    )


def detect_questions(transcripts: DataFrame, whole_words: bool = False) -> DataFrame:
    """Utterances that contain ``?`` or a Portuguese question word, cut to 150 characters.

    Words match as plain substrings, so ``qualidade`` counts, as in the
    keyword list the questions were always detected with.
    """
    return transcripts.select(
        "path", call_id_from_path(F.col("path")).alias("call_id"), F.posexplode(question_array(F.col("utterances"), whole_words)).alias("question_order", "q")
    ).select("path", "call_id", F.col("question_order").cast("int"), "q.speaker_id", "q.question")


def speaker_turns_of(cues: Column) -> Column:
    """Turns of a cue array: maximal runs of consecutive cues with the same speaker name.

    Runs are found from the positions where the speaker changes, so the work is
    linear in the number of cues.
    """
    n = F.size(cues)
    idx = F.sequence(F.lit(0), n - 1)
    starts = F.filter(
        idx,
        lambda i: (i == 0)
        | ~F.element_at(cues, i + 1)["speaker_name"].eqNullSafe(F.element_at(cues, i)["speaker_name"]),
    )
    bounds = F.zip_with(
        starts,
        F.concat(F.slice(starts, 2, n), F.array(n)),
        lambda s, e: F.struct(s.alias("s"), e.alias("e")),
    )

    def turn(b: Column) -> Column:
        run = F.slice(cues, b["s"] + 1, b["e"] - b["s"])
        text = F.array_join(F.transform(run, lambda c: F.concat(F.lit("["), c["cue_id"], F.lit("] "), c["text"])), "\n")
        return F.struct(
            F.element_at(cues, b["s"] + 1)["speaker_name"].alias("speaker_name"),
            b["s"].alias("first_cue_pos"),
            (b["e"] - b["s"]).alias("cue_count"),
            text.alias("text"),
        )

    return F.when(n > 0, F.transform(bounds, turn)).otherwise(
        F.array().cast("array<struct<speaker_name:string,first_cue_pos:int,cue_count:int,text:string>>")
    )


def speaker_turns(pages: DataFrame) -> DataFrame:
    """Speaker turns of every page's own cues, numbered from 0."""
    with_cues = pages.select("path", call_id_from_path(F.col("path")).alias("call_id"), cue_array(F.col("html")).alias("_cues"))
    return with_cues.select(
        "path",
        "call_id",
        F.posexplode(speaker_turns_of(F.col("_cues"))).alias("turn_no", "t"),
    ).select("path", "call_id", F.col("turn_no").cast("int"), "t.speaker_name", "t.first_cue_pos", "t.cue_count", "t.text")


# Reference SQL (DuckDB) for the transcript operators, over the ``transcripts`` table.
_UTTERANCES_CTE = """
WITH f AS (
  SELECT path,
         CASE WHEN strpos(regexp_extract(path, '([^/]*)/[^/]*$', 1), ' - ') > 0
              THEN TRY_CAST(NULLIF(regexp_extract(string_split(regexp_extract(path, '([^/]*)/[^/]*$', 1), ' - ')[-1],
                                                  '^([0-9]+)', 1), '') AS BIGINT) END AS call_id,
         coalesce(audio_channels, 1) AS audio_channels, utterances
  FROM transcripts
), u AS (
  SELECT path, call_id, audio_channels,
         CAST(generate_subscripts(utterances, 1) - 1 AS INTEGER) AS pos, unnest(utterances) AS x
  FROM f
), utt AS (
  SELECT path, call_id, pos, x.speaker AS speaker, x.channel AS channel, x."start" AS start_ms,
         x."end" AS end_ms, x."text" AS "text", x.confidence AS confidence, audio_channels
  FROM u
)
"""

READ_UTTERANCES_SQL = _UTTERANCES_CTE + """
SELECT path, call_id, pos, speaker, channel, start_ms, end_ms, "text", confidence, audio_channels FROM utt
"""

SPEAKER_STATS_SQL = _UTTERANCES_CTE + """
SELECT path, call_id, speaker, (list(channel ORDER BY pos))[1] AS channel,
       CAST(sum(end_ms - start_ms) AS BIGINT) AS total_ms, count(*) AS utterance_count,
       sum(end_ms - start_ms) / 60000.0 AS total_minutes,
       list({'start': start_ms, 'end': end_ms, 'text': "text", 'confidence': confidence} ORDER BY pos) AS segments
FROM utt GROUP BY path, call_id, speaker
"""

CHRONOLOGICAL_TRANSCRIPT_SQL = _UTTERANCES_CTE + """
SELECT path, call_id,
       CAST(row_number() OVER (PARTITION BY path ORDER BY start_ms, pos) - 1 AS INTEGER) AS line_no,
       printf('[%02d:%02d] Speaker %s%s: %s', CAST(floor(start_ms / 60000) AS BIGINT),
              CAST(floor(start_ms / 1000) AS BIGINT) % 60, coalesce(speaker, ''),
              CASE WHEN channel IS NOT NULL AND channel <> '' THEN ' (Canal ' || channel || ')' ELSE '' END,
              coalesce("text", '')) AS line
FROM utt
"""

ASSEMBLE_TRANSCRIPT_SQL = _UTTERANCES_CTE + """
SELECT f.path, f.call_id,
       coalesce((SELECT string_agg('Speaker ' || coalesce(speaker, '') || ': ' || coalesce("text", ''),
                                   chr(10) || chr(10) ORDER BY pos)
                 FROM utt WHERE utt.path = f.path), '') AS transcript_text
FROM f
"""

DETECT_QUESTIONS_SQL = _UTTERANCES_CTE + """
, q AS (
  SELECT * FROM utt
  WHERE "text" IS NOT NULL AND (
    contains(lower("text"), '?') OR contains(lower("text"), 'como') OR contains(lower("text"), 'qual')
    OR contains(lower("text"), 'quando') OR contains(lower("text"), 'onde') OR contains(lower("text"), 'por que')
    OR contains(lower("text"), 'o que'))
)
SELECT path, call_id, CAST(row_number() OVER (PARTITION BY path ORDER BY pos) - 1 AS INTEGER) AS question_order,
       speaker AS speaker_id,
       CASE WHEN length("text") > 150 THEN left("text", 150) || '...' ELSE "text" END AS question
FROM q
"""


def question_responses(transcripts: DataFrame, max_gap_ms: int = 10000) -> DataFrame:
    """Every detected question with the utterance that follows it in time.

    Utterances are put in time order (start, then input position); for each
    question the next utterance is its candidate answer.  ``answered_by`` is
    that utterance's speaker label when it comes from another speaker and
    starts at most ``max_gap_ms`` after the question ends, else NULL;
    ``gap_ms`` is the time between the question's end and the next start;
    ``question_order`` numbers the file's questions in time order.  Computed
    inside each file's row, so nothing is shuffled.
    """
    ordered = F.array_sort(
        F.transform(_indexed(F.col("utterances")), lambda x: F.struct(x["u"]["start"].alias("s"), x["pos"].alias("p"), x["u"].alias("u")))
    )
    base = transcripts.select("path", call_id_from_path(F.col("path")).alias("call_id"), ordered.alias("_o"))
    pairs = base.select(
        "path",
        "call_id",
        F.filter(
            F.transform(
                F.col("_o"),
                lambda x, i: F.struct(x.alias("cur"), F.when(i + 1 < F.size(F.col("_o")), F.element_at(F.col("_o"), i + 2)).alias("nxt")),
            ),
            lambda y: is_question(y["cur"]["u"]["text"]),
        ).alias("_q"),
    )
    rows = pairs.select("path", "call_id", F.posexplode("_q").alias("question_order", "q"))
    cur, nxt = F.col("q.cur"), F.col("q.nxt")
    gap = nxt["u"]["start"] - cur["u"]["end"]
    answered = nxt.isNotNull() & ~nxt["u"]["speaker"].eqNullSafe(cur["u"]["speaker"]) & (gap <= max_gap_ms)
    return rows.select(
        "path",
        "call_id",
        F.col("question_order").cast("int"),
        cur["p"].alias("pos"),
        cur["u"]["speaker"].alias("speaker_id"),
        question_text(cur["u"]["text"]).alias("question"),
        cur["u"]["start"].alias("start_ms"),
        F.when(answered, nxt["u"]["speaker"]).alias("answered_by"),
        gap.alias("gap_ms"),
    )
