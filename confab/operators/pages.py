"""Extraction from saved call pages.

A page carries its call as JSON, HTML-escaped, in the first ``data-page``
attribute, and the page's own transcript as a run of
``<page-call-detail-transcript-quote>`` elements.  Every operator here is
map-only: a page is one row, and all its cues, speakers and previews are
derived inside that row, so nothing is shuffled and the html never moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab.functions.dates import iso_timestamp_date
from confab.functions.durations import seconds_label
from confab.functions.paths import call_id_from_path
from confab.functions.rows import keep_where
from confab.functions.text import decode_entities, delete_entities, parse_json, strip_tags, ustrip

# First data-page attribute of a page.
DATA_PAGE_PATTERN = r'data-page="([^"]*)"'
# One transcript cue: id, the nearest <cite> name, then the nearest <p> text (DOTALL).
# The cite part and the <p> prefix are atomic groups: when the text part finds
# no "</p>", no later <cite> or <p> could find one either, so giving up at once
# yields the same matches as the plain lazy pattern without its exponential
# backtracking on pages whose quotes are not closed.
CUE_PATTERN = (
    r'(?s)<page-call-detail-transcript-quote[^>]*data-cue-id="([^"]*)"[^>]*>'
    r"(?>.*?<cite[^>]*>([^<]*)</cite>)(?>.*?<p[^>]*>)(.*?)</p>"
)
# One preview cue: id and the nearest <p> text, no <cite> needed (DOTALL).
PREVIEW_PATTERN = (
    r'(?s)<page-call-detail-transcript-quote[^>]*data-cue-id="([^"]*)"[^>]*>'
    r"(?>.*?<p[^>]*>)(.*?)</p>"
)
MATCH_END = "</p>"
# Strict cue: the same parts, but never looking past the end of the quote element.
_WITHIN_QUOTE = r"(?:(?!</page-call-detail-transcript-quote>).)*?"
STRICT_CUE_PATTERN = (
    r'(?s)<page-call-detail-transcript-quote[^>]*data-cue-id="([^"]*)"[^>]*>'
    + r"(?>" + _WITHIN_QUOTE + r"<cite[^>]*>([^<]*)</cite>)(?>" + _WITHIN_QUOTE + r"<p[^>]*>)(.*?)</p>"
)
PREVIEW_COUNT = 10
PREVIEW_CHARS = 100

SPEAKERS_TYPE = "array<struct<id:string,name:string,is_host:boolean>>"


def _call(field: str, type_: str = "string") -> Column:
    return F.try_variant_get(F.col("_v"), f"$.props.call.{field}", type_)


def _user(field: str) -> Column:
    return F.try_variant_get(F.col("_v"), f"$.props.currentUser.{field}", "string")


def with_payload(pages: DataFrame) -> DataFrame:
    """Adds ``_v``: the first ``data-page`` attribute, entities decoded once, parsed as JSON.

    ``_v`` is NULL unless the payload is a JSON object; no page is dropped.
    """
    attr = pages.withColumn("_attr", F.regexp_extract("html", DATA_PAGE_PATTERN, 1))
    parsed = attr.withColumn("_payload", decode_entities(F.col("_attr"))).withColumn("_v", parse_json("_payload"))
    return parsed.withColumn(
        "_v", F.when(F.col("_payload").rlike(r"^\s*\{"), F.col("_v"))
    ).drop("_payload", "_attr")


def page_payload(pages: DataFrame) -> DataFrame:
    """Pages whose first ``data-page`` attribute decodes (entities once) to a JSON object, with ``_v``."""
    return keep_where(with_payload(pages), F.col("_v").isNotNull())


def pages_without_metadata(pages: DataFrame) -> DataFrame:
    """The pages ``page_payload`` drops: login pages, missing or unparseable payloads."""
    return pages.join(page_payload(pages).select("path"), "path", "left_anti")


def metadata_struct() -> Column:
    """The metadata fields of a page with ``_v`` as one struct (``call_id`` from the payload)."""
    return F.struct(*[c for c in _metadata_columns() if not isinstance(c, str)])


def _metadata_columns() -> list[Column]:
    first = F.coalesce(_user("first_name"), F.lit(""))
    last = F.coalesce(_user("last_name"), F.lit(""))
    return [
        "path",
        _call("id").try_cast("bigint").alias("call_id"),
        _call("title").alias("title"),
        _call("started_at").alias("started_at"),
        _call("permalink").alias("permalink"),
        _call("duration_minutes", "double").alias("duration_minutes"),
        _call("recording.duration_seconds", "double").alias("duration_seconds"),
        ustrip(F.concat(first, F.lit(" "), last)).alias("host_name"),
        _user("email").alias("host_email"),
        _call("universalShareable.shareUrl").alias("share_url"),
        F.coalesce(_call("highlight_count", "int"), F.lit(0)).alias("highlight_count"),
        F.coalesce(_call("action_item_count", "int"), F.lit(0)).alias("action_item_count"),
        F.coalesce(_call("sharedRecordingWithAttendees", "boolean"), F.lit(False)).alias("shared_with_attendees"),
        F.coalesce(F.size(_call("speakers", SPEAKERS_TYPE)), F.lit(0)).alias("speaker_count"),
    ]


METADATA_COLUMNS = [
    "path", "call_id", "title", "started_at", "permalink", "duration_minutes", "duration_seconds",
    "host_name", "host_email", "share_url", "highlight_count", "action_item_count",
    "shared_with_attendees", "speaker_count",
]


def extract_call_metadata(pages: DataFrame) -> DataFrame:
    """Call, host, recording and sharing fields of each page with readable metadata.

    Counts default to 0 and the sharing flag to false; a JSON null object
    (user, recording, share) counts as absent and never drops the page.
    """
    return page_payload(pages).select(*_metadata_columns())


def extract_page_participants(pages: DataFrame) -> DataFrame:
    """The page's own speaker roster: one row per element of ``props.call.speakers``."""
    return (
        page_payload(pages)
        .select(
            "path",
            _call("id").try_cast("bigint").alias("call_id"),
            F.posexplode(_call("speakers", SPEAKERS_TYPE)).alias("position", "s"),
        )
        .select(
            "path",
            "call_id",
            F.col("position").cast("int"),
            F.col("s.id").alias("speaker_id"),
            F.col("s.name").alias("name"),
            F.coalesce(F.col("s.is_host"), F.lit(False)).alias("is_host"),
        )
    )


def _matches(html: Column, pattern: str, groups: dict[str, int], limit: int | None = None) -> Column:
    """Array of structs, one per successive match, with the named groups.

    The page is scanned once for whole matches; groups are then read from each
    (short) match text, which has the same groups as in the page.  Every match
    ends with ``</p>``, so only the text up to the last ``</p>`` is scanned and
    a page without one is not scanned at all.
    """
    from_end = F.locate(MATCH_END[::-1], F.reverse(html))
    head = html.substr(F.lit(1), F.length(html) - from_end + 1)
    whole = F.when(from_end > 0, F.regexp_extract_all(head, F.lit(pattern), 0)).otherwise(F.array().cast("array<string>"))
    if limit is not None:
        whole = F.slice(whole, 1, limit)
    return F.transform(
        whole, lambda m: F.struct(*[F.regexp_extract(m, pattern, g).alias(n) for n, g in groups.items()])
    )


def cue_array(html: Column, strict: bool = False) -> Column:
    """The page's cues in order as structs ``(cue_id, speaker_name, text)``, cleaned.

    By default a quote without ``<cite>`` borrows the next quote's name and
    text, and everything from ``&`` to the next ``;`` is deleted from the text.
    ``strict=True`` matches each quote within its own element (a quote without
    a name is skipped) and decodes character references instead.
    """
    pattern = STRICT_CUE_PATTERN if strict else CUE_PATTERN
    raw = _matches(html, pattern, {"cue_id": 1, "name": 2, "text": 3})

    def clean(text: Column) -> Column:
        return ustrip(decode_entities(text) if strict else delete_entities(text))

    staged = F.transform(raw, lambda c: F.struct(c["cue_id"].alias("cue_id"), c["name"].alias("name"), strip_tags(c["text"]).alias("t")))
    return F.transform(
        staged,
        lambda c: F.struct(c["cue_id"].alias("cue_id"), ustrip(c["name"]).alias("speaker_name"), clean(c["t"]).alias("text")),
    )


def preview_array(html: Column, n: int = PREVIEW_COUNT) -> Column:
    """The first ``n`` preview cues as structs ``(cue_id, text)``: tags stripped, entities kept."""
    raw = _matches(html, PREVIEW_PATTERN, {"cue_id": 1, "text": 2}, limit=n)
    return F.transform(raw, lambda c: F.struct(c["cue_id"].alias("cue_id"), ustrip(strip_tags(c["text"])).alias("text")))


def extract_cues(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Every page's own transcript cues in page order (pages without metadata included)."""
    return pages.select(
        "path",
        call_id_from_path(F.col("path")).alias("call_id"),
        F.posexplode(cue_array(F.col("html"), strict)).alias("cue_pos", "c"),
    ).select("path", "call_id", F.col("cue_pos").cast("int"), "c.cue_id", "c.speaker_name", "c.text")


def transcript_preview(pages: DataFrame, n: int = PREVIEW_COUNT) -> DataFrame:
    """The first ``n`` cue texts of each page with readable metadata."""
    return (
        page_payload(pages)
        .select(
            "path",
            _call("id").try_cast("bigint").alias("call_id"),
            F.posexplode(preview_array(F.col("html"), n)).alias("preview_pos", "c"),
        )
        .select("path", "call_id", F.col("preview_pos").cast("int"), "c.cue_id", "c.text")
    )


def derive_call_fields(metadata: DataFrame) -> DataFrame:
    """ISO and display dates, a duration label and the company domain of each metadata row.

    The date is the timestamp's own calendar day (never shifted to UTC); an
    unparseable timestamp gives two empty strings.  The domain is the text
    between the first and second ``@`` of the host's email.
    """
    return metadata.select("path", "call_id", *derived_field_columns())


def derived_field_columns() -> list[Column]:
    """The derived fields as columns over ``started_at``, ``duration_seconds`` and ``host_email``."""
    day = iso_timestamp_date(F.col("started_at"))
    return [
        F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("")).alias("date_formatted"),
        F.coalesce(F.date_format(day, "MMM dd, yyyy"), F.lit("")).alias("date_display"),
        seconds_label(F.col("duration_seconds")).alias("duration"),
        F.coalesce(F.split_part(F.col("host_email"), F.lit("@"), F.lit(2)), F.lit("")).alias("company_domain"),
    ]


def call_digest(pages: DataFrame) -> DataFrame:
    """Per-page digest: metadata, participants with roles, counts and 100-character previews."""
    speakers = _call("speakers", SPEAKERS_TYPE)
    participants = F.coalesce(
        F.transform(
            speakers,
            lambda s: F.struct(
                s["name"].alias("name"),
                F.when(F.coalesce(s["is_host"], F.lit(False)), "host").otherwise("participant").alias("role"),
            ),
        ),
        F.array().cast("array<struct<name:string,role:string>>"),
    )
    previews = F.transform(
        preview_array(F.col("html")),
        lambda c: F.concat(F.lit("["), c["cue_id"], F.lit("] "), F.substring(c["text"], 1, PREVIEW_CHARS), F.lit("...")),
    )
    meta = page_payload(pages).select(
        *_metadata_columns(), participants.alias("participants"), previews.alias("previews")
    )
    return meta.select(
        "path", "call_id", "title", "duration_minutes", "started_at", "permalink", "host_name", "host_email",
        "participants", "highlight_count", "action_item_count",
        F.size("participants").alias("speaker_count"), "previews",
    )


def digest_text(digest: DataFrame) -> Column:
    """A readable text rendering of one ``call_digest`` row."""
    people = F.array_join(
        F.transform("participants", lambda p: F.concat(F.lit("  - "), F.coalesce(p["name"], F.lit("")), F.lit(" ("), p["role"], F.lit(")"))),
        "\n",
    )
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Title: "), F.coalesce("title", F.lit(""))),
        F.concat(F.lit("Call id: "), F.coalesce(F.col("call_id").cast("string"), F.lit(""))),
        F.concat(F.lit("Minutes: "), F.coalesce(F.col("duration_minutes").cast("string"), F.lit(""))),
        F.concat(F.lit("Started: "), F.coalesce("started_at", F.lit(""))),
        F.concat(F.lit("Link: "), F.coalesce("permalink", F.lit(""))),
        F.concat(F.lit("Host: "), F.coalesce("host_name", F.lit("")), F.lit(" <"), F.coalesce("host_email", F.lit("")), F.lit(">")),
        F.concat(F.lit("Participants ("), F.col("speaker_count").cast("string"), F.lit("):")),
        people,
        F.concat(F.lit("Highlights: "), F.col("highlight_count").cast("string")),
        F.concat(F.lit("Action items: "), F.col("action_item_count").cast("string")),
        F.lit("Transcript preview:"),
        F.array_join("previews", "\n"),
    )
