"""File-naming rules that link a call to its stored files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confab.functions.text import ustrip

# Characters a title may not carry into a file name; each becomes "_".
RESERVED_TITLE_CHARS = '<>:"/\\|?*'
MAX_TITLE_CHARS = 80

# Artifact kinds and the suffix each adds to the file stem.  "final" lives in
# the downloads folder itself; all others sit in the call's own folder.
ARTIFACT_SUFFIXES = [
    ("final", "_final.json"),
    ("html", ".html"),
    ("metadata", "_metadata.json"),
    ("speakers_json", "_speakers.json"),
    ("speakers_txt", "_speakers.txt"),
    ("mp3", "_1.75x.mp3"),
    ("transcript", "_transcript.txt"),
    ("transcript_details", "_transcript_details.json"),
    ("summary", "_summary.txt"),
    ("page_transcript_json", "_page_transcript.json"),
    ("page_transcript_txt", "_page_transcript.txt"),
]
DOWNLOADS = "downloads"


def folder_of(path: Column) -> Column:
    """The path up to its last ``/`` (NULL when there is none)."""
    return F.when(path.contains("/"), F.regexp_extract(path, r"^(.*)/[^/]*$", 1))


def call_id_from_path(path: Column) -> Column:
    """Call id of a stored file: the digit run after the last `` - `` of its folder name.

    Folders are named ``yyyy-MM-dd - <id>``; files without such a folder give NULL.
    """
    folder_name = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    after = F.substring_index(folder_name, " - ", -1)
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return F.when((F.instr(folder_name, " - ") > 0) & (digits != ""), digits.try_cast("bigint"))


def safe_title(title: Column) -> Column:
    """Title made safe for file names: reserved characters to ``_``, trimmed, cut to 80."""
    replaced = F.translate(title, RESERVED_TITLE_CHARS, "_" * len(RESERVED_TITLE_CHARS))
    stripped = ustrip(replaced)
    cut = F.regexp_replace(F.substring(stripped, 1, MAX_TITLE_CHARS), "_+$", "")
    return F.when(F.length(stripped) > MAX_TITLE_CHARS, cut).otherwise(stripped)


def call_folder(date_text: Column, call_id: Column) -> Column:
    return F.concat_ws(" - ", date_text, call_id)


def call_stem(title: Column, date_text: Column, call_id: Column) -> Column:
    return F.concat_ws(" - ", safe_title(title), date_text, call_id)


def artifact_path(kind: Column, suffix: Column, folder: Column, stem: Column) -> Column:
    return F.when(kind == "final", F.concat(F.lit(DOWNLOADS + "/"), stem, suffix)).otherwise(
        F.concat(F.lit(DOWNLOADS + "/"), folder, F.lit("/"), stem, suffix)
    )


def artifact_kinds() -> Column:
    """Array of (kind, suffix) structs, one per artifact kind."""
    return F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(s).alias("suffix")) for k, s in ARTIFACT_SUFFIXES])
