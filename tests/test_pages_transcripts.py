"""Page extraction, transcript operators and speaker naming against plain-Python versions."""

from __future__ import annotations

import html as htmllib
import json

import pytest

from confab import jobs, schemas
from confab.operators import pages as P
from confab.operators import speakers as S
from confab.operators import transcripts as T
from confab.sources.tables import read_table
from tests import brute


def _page(call: dict, user: dict | None, cues: list[str], extra: str = "") -> str:
    """A made-up saved page with an escaped payload and cue markup."""
    body = {"component": "calls/Show", "props": {"currentUser": user, "call": call}}
    attr = htmllib.escape(json.dumps(body, ensure_ascii=False), quote=True)
    return f'<html><body><div id="app" data-page="{attr}"></div>{extra}<section>{"".join(cues)}</section></body></html>'


def _cue(cid: str, name: str | None, text: str) -> str:
    cite = f'<cite class="s"> {name} </cite>' if name is not None else ""
    return f'<page-call-detail-transcript-quote class="q" data-cue-id="{cid}">{cite}<p class="t">{text}</p></page-call-detail-transcript-quote>\n'


def _pages_df(spark, items):
    rows = [(path, None, h) for path, h in items]
    return spark.createDataFrame(rows, schemas.CALL_PAGES)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cues_and_previews_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = read_table(spark, folder, "call_pages")
    rows = pages.select("path", "html").collect()
    want_cues = sorted((r.path, i, *c) for r in rows for i, c in enumerate(brute.cues(r.html)))
    got_cues = sorted(tuple(x)[0:1] + tuple(x)[2:] for x in P.extract_cues(pages).collect())
    assert got_cues == want_cues
    want_prev = sorted(
        (r.path, i, *c) for r in rows if brute.payload(r.html) is not None for i, c in enumerate(brute.previews(r.html))
    )
    got_prev = sorted(tuple(x)[0:1] + tuple(x)[2:] for x in P.transcript_preview(pages).collect())
    assert got_prev == want_prev
    assert P.extract_call_metadata(pages).count() == sum(brute.payload(r.html) is not None for r in rows)


def test_metadata_fields_and_defaults(spark):
    call = {"id": "123", "title": "Plano & metas", "started_at": "2021-09-16T23:30:00-03:00",
            "recording": None, "speakers": [{"id": 7, "name": "Ana"}, {"id": 8, "name": "Rui", "is_host": True}],
            "universalShareable": None}
    pages = _pages_df(spark, [
        ("downloads/2021-09-16 - 123/x.html", _page(call, {"first_name": "Ana", "last_name": None, "email": "a@b@c"}, [])),
        ("downloads/2021-09-16 - 124/y.html", "<html>login</html>"),
        ("downloads/2021-09-16 - 125/z.html", '<div data-page="{&quot;props&quot;: {"></div>'),
    ])
    meta = P.extract_call_metadata(pages).collect()
    assert len(meta) == 1
    m = meta[0]
    assert (m.call_id, m.title, m.host_name, m.highlight_count, m.shared_with_attendees, m.speaker_count) == (
        123, "Plano & metas", "Ana", 0, False, 2)
    assert m.duration_seconds is None and m.share_url is None
    fields = P.derive_call_fields(P.extract_call_metadata(pages)).collect()[0]
    assert (fields.date_formatted, fields.date_display, fields.duration, fields.company_domain) == (
        "2021-09-16", "Sep 16, 2021", "0 mins", "b")
    roster = P.extract_page_participants(pages).orderBy("position").collect()
    assert [(r.speaker_id, r.name, r.is_host) for r in roster] == [("7", "Ana", False), ("8", "Rui", True)]


def test_entity_in_attribute_decodes_once(spark):
    page = '<div data-page="{&quot;props&quot;: {&quot;call&quot;: {&quot;id&quot;: 5, &quot;title&quot;: &quot;A &amp;quot; B&quot;}}}"></div>'
    pages = _pages_df(spark, [("downloads/2025-01-01 - 5/p.html", page)])
    assert P.extract_call_metadata(pages).collect()[0].title == "A &quot; B"


def test_cue_cleaning_and_missing_cite(spark):
    cues = [_cue("c1", "Ana", "<b>A</b>&amp;B"), _cue("c2", None, "sem nome"), _cue("c3", "Rui", "oi")]
    cues += [_cue(f"d{i}", "Ana", f"t{i}") for i in range(10)]
    page = _page({"id": 1, "title": "t"}, {"first_name": "Ana", "last_name": "Lima"}, cues)
    pages = _pages_df(spark, [("downloads/2025-01-01 - 1/p.html", page)])
    got = [(r.cue_id, r.speaker_name, r.text) for r in P.extract_cues(pages).orderBy("cue_pos").collect()]
    assert got[0] == ("c1", "Ana", "AB")
    assert got[1] == ("c2", "Rui", "oi")
    prev = P.transcript_preview(pages).orderBy("preview_pos").collect()
    assert len(prev) == 10 and prev[0].text == "A&amp;B"
    digest = P.call_digest(pages).collect()[0]
    assert digest.previews[0] == "[c1] A&amp;B..."


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_transcript_operators_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    tr = read_table(spark, folder, "transcripts")
    rows = tr.collect()
    want_stats, want_q, want_text = {}, [], {}
    for r in rows:
        utts = [u.asDict() for u in (r.utterances or []) if u is not None]
        for sp, (ch, ms, n) in brute.speaker_totals(utts).items():
            want_stats[(r.path, sp)] = (ch, ms, n)
        want_q += [(r.path, i, *q) for i, q in enumerate(brute.questions(utts))]
        want_text[r.path] = "\n\n".join(f"Speaker {u['speaker']}: {u['text'] or ''}" for u in utts)
    got_stats = {(x.path, x.speaker): (x.channel, x.total_ms, x.utterance_count) for x in T.speaker_stats(tr).collect()}
    assert got_stats == want_stats
    got_q = sorted((x.path, x.question_order, x.speaker_id, x.question) for x in T.detect_questions(tr).collect())
    assert got_q == sorted(want_q)
    assert {x.path: x.transcript_text for x in T.assemble_transcript(tr).collect()} == want_text


def _transcripts(spark, items):
    rows = [(p, None, None, [dict(speaker=s, channel=c, start=a, end=b, text=t, confidence=0.9) for s, c, a, b, t in u])
            for p, u in items]
    return spark.createDataFrame(rows, schemas.TRANSCRIPTS)


def test_speaker_totals_and_time_lines(spark):
    tr = _transcripts(spark, [("downloads/2025-01-01 - 9/x_speakers.json", [
        ("A", None, 0, 30000, "Bom dia."), ("B", "1", 30000, 45000, "Tudo bem?"), ("A", None, 45000, 105000, "Alta qualidade."),
        ("C", "", 7505000, 7506000, None), ("B", "2", 45000, 44000, "Bom."),
    ])])
    stats = {r.speaker: (r.total_ms, r.utterance_count, r.channel) for r in T.speaker_stats(tr).collect()}
    assert stats == {"A": (90000, 2, None), "B": (14000, 2, "1"), "C": (1000, 1, "")}
    lines = [r.line for r in T.chronological_transcript(tr).orderBy("line_no").collect()]
    assert lines[0] == "[00:00] Speaker A: Bom dia."
    assert lines[1] == "[00:30] Speaker B (Canal 1): Tudo bem?"
    assert lines[2] == "[00:45] Speaker A: Alta qualidade."
    assert lines[3] == "[00:45] Speaker B (Canal 2): Bom."
    assert lines[-1] == "[125:05] Speaker C: "
    qs = [r.question for r in T.detect_questions(tr).orderBy("question_order").collect()]
    assert qs == ["Tudo bem?", "Alta qualidade."]


def test_question_cut_at_150(spark):
    tr = _transcripts(spark, [("downloads/2025-01-01 - 9/x.json", [
        ("A", None, 0, 1, "como " + "a" * 145), ("A", None, 1, 2, "como " + "a" * 146),
    ])])
    qs = [r.question for r in T.detect_questions(tr).orderBy("question_order").collect()]
    assert len(qs[0]) == 150 and len(qs[1]) == 153 and qs[1].endswith("...")


def test_speaker_turns(spark, sf001):
    cues = [_cue("1", "A", "x"), _cue("2", "A", "y"), _cue("3", "B", "z"), _cue("4", "A", "w")]
    pages = _pages_df(spark, [("downloads/2025-01-01 - 1/p.html", _page({"id": 1}, None, cues))])
    got = [(r.speaker_name, r.first_cue_pos, r.cue_count, r.text) for r in T.speaker_turns(pages).orderBy("turn_no").collect()]
    assert got == [("A", 0, 2, "[1] x\n[2] y"), ("B", 2, 1, "[3] z"), ("A", 3, 1, "[4] w")]
    real = read_table(spark, sf001, "call_pages")
    by_path = {}
    for r in P.extract_cues(real).orderBy("path", "cue_pos").collect():
        by_path.setdefault(r.path, []).append((r.cue_id, r.speaker_name, r.text))
    want = sorted((p, i, *t) for p, cs in by_path.items() for i, t in enumerate(brute.turns(cs)))
    have = sorted((r.path, r.turn_no, r.speaker_name, r.first_cue_pos, r.cue_count, r.text) for r in T.speaker_turns(real).collect())
    assert have == want


def test_map_speakers_by_first_appearance(spark):
    path = "downloads/2025-01-01 - 42/x"
    tr = _transcripts(spark, [(path + "_speakers.json", [
        ("B", None, 0, 1, "a"), ("A", None, 1, 2, "b"), ("B", None, 2, 3, "c"), ("C", None, 3, 4, "d")]),
        ("downloads/2025-01-01 - 43/y_speakers.json", [("A", None, 0, 1, "a")]),
    ])
    cues = [_cue("1", "Ana", "x"), _cue("2", "Rui", "y"), _cue("3", "Ana", "z")]
    pages = _pages_df(spark, [
        (path + ".html", _page({"id": 42}, {"first_name": "Rui", "last_name": ""}, cues)),
        ("downloads/2025-01-01 - 43/y.html", _page({"id": 43}, None, [])),
    ])
    got = {(r.speaker, r.name, r.label_rank) for r in S.map_speakers(tr, pages).collect()}
    assert got == {("B", "Ana", 0), ("A", "Rui", 1), ("C", "Speaker C", 2)}
    hosts = {r.speaker_id: r.is_host for r in S.resolve_participants(tr, pages).collect()}
    assert hosts == {"B": False, "A": True, "C": False}
    talk = {r.speaker_id: (r.total_ms, r.share) for r in S.named_talk_time(tr, pages).collect()}
    assert talk["B"] == (2, 0.5)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    tr = read_table(spark, sf001, "transcripts")
    a = sorted(tuple(r) for r in T.speaker_stats(tr).drop("segments").collect())
    b = sorted(tuple(r) for r in T.speaker_stats(tr.repartition(7)).drop("segments").collect())
    assert a == b
    pg = read_table(spark, sf001, "call_pages")
    m1 = sorted(tuple(r) for r in S.map_speakers(tr, pg).collect())
    m2 = sorted(tuple(r) for r in S.map_speakers(tr.repartition(3), pg.repartition(5)).collect())
    assert m1 == m2


def test_unified_documents(spark, sf001):
    docs = jobs.unify_calls(spark, sf001).collect()
    ready = jobs.ready_calls(spark, sf001).count()
    assert len(docs) == ready > 0
    assert all(d.status == "extracted" and d.summary.purpose == d.title for d in docs)
    assert any(len(d.participants) > 0 for d in docs)


def test_question_responses_match_plain_python(spark, sf001):
    tr = read_table(spark, sf001, "transcripts")
    want = []
    for r in tr.collect():
        utts = [(i, u.asDict()) for i, u in enumerate(r.utterances or []) if u is not None]
        ordered = sorted(utts, key=lambda x: (x[1]["start"], x[0]))
        qn = 0
        for k, (pos, u) in enumerate(ordered):
            if not u["text"] or not any(w in u["text"].lower() for w in brute.WORDS):
                continue
            nxt = ordered[k + 1][1] if k + 1 < len(ordered) else None
            gap = nxt["start"] - u["end"] if nxt else None
            who = nxt["speaker"] if nxt and nxt["speaker"] != u["speaker"] and gap <= 10000 else None
            want.append((r.path, qn, pos, who, gap))
            qn += 1
    got = sorted((x.path, x.question_order, x.pos, x.answered_by, x.gap_ms) for x in T.question_responses(tr).collect())
    assert got == sorted(want)


def test_talk_balance(spark):
    path = "downloads/2025-01-01 - 42/x"
    tr = _transcripts(spark, [(path + "_speakers.json", [
        ("A", None, 0, 1000, "a"), ("B", None, 1000, 4000, "b"), ("A", None, 4000, 5000, "c")])])
    cues = [_cue("1", "Ana", "x"), _cue("2", "Rui", "y")]
    pages = _pages_df(spark, [(path + ".html", _page({"id": 42}, {"first_name": "Ana", "last_name": ""}, cues))])
    row = S.talk_balance(tr, pages).collect()[0]
    assert (row.speakers, row.host_ms, row.guest_ms, row.dominant_speaker) == (2, 2000, 3000, "Rui")
    assert row.host_share == 0.4


def test_options_whole_words_time_scale_strict(spark):
    tr = _transcripts(spark, [("downloads/2025-01-01 - 9/x.json", [
        ("A", None, 0, 1750, "Alta qualidade."), ("B", None, 1750, 3500, "Como assim?"), ("A", None, 3500, 5250, "qual é")])])
    plain = [r.question for r in T.detect_questions(tr).collect()]
    words = [r.question for r in T.detect_questions(tr, whole_words=True).collect()]
    assert plain == ["Alta qualidade.", "Como assim?", "qual é"] and words == ["Como assim?", "qual é"]
    scaled = {r.speaker: r.total_ms for r in T.speaker_stats(tr, time_scale=1.75).collect()}
    assert scaled == {"A": 6125, "B": 3063}
    cues = [_cue("c1", None, "sem nome &amp; x"), _cue("c2", "Rui", "caf&eacute;")]
    pages = _pages_df(spark, [("downloads/2025-01-01 - 1/p.html", _page({"id": 1}, None, cues))])
    loose = [(r.cue_id, r.speaker_name, r.text) for r in P.extract_cues(pages).collect()]
    strict = [(r.cue_id, r.speaker_name, r.text) for r in P.extract_cues(pages, strict=True).collect()]
    assert loose == [("c1", "Rui", "caf")]
    assert strict == [("c2", "Rui", "café")]


def test_fanout_and_roster_options(spark, sf001):
    from confab.operators import reports

    calls = read_table(spark, sf001, "calls")
    parts = read_table(spark, sf001, "call_participants")
    topics = read_table(spark, sf001, "call_topics")
    plain = reports.calls_summary(calls, parts, topics, fanout=False).collect()[0]
    e = calls.filter("status = 'extracted'")
    assert plain.total_duration_minutes == e.agg({"duration_minutes": "sum"}).collect()[0][0]
    counts = reports.call_child_counts(calls, parts, topics, fanout=False).collect()
    first = counts[0]
    assert first.participant_count == parts.filter(f"call_id = {first.id}").count()
    by_name = reports.basic_stats(calls, parts, by="name").collect()[0]
    names = parts.join(e.selectExpr("id AS call_id"), "call_id", "left_semi").select("name").distinct().count()
    assert by_name.unique_participants == names


def test_host_from_page_speaker_flags(spark):
    path = "downloads/2025-01-01 - 42/x"
    tr = _transcripts(spark, [(path + "_speakers.json", [("A", None, 0, 1, "a"), ("B", None, 1, 2, "b")])])
    cues = [_cue("1", "Ana", "x"), _cue("2", "Rui", "y")]
    call = {"id": 42, "speakers": [{"id": 1, "name": "Ana", "is_host": False}, {"id": 2, "name": "Rui", "is_host": True}]}
    pages = _pages_df(spark, [(path + ".html", _page(call, {"first_name": "Ana", "last_name": ""}, cues))])
    viewer = {r.name: r.is_host for r in S.resolve_participants(tr, pages).collect()}
    flags = {r.name: r.is_host for r in S.resolve_participants(tr, pages, host_source="speakers").collect()}
    assert viewer == {"Ana": True, "Rui": False} and flags == {"Ana": False, "Rui": True}


@pytest.mark.parametrize("tail", ["", "<p>fim</p>", "<cite>Z</cite><p>fim</p>"])
def test_unclosed_quotes_match_plain_python_and_stay_fast(spark, tail):
    """Made-up broken markup: quotes whose text is never closed."""
    broken = "".join(
        f'<page-call-detail-transcript-quote data-cue-id="c{i}"><cite>X{i % 3}</cite><p>texto {i} sem fim ' for i in range(40)
    )
    good = _cue("g1", "Ana", "ok &amp; certo")
    for html in [good + broken + tail, broken + good + tail]:
        pages = _pages_df(spark, [("downloads/2025-01-01 - 1/p.html", html)])
        got = [(r.cue_id, r.speaker_name, r.text) for r in P.extract_cues(pages).orderBy("cue_pos").collect()]
        assert got == brute.cues(html)
        prev = [(r.cue_id, r.text) for r in P.transcript_preview(
            _pages_df(spark, [("downloads/2025-01-01 - 1/p.html", '<div data-page="{}"></div>' + html)])
        ).orderBy("preview_pos").collect()]
        assert prev == brute.previews(html)
    big = "".join(f'<page-call-detail-transcript-quote data-cue-id="c{i}"><cite>X</cite><p>t {i} ' for i in range(20000))
    expected = 1 if "</p>" in tail else 0  # the first quote's text runs to the only closing tag
    assert P.extract_cues(_pages_df(spark, [("downloads/2025-01-01 - 1/p.html", big + tail)])).count() == expected
