"""Made-up landed pages for the tests, in the layouts the extractors read.

Names, codes and numbers are invented for the tests.
"""

from __future__ import annotations

import json


def home_page(options: list[tuple[str, str]], extra_select: bool = True) -> str:
    opts = "".join(f'<option value="{v}">{t}</option>' for v, t in options)
    other = '<select class="hm-select" name="round"><option value="1">Giornata 1</option></select>' if extra_select else ""
    return (f'<html><head><title>x</title></head><body><div class="hm-top">{other}'
            f'<select class="hm-select" name="season">{opts}</select></div><img src="/logo.png"></body></html>')


def price_row(role: str, href: str, name: str, team: str, initial: str, current: str) -> str:
    return (f'<tr class="player-row"><td><span class="role" data-value="{role}">{role.upper()}</span></td>'
            f'<th class="player-name"><a class="player-name player-link" href="{href}">{name}</a></th>'
            f'<td class="player-team">{team}</td><td class="player-classic-initial-price">{initial}</td>'
            f'<td class="player-classic-current-price">{current}</td></tr>')


def price_page(rows: list[str]) -> str:
    return f'<html><head><title>L</title></head><body><table><tbody>{"".join(rows)}</tbody></table></body></html>'


COUNTER_ORDER = ["Gol segnati", "Gol subiti", "Autoreti", "Rigori segnati", "Rigori sbagliati", "Rigori parati",
                 "Assist"]


def grade_row(role: str, code: int | None, name: str, pills: list[tuple[str, str]], counters: dict[str, int] | None = None,
              yellow: bool = False, red: bool = False, sub_in: bool = False, sub_out: bool = False) -> str:
    href = f"https://example.test/squadre/x/p/{code}/2023-24" if code is not None else "https://example.test/x/"
    icons = ""
    if sub_in:
        icons += '<img alt="Icona subentrato" src="/i/in.svg">'
    if sub_out:
        icons += '<img alt="Icona sostituito" src="/i/out.svg">'
    pill_html = "".join(
        f'<div class="pill"><span class="player-grade" data-value="{g}">{g}</span>'
        f'<span class="player-fanta-grade" data-value="{f}">{f}</span></div>' for g, f in pills)
    cards = ('<span class="yellow-card"></span>' if yellow else "") + ('<span class="red-card"></span>' if red else "")
    counters = counters or {}
    spans = "".join(f'<span title="{t}" data-value="{counters.get(t, 0)}">{counters.get(t, 0)}</span>'
                    for t in COUNTER_ORDER)
    extra = '<div class="extra" data-rating="55" data-tip="ultimi voti 5,5 / 6"></div>'
    return (f'<tr><td><span class="role" data-value="{role}"></span>'
            f'<a class="player-name player-link" href="{href}"> {name} </a>{icons}</td>'
            f'<td>{pill_html}{cards}</td><td>{spans}{extra}</td></tr>')


def grades_page(teams: list[tuple[str, list[str]]]) -> str:
    blocks = "".join(
        f'<li class="team-table"><table><thead><tr><th><a class="team-name team-link " href="/t">'
        f'<meta itemprop="name" content="team">{team}</a></th><th>FC</th></tr></thead>'
        f'<tbody>{"".join(rows)}</tbody></table></li>'
        for team, rows in teams)
    return (f'<html><head><title>Voti</title><table><tr><td>menu</td></tr></table></head>'
            f'<body><ul class="grades">{blocks}</ul></body></html>')


def season_json(days: list[tuple[int, str, str]]) -> str:
    return json.dumps({"success": True, "data": [
        {"id_category": c, "description": d, "category_status": s} for c, d, s in days]})


def match_entry(match_id: int, status: int = 2, **over) -> dict:
    entry = {
        "match_id": match_id, "match_status": status, "date_time": "2022-08-13T23:30:00Z", "match_hm": "18:30:00",
        "minutes_played": "98'53",
        "home_team_short_name": "AAA", "home_team_name": "ALFA TEAM", "home_goal": 2, "home_penalty_goal": 0,
        "home_schema": "3 - 4 - 1 - 2", "home_coach_id": 11, "home_coach_name": "GIAN PIERO",
        "home_coach_surname": "D'AVERSA",
        "away_team_short_name": "BBB", "away_team_name": "BETA", "away_goal": 1, "away_penalty_goal": 1,
        "away_schema": "4-3-3", "away_coach_id": 12, "away_coach_name": "LUCA", "away_coach_surname": "ROSSINI",
        "venue_name": "somewhere",
    }
    entry.update(over)
    return entry


def landed(spark, rows: list[dict]):
    """A landed-pages DataFrame from dicts (missing context columns are NULL)."""
    cols = ["page_id", "feed", "season_code", "season_id", "match_day_id", "load_ts", "ingest_seq", "body"]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ("page_id bigint, feed string, season_code bigint, season_id string, match_day_id string, "
              "load_ts timestamp_ntz, ingest_seq bigint, body string")
    return spark.createDataFrame(data, schema)
