"""Small synthetic test tables sampled from pools of edge-case values.

The pools are deliberately small so that nulls, ties, name collisions, conflicts and duplicates occur together.
"""

import datetime as dt
import random

from blendrank.football import LABELS, STARTER_SLOTS, STATS
from tests import builders as b

PLAYER_IDENTITIES = [
    ("D.J. Quorvane", "Buf", "QB"),
    ("DJ Quorvane", "Buf", "QB"),
    ("D.J. Quorvane", "BUF", "QB"),
    ("dj quorvane", "Min", "WR"),
    ("Rae Birch", "SF", "RB"),
    ("Rae Birch", None, "RB"),
    ("Rae Birch ", "SF", None),
    ("A.J. O'Dan Jr.", "Min", "WR"),
    ("Zoë Añez", "KC", "TE"),
    ("Zoe\u0308 An\u0303ez", "KC", "WR, RB"),
    ("🔥 Boost", "", ""),
    ("Ｗide Name", "KC", "WR"),
    ("Kit Elm", "KC", "K"),
    ("", "SF", "WR"),
    (".", "SF", "WR"),
    (None, "SF", "WR"),
    (None, None, None),
]
VALID_NUMBER_STRINGS = [
    "0",
    "-0",
    "1",
    "1.0",
    " 2.5 ",
    "\u00a07.\u2003",
    "+3.5",
    ".5",
    "-4",
    "11",
    "12.1",
    "100",
    "180.0",
    "1450.5",
]
INVALID_NUMBER_STRINGS = [
    None,
    None,
    "",
    " ",
    "--",
    "1,200.5",
    "NaN",
    "1e3",
    "7½",
    "1d",
    "٣",
    "1.2.3",
    "+",
    ".",
    "5\x00",
]
DAYS = [1, 2, 3, 4, 6, 11, 12, 19, 20]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(valid_rate: float) -> str | None:
        return rng.choice(
            VALID_NUMBER_STRINGS
            if rng.random() < valid_rate
            else INVALID_NUMBER_STRINGS
        )

    def sample_timing() -> dict:
        return {
            "on": rng.choice(DAYS),
            "minute": rng.choice([0, 0, 10, 30, 60, 60.01, 95, 1000]),
            "delay_hours": rng.choice([0] * 12 + [1, 1.001, 50]),
        }

    def sample_players(n: int) -> list[tuple]:
        return rng.choices(PLAYER_IDENTITIES, k=n)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), len(rows) + len(rows) // 8
        )

    labels = [*LABELS.values(), "Tackles", "ints"]
    players_with_lines = [
        name for name, _, _ in sample_players(700) if name != "Kit Elm"
    ]
    lines = [
        b.line(name, rng.choice(labels), sample_value(0.85), **sample_timing())
        for name in players_with_lines
    ]
    lines += [
        b.line(name, "Ints", "4.5", **sample_timing())
        for name in ("Ray Birch", "RAE BIRCH", "Only Lines", "x")
    ]
    adp = [
        b.adp_row(
            name, sample_value(0.8), team=team, position=position, **sample_timing()
        )
        | {
            "page_no": rng.choice([-1, 0, 1, 2, 3, 4, 5000]),
            "row_no": rng.choice([-1, 0, 1, 2, 49, 50]),
        }
        for name, team, position in sample_players(220)
    ]
    baseline = [
        b.make_baseline_row(
            name,
            {stat: sample_value(0.97) for stat in STATS},
            team=team,
            position=position,
            **sample_timing(),
        )
        | ({rng.choice(STATS): None} if rng.random() < 0.25 else {})
        for name, team, position in sample_players(260)
    ]
    # The latest date in both lists contains only invalid rows.
    adp.append(b.adp_row("Rae Birch", "--", on=25))
    baseline.append(
        b.make_baseline_row("Rae Birch", {"ints": "--", "rec_yards": "5"}, on=25)
    )

    update_times = [
        None,
        dt.datetime(2025, 8, 1),
        dt.datetime(2025, 8, 20),
        dt.datetime(2025, 8, 27),
    ]
    roster = [
        b.make_roster_entry(
            name,
            rng.choice([None, "", *(f"ID-{i}" for i in range(14))]),
            team and team.upper(),
            position,
        )
        | {
            "status": rng.choice(["ACT", "RET", None]),
            "updated_at": rng.choice(update_times),
        }
        | {"bio": rng.choice([None, "", 'said "hi",\r\nthen \\ left\\'])}
        for name, team, position in sample_players(26)
    ]
    results = [
        {
            "result_id": i,
            "player": name,
            "team": team,
            "position": position,
            "games": 17,
        }
        | {
            stat: None if rng.random() < 0.02 else rng.randrange(-2, 200)
            for stat in STATS
        }
        for i, (name, team, position) in enumerate(sample_players(30))
    ]
    rules = [
        {"league_id": i, "league_name": f"League {i}", "teams": teams}
        | {slots: rng.randrange(0, 3) for slots in STARTER_SLOTS.values()}
        | {f"w_{stat}": rng.choice([-2.0, 0.0, 0.04, 0.5, 6.0]) for stat in STATS}
        for i, teams in enumerate([1, 2, -3, 2_000_000_000])
    ]

    cards = (
        b.card("Player 1", "Over 7.5", "Under 8.5")
        + b.card(None, "Over 1")
        + b.card("Player 2", "Over")
    )
    pages_by_source = {
        "lines": [
            None,
            "",
            "<h1>Busy",
            cards,
            b.card("Player 1", "\u00a0Over\u00a09.5") + b.card("Player 3", "O --"),
        ],
        "adp": [
            None,
            "<h1>Busy",
            b.render_adp_page(49),
            b.render_adp_page(),
            b.render_adp_page(51),
            b.render_adp_page().replace(">3.5<", ">--<"),
        ],
        "baseline": [
            None,
            b.render_baseline_page(),
            b.render_baseline_page().replace(">7<", "><", 1),
            b.render_adp_page(1) + b.render_baseline_page(),
        ],
        "news": [None, cards],
    }
    captures = [
        b.make_capture(
            source,
            html,
            page_key=rng.choice(labels) if source == "lines" else None,
            **sample_timing(),
        )
        | {"page_no": rng.choice([0, 1, 1, 2, 4]), "date": b.day(rng.choice([20, 28]))}
        for source, pages in pages_by_source.items()
        for html in pages * (6 if source == "lines" else 2)
    ]
    html_lists = [
        None,
        "",
        "<ul><li><a>A &amp; B</a><li>plain<li><A>C<br>D</ul><li>none",
        "<!--<li><a>x--><li><b><a> E</b>F",
    ]
    return {
        "prop_lines": add_duplicates(lines),
        "adp_raw": add_duplicates(adp),
        "baseline_raw": add_duplicates(baseline),
        "players": add_duplicates(roster),
        "page_captures": add_duplicates(captures),
        "season_results": results,
        "league_rules": rules,
        "pages": [
            {"page_id": i, "url": None, "html": html}
            for i, html in enumerate(html_lists)
        ],
    }
