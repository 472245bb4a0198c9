"""Parsing landed season files from text lines: binding by header name, quoting, quarantine."""

from downfield.sources import landing

LINES = "file_name string, line_no long, line string"


def _lines(spark):
    rows = [
        # 2019 header lists play_type before play_id and carries a stale season column.
        ("landing/b00/play_by_play_2019.csv", 1, "play_type,play_id,season,desc,down,ydstogo,game_id"),
        ("landing/b00/play_by_play_2019.csv", 2, 'pass,7,1900,"a ""b"", c",1.0,NA,G1'),
        ("landing/b00/play_by_play_2019.csv", 3, "run,8,1900,,3.0,,G1"),
        ("landing/b00/play_by_play_2019.csv", 4, 'run,9,1900,"cut short'),
        ("landing/b00/play_by_play_2019.csv", 5, "run,10,1900"),
        ("landing/b00/play_by_play_2019.csv", 6, ""),
        # 2020 header has a different order and an unknown column.
        ("landing/b00/play_by_play_2020.csv", 1, "game_id,wp,play_id,play_type"),
        ("landing/b00/play_by_play_2020.csv", 2, "G2,0.25,1,punt"),
        ("landing/b00/play_by_play_2015.csv", 1, "game_id,play_id"),
        ("landing/b00/extra.csv", 1, "team,coach_note"),
        ("landing/b00/extra.csv", 2, 'AVN,"film, week 3"'),
        ("landing/b00/notes.txt", 1, "notes"),
    ]
    return spark.createDataFrame(rows, LINES)


def test_fields_bind_by_name_and_unquote(spark):
    parsed = {(r.source_file[-8:-4], r.line_no): r for r in landing.parse_season_lines(_lines(spark)).collect()}
    assert set(parsed) == {("2019", 2), ("2019", 3), ("2020", 2)}
    a = parsed[("2019", 2)]
    assert (a.play_type, a.play_id, a.season, a.desc, a.down, a.ydstogo, a.game_id) == (
        "pass", 7, 2019, 'a "b", c', 1, None, "G1")
    b = parsed[("2019", 3)]
    assert b.desc is None and b.down == 3 and b.wp is None
    c = parsed[("2020", 2)]
    assert (c.game_id, c.wp, c.play_id, c.play_type, c.season, c.down) == ("G2", 0.25, 1, "punt", 2020, None)


def test_quarantine_covers_the_other_lines(spark):
    q = {r.line_no: r.reason for r in landing.quarantine(_lines(spark)).collect()}
    assert q == {4: "unterminated quote", 5: "field count 3 differs from header count 7", 6: "empty line"}


def test_skipped_files_with_reason(spark):
    s = {r.file_name.split("/")[-1]: (r.reason, r.lines) for r in landing.skipped_files(_lines(spark)).collect()}
    assert s == {
        "play_by_play_2015.csv": ("no_data_rows", 1),
        "extra.csv": ("no_season_in_name", 2),
        "notes.txt": ("not_csv", 1),
    }


def test_header_check(spark):
    h = {r.season: r for r in landing.header_check(_lines(spark)).collect()}
    assert h[2020].extra == ["wp"] and h[2019].extra == []
    assert "season_type" in h[2019].missing and "play_type" not in h[2019].missing
    assert h[2019].columns == 7
