"""CSV exports: headers, absent columns, numbering and texts that CSV has to quote."""

import pytest

from servicelens.sources.exports import load_csv_export

# Made-up exports of a ticket system.
FIRST = '''Ticket Subject,Ticket-Priority,Agent Id,Ticket Description
" Late, parcel ",High,7,"He said ""now"" \\ or
never"
Refund,N/A,,""
'''
SECOND = "Ticket Subject,Ticket-Priority,Agent Id,Ticket Description\nLogin,low,12,x\n"


def test_rows_are_numbered_by_file_and_place(spark, tmp_path):
    (tmp_path / "a.csv").write_text(FIRST)
    (tmp_path / "b.csv").write_text(SECOND)
    (tmp_path / "c.csv").write_text(SECOND + "Again,low,12,y\n" * 500)
    rows = load_csv_export(spark, str(tmp_path)).orderBy("ticket_id").collect()
    assert [r.ticket_id for r in rows] == list(range(1, 505))
    assert [r.sub_issue for r in rows[:5]] == [" Late, parcel ", "Refund", "Login", "Login", "Again"]
    assert rows[0].ticket_text == 'He said "now" \\ or\nnever' and rows[1].ticket_text is None
    assert [r.agent_name for r in rows[:3]] == ["Agent_7", None, "Agent_12"]
    assert rows[1].priority == "N/A" and all(r.language is None and r.status is None for r in rows)


def test_own_ids_are_kept(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Ticket ID,Agent Name\n40,Ann\nnone,\n")
    rows = load_csv_export(spark, str(tmp_path / "a.csv")).collect()
    assert [(r.ticket_id, r.agent_name) for r in rows] == [(40, "Ann"), (None, None)]


def test_files_with_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Ticket Status,Agent Id\nopen,1\n")
    (tmp_path / "b.csv").write_text("Agent Id,Ticket Status\n1,open\n")
    with pytest.raises(Exception, match="header"):
        load_csv_export(spark, str(tmp_path)).collect()


def test_an_absent_export_is_an_error(spark, tmp_path):
    for path in (tmp_path / "none", tmp_path):
        with pytest.raises(FileNotFoundError, match="no ticket export"):
            load_csv_export(spark, str(path))
