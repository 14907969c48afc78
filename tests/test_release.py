"""Release runs over folders of CSV files."""

import pytest

from honeyflow.operators.privacy import BLANK_RAW_LOG
from honeyflow.plans.corpus import release_csv


def test_files_keep_their_place_columns_and_order(spark, tmp_path):
    # Made-up corpus files with columns of their own.
    source = tmp_path / "in"
    (source / "2025-05-01 +x").mkdir(parents=True)
    lines = [f'10.0.0.{i},"note, with ""quotes"" {i}",HONEYPOT: 10.0.0.{i}' for i in range(50)]
    (source / "2025-05-01 +x" / "a.csv").write_text("src_ip,note,raw_log\n" + "\n".join(lines) + "\n10.9.9.9\n1,2,3,4\n")
    (source / "b.csv").write_text("label,dst_port\nnormal,22\n")
    before = {p.relative_to(source): p.read_text() for p in source.rglob("*.csv")}
    rows = release_csv(spark, str(source), str(tmp_path / "out"))
    assert {p.relative_to(tmp_path / "out") for p in (tmp_path / "out").rglob("*") if p.is_file() and p.name[0] != "."} == set(before)
    assert {p: (source / p).read_text() for p in before} == before
    assert (tmp_path / "out" / "b.csv").read_text() == before[next(p for p in before if p.name == "b.csv")]
    released = (tmp_path / "out" / "2025-05-01 +x" / "a.csv").read_text().splitlines()
    assert released[0] == "src_ip,note,raw_log" and len(released) == 52
    assert [line.split(",", 1)[1] for line in released[1:51]] == [f'"note, with ""quotes"" {i}",{BLANK_RAW_LOG}' for i in range(50)]
    assert released[51].endswith(f",,{BLANK_RAW_LOG}") and "10." not in "".join(line.split(",")[0] for line in released)
    assert {r.source_file for r in rows.select("source_file").distinct().collect()} == {"2025-05-01 +x/a.csv", "b.csv"}
    with pytest.raises(FileExistsError):
        release_csv(spark, str(source), str(source))
