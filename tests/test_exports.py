"""Import of export files that the test writes."""

from datetime import datetime

from wattlens.operators.minutes import MEASURES
from wattlens.plans.exports import import_meter_exports
from wattlens.sources.text import RAW_TEXT_COLUMNS


def test_import_of_export_files(spark, tmp_path):
    folder = tmp_path / "files" / "meter_id=em1 "
    folder.mkdir(parents=True)
    lines = [
        ";".join(RAW_TEXT_COLUMNS),
        "1/2/2007;0:00:00;2.0;0.1;240;8;0;1;2",
        "1/2/2007;0:00:00;2.0;0.1;240;8;0;1;2",
        "1/2/2007;0:01:00;?;;NaN;1,406; 1e1 ;err;Infinity",
        "1/2/2007;0:02:00;4.0",
        "31/2/2007;0:00:00;2.0;0.1;240;8;0;1;2",
        "1/2/2007;0:03:00;2.0;0.1;240;8;0;1;2;",
        "",
    ]
    (folder / "a.csv").write_text("\n".join(lines) + "\n")
    got = import_meter_exports(spark, str(tmp_path / "files"), str(tmp_path / "out"))
    first = ("EM1", datetime(2007, 2, 1), 2.0, 0.1, 240.0, 8.0, 0.0, 1.0, 2.0)
    assert got.columns == ["meter_id", "reading_time", *MEASURES]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([first, first, ("EM1", datetime(2007, 2, 1, 0, 1), None, None, None, None, 10.0, None, None), ("EM1", datetime(2007, 2, 1, 0, 2), 4.0, *[None] * 6)], key=str)
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).collect()
    assert sorted((r.line, r.reason) for r in rejected) == sorted([("", "invalid time"), (lines[5], "invalid time"), (lines[6], "too many fields")])
    assert all(r.source_file.endswith("a.csv") for r in rejected)
    hourly = spark.read.parquet(str(tmp_path / "out" / "hourly_means")).collect()
    assert [(r.meter_id, r.global_active_power, r.sub_metering_1) for r in hourly] == [("EM1", 8 / 3, 20 / 3)]
