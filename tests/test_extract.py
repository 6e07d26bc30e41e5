import csv
from datetime import date

from tests.support import assert_rows_equal
from tieout.functions.conversions import digits_as_int
from tieout.jobs.extract import ExtractFormat, validate_extract

# Synthetic test data with deliberately malformed records.
EXTRACT = '''id,paid_on,batch,note
1,2025-01-31,007,"two
lines, ""quoted"""
2,,"",
3,2025-02-30,1,
3, 2025-01-31,-1,
4,2025-01-31,1
x,2025-01-31,1,
5,2025-01-31,1,
5,2025-01-31,1,
'''


def test_every_record_is_either_compared_or_quarantined(table, tmp_path):
    (tmp_path / "extract.csv").write_text(EXTRACT)
    extract_format = ExtractFormat(
        "id bigint, paid_on date, batch int, note string",
        parsers={"batch": digits_as_int},
    )
    paid_on = date(2025, 1, 31)
    loaded_df = table(
        [(1, paid_on, 7), (2, None, None), (3, None, 1), (5, paid_on, 1)],
        "id bigint, paid_on date, batch int",
    )

    result_df = validate_extract(
        f"{tmp_path}/extract.csv",
        extract_format,
        loaded_df,
        ["id"],
        ["paid_on", "batch"],
        f"{tmp_path}/bad",
    )
    assert_rows_equal(
        result_df, [(3, 2, 0, 1), (4, 1, 0, 0), (None, 1, 0, 0), (5, 0, 1, 0)]
    )
    quarantined_records = [
        row
        for part_file in (tmp_path / "bad").glob("*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert_rows_equal(
        [
            (record["id"], record["paid_on"], record["reject_reason"])
            for record in quarantined_records
        ],
        [
            ("3", "2025-02-30", "invalid paid_on"),
            ("3", " 2025-01-31", "invalid paid_on; invalid batch"),
            ("4", "2025-01-31", "wrong number of fields"),
            ("x", "2025-01-31", "invalid id"),
        ],
    )
