from panelrisk.jobs.exports import load_exports
from panelrisk.sources.tables import read_table, table_path, write_table
from tests.comparison import assert_rows_equal
from tests.rows import at, table


def test_unparseable_timestamps_become_null_and_are_reported(spark, tmp_path):
    # The malformed timestamps are synthetic. The first timestamp falls in New York's DST gap.
    expected = {
        "03/10/2024 02:30 AM": at("03-10 02:30"),
        " 03/31/2024 07:07 PM": at("03-31 19:07"),
    }
    expected["05 Apr 2024"] = at("04-05")
    expected |= dict.fromkeys(
        [
            "02/30/2024 01:00 AM",
            "3/5/24 7:07 pm",
            "03/05/2024 13:07 PM",
            "pending",
            "",
            None,
        ]
    )
    export = table(
        spark,
        "note string, occurred_at string",
        *[(text, text) for text in expected] * 2
    )
    write_table(export, table_path(tmp_path / "exports", "incidents"))

    report = load_exports(
        spark,
        tmp_path / "exports",
        tmp_path,
        {"incidents": ["MM/dd/yyyy hh:mm a", "dd MMM yyyy"]},
    )
    assert_rows_equal(read_table(spark, tmp_path, "incidents"), [*expected.items()] * 2)
    assert_rows_equal(
        report.drop("table_name", "column_name"),
        [
            ("2024-03", 4, at("03-10 02:30"), at("03-31 19:07")),
            ("2024-04", 2, at("04-05"), at("04-05")),
            ("unreadable", 12, None, None),
        ],
    )
