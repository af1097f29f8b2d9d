import random
from pathlib import Path

import pytest

from claimtrail.plans.loads import import_order_export
from claimtrail.sources.inputs import Sources
from claimtrail.sources.schemas import ORDER_FEED
from claimtrail.sources.text_exports import write_export
from tests.support import moment, record, collect_sorted_rows, read_output_table

# Synthetic values that are often corrupted in a CSV round trip.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "\\N",
    "null",
    "007",
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\t",
    "#note",
    "\N{BYTE ORDER MARK}marked",
    "señor 😀",
    "\x00",
    "\N{LINE SEPARATOR}",
    '",\n"',
]


def format_export_line(**values: str) -> str:
    return ",".join(values.get(name, "") for name in ORDER_FEED.names)


def write_raw_export(
    export_dir: Path, *lines: str, line_end: str = "\n", name: str = "orders.csv"
) -> str:
    export_dir.mkdir(exist_ok=True)
    (export_dir / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(export_dir)


def test_csv_round_trip_preserves_all_values(spark, make_sources, tmp_path, output_dir):
    rng = random.Random(4)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("a ,\"\\\n\r\t'é", k=rng.randrange(7))) for _ in range(600)
    ]
    timestamps = [
        None,
        moment("2025-03-09 02:30:00.000001"),
        moment("1500-01-01"),
        moment("9999-12-31 23:59:59.999999"),
    ]
    records = [
        record(
            key,
            text,
            clinical_notes=text,
            source_file=text,
            updated_ts=rng.choice(timestamps),
        )
        for key, text in enumerate(texts)
    ]
    feed_df = Sources(spark, make_sources(order_feed=records + records[:5])).order_feed
    write_export(feed_df, str(tmp_path / "export"), records_per_file=200)
    assert collect_sorted_rows(
        import_order_export(spark, str(tmp_path / "export"), output_dir)
    ) == collect_sorted_rows(feed_df)
    assert read_output_table(spark, output_dir, "unparsable_orders").isEmpty()


def test_unparsable_records_are_quarantined(spark, tmp_path, output_dir):
    # Intentionally malformed records.
    corrupt_lines = [
        format_export_line(record_id="two"),
        format_export_line(record_id="3", auth_ts="soon"),
        "4,short",
    ]
    export_dir = write_raw_export(
        tmp_path / "export",
        ",".join(ORDER_FEED.names),
        *corrupt_lines,
        format_export_line(record_id="1")
    )
    assert collect_sorted_rows(
        import_order_export(spark, export_dir, output_dir), "record_id"
    ) == [(1,)]
    quarantined_rows = collect_sorted_rows(
        read_output_table(spark, output_dir, "unparsable_orders")
    )
    assert quarantined_rows == sorted(("orders.csv", line) for line in corrupt_lines)


def test_reads_crlf_line_endings(spark, tmp_path, output_dir):
    header = "\N{BYTE ORDER MARK}" + ",".join(ORDER_FEED.names)
    data_line = format_export_line(record_id="1", mrn='"a\r\nb"', source_file="last")
    export_dir = write_raw_export(
        tmp_path / "export", header, data_line, line_end="\r\n"
    )
    imported_df = import_order_export(spark, export_dir, output_dir)
    assert collect_sorted_rows(imported_df, "record_id", "mrn", "source_file") == [
        (1, "a\r\nb", "last")
    ]


def test_reads_mixed_line_endings_across_and_within_files(spark, tmp_path, output_dir):
    header = ",".join(ORDER_FEED.names)
    export_dir = tmp_path / "order_feed.csv"
    write_raw_export(
        export_dir,
        header,
        format_export_line(record_id="1", source_file="x"),
        name="windows.csv",
        line_end="\r\n",
    )
    mixed_lines = [
        format_export_line(record_id="2", source_file="x") + "\r",
        "",
        format_export_line(record_id="3") + "\r",
    ]
    write_raw_export(
        export_dir,
        header,
        *mixed_lines,
        format_export_line(record_id="4", mrn='5" wheel', source_file='"y\r"')
    )
    expected = [(1, None, "x"), (2, None, "x"), (3, None, None), (4, '5" wheel', "y\r")]
    for df in (
        import_order_export(spark, str(export_dir), output_dir),
        Sources(spark, str(tmp_path)).order_feed,
    ):
        assert collect_sorted_rows(df, "record_id", "mrn", "source_file") == expected


def test_unclosed_quote_invalidates_only_affected_record(spark, tmp_path, output_dir):
    # Intentionally malformed record.
    corrupt_line = format_export_line(record_id="0", clinical_notes='"never closed')
    notes = {"plain": "plain", '"a, b"': "a, b", '""': "", '"two\nlines"': "two\nlines"}
    valid_lines = [
        format_export_line(record_id=str(key), clinical_notes=note)
        for key, note in enumerate(list(notes) * 25)
    ]
    export_dir = write_raw_export(
        tmp_path / "order_feed.csv",
        ",".join(ORDER_FEED.names),
        corrupt_line,
        *valid_lines,
        corrupt_line
    )
    imported_df = import_order_export(spark, export_dir, output_dir)
    assert collect_sorted_rows(imported_df, "record_id", "clinical_notes") == list(
        enumerate(list(notes.values()) * 25)
    )
    assert (
        collect_sorted_rows(
            read_output_table(spark, output_dir, "unparsable_orders"), "raw_record"
        )
        == [(corrupt_line,)] * 2
    )
    with pytest.raises(Exception, match="unparsable record in orders.csv"):
        Sources(spark, str(tmp_path)).order_feed.count()


def test_rejects_file_with_mismatched_header(spark, tmp_path, output_dir):
    export_dir = write_raw_export(
        tmp_path / "export",
        ",".join(reversed(ORDER_FEED.names)),
        format_export_line(record_id="1"),
    )
    with pytest.raises(Exception, match="header"):
        import_order_export(spark, export_dir, output_dir)
