import random

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from claimtrail.sources.text_exports import read_export
from claimtrail.sources.text_sections import read_sections
from tests.support import collect_sorted_rows

SCHEMA = StructType([StructField(name, StringType()) for name in ("a", "b")])
LONG_VALUE = "a line of one value\n" * 600


@pytest.fixture(autouse=True)
def small_blocks(configure):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})


def test_groups_lines_only_within_potential_quoted_fields(spark, tmp_path):
    sections = [
        "a,b",
        '1,"two\r\n""lines"""\r',
        f'2,"{LONG_VALUE}"',
        '3,"ends,"',
        "4,x",
        '5,"unclosed',
        *["6,y"] * 3000,
    ]
    (tmp_path / "large.csv").write_bytes("\n".join(sections).encode())
    actual = collect_sorted_rows(
        read_sections(spark.read, str(tmp_path), whole_file_bytes=100),
        "value",
        "starts_file",
    )
    assert actual == sorted((section, section == "a,b") for section in sections)


def test_block_and_whole_file_reads_return_same_records_and_rejects(spark, tmp_path):
    # Generate synthetic malformed exports.
    rng = random.Random(1)
    fragments = ["x", "é", ",", '"', '""', ',"', '",', "\n", "\r\n", '"\n', "\nx,y\n"]
    for name, size in (("small", 20), ("large", 8000), ("larger", 12000)):
        malformed_text = "".join(rng.choices(fragments, k=size))
        (tmp_path / f"{name}.csv").write_bytes(
            f'\ufeff"a",b\r\n{malformed_text}'.encode()
        )
    whole_file_result, block_result = (
        list(map(collect_sorted_rows, read_export(spark, str(tmp_path), SCHEMA, size)))
        for size in (1 << 20, 200)
    )
    assert block_result == whole_file_result and min(map(len, whole_file_result)) > 1000
    assert sum("\n" in (b or "") for _, b in whole_file_result[0]) > 50


def test_block_read_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "large.csv").write_text("b,a\n" + "a,b\n" * 100)
    with pytest.raises(Exception, match="declared columns in large.csv"):
        read_export(spark, str(tmp_path), SCHEMA, whole_file_bytes=100)
