"""Line ends at the edge of fields, lines and files."""

from pyspark.sql import functions as F

from spokewise.functions.coordinates import coordinate_is_valid, parse_coordinate
from spokewise.functions.dates import parse_order_date
from spokewise.functions.numbers import parse_integer, parse_price
from spokewise.sources.exports import export_lines, read_export_folder, read_export_lines


def test_fields_ending_in_a_line_end_are_invalid(spark):
    # Payload fields made up for the test.
    rows = [(n + end, d + end) for n, d in [("3", "2021-01-02"), ("4", "1/2/2021"), ("5", "2021-01-02 03:04:05")] for end in ("", "\r", "\n", "\r\n")]
    number, date = F.col("number"), F.col("date")
    found = spark.createDataFrame(rows, "number string, date string").select(
        "number", parse_integer(number), parse_price(number), parse_coordinate(number), parse_order_date(date), coordinate_is_valid(number)
    )
    for text, *values, valid in found.collect():
        assert all((v is None) == (text[-1] in "\r\n") for v in values) and valid == (text[-1] not in "\r\n"), (text, values)


def test_one_carriage_return_goes_with_a_line_feed(spark, tmp_path):
    # Deliberately odd exports, made up for the test.
    files = {
        "a.csv": b"head\r\nx\r\r\ny\r\nlast\r",
        "b.csv": b"\xef\xbb\xbfhead\nx\r\nlast\r",
        "c.csv": b"\xef\xbb\xbfhead\nx\r\nlast\r\n",
        "d.csv": b"head\r\nlast\r\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = sorted(
        [("a", 2, "x\r"), ("a", 3, "y"), ("a", 4, "last\r"), ("b", 2, "x"), ("b", 3, "last\r"), ("c", 2, "x"), ("c", 3, "last"), ("d", 2, "last\r")]
    )
    for lines in (export_lines(read_export_folder(spark, str(tmp_path))), read_export_lines(spark, str(tmp_path))):
        assert sorted((r["topic"], r["line_number"], r["line"]) for r in lines.collect()) == expected
