"""Tests for reading CSV directories. All file contents, including malformed records, are synthetic."""

import csv
import io
import os
import random
import re

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tonewatch.sources import csv_files
from tonewatch.sources.archive import unpack_files


def make_random_csv(rng, num_records):
    ratings = ["1", "2", "+3", "-0", " 1", "1.0", "NA", "", "two", "9" * 19, "1\n", "²"]
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        "\n",
        "\\",
        "#",
        "\t",
        "\x85",
        "\x00",
        "None",
        "lamp " * 9,
    ]
    fragments.append("\r")
    quote_all = rng.random() < 0.4
    line_ending = rng.choice(["\n", "\r\n"])
    lines = []
    for _ in range(num_records):
        fields = [rng.choice(ratings)] + [
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(rng.choice([0, 1, 2, 2, 2, 3, 4]))
        ]
        escaped_fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"\r\n')
                else text
            )
            for text in fields
        ]
        lines.append(",".join(escaped_fields))
    return line_ending.join(lines) + rng.choice(["", line_ending])


def test_review_files_match_the_standard_library_reader(spark, tmp_path):
    rng, accepted, rejected = random.Random(0), [], []
    # The first file is several times as large as the parser's buffer.
    for file_id, num_records in enumerate(
        [120_000] + [rng.randrange(30) for _ in range(150)]
    ):
        content = make_random_csv(rng, num_records)
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode("latin-1"))
        for record in filter(None, csv.reader(io.StringIO(content, newline=""))):
            values = [
                None if field in csv_files.NULL_MARKERS else field for field in record
            ]
            rating, title, text = (values + [None, None])[:3]
            if len(record) > 3:
                rejected.append((f"{file_id}.csv", "too_many_fields"))
            elif rating is None or re.fullmatch("[+-]?[0-9]{1,18}", rating):
                accepted.append((rating and int(rating), title, text))
            else:
                rejected.append((f"{file_id}.csv", "bad_sentiment"))

    records = csv_files.read_review_folder(spark, str(tmp_path))
    assert_same_rows(records.accepted, accepted)
    assert_same_rows(records.rejected.select("source_file", "reason"), rejected)
    assert records.accepted.count() == len(accepted)


def test_rejected_records_preserve_raw_text(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'two,"a, b",c\n1,a,b,"d"\n1,a,b\n')
    assert_same_rows(
        csv_files.read_review_folder(spark, str(tmp_path)).rejected,
        [
            ("a.csv", "bad_sentiment", 'two,"a, b",c'),
            ("a.csv", "too_many_fields", '1,a,b,"d"'),
        ],
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_carriage_returns_in_quoted_fields(spark, tmp_path, ending):
    lines = ['1,a,"x\r"', '1,a,"NA\r"', '"2\r"', '"\r"', "", "2,b,y", '2,b,"z\r"']
    (tmp_path / "a.csv").write_bytes(ending.join(lines).encode())
    records = csv_files.read_review_folder(spark, str(tmp_path))
    expected = [(1, "a", "x\r"), (1, "a", "NA\r"), (2, "b", "y"), (2, "b", "z\r")]
    assert_same_rows(records.accepted, expected)
    assert_same_rows(records.rejected.select("record"), [('"2\r"',), ('"\r"',)])
    (tmp_path / "a.csv").write_bytes(
        ending.join(["a,b", '1,"x\r"', "2,y", ""]).encode()
    )
    assert_same_rows(
        csv_files.read_inferred(spark, str(tmp_path)), [(1, "x\r"), (2, "y")]
    )


@pytest.mark.parametrize(
    ("commas", "limit"), [(240_000, {}), (900_000, {"max_fields": 10**6})]
)
def test_rejects_very_wide_records_without_failing(spark, tmp_path, commas, limit):
    (tmp_path / "a.csv").write_text(f"1,a,b\n1{',x' * 21_000}\n{',' * commas}\n2,c,d\n")
    records = csv_files.read_review_folder(spark, str(tmp_path), **limit)
    assert_same_rows(records.accepted, [(1, "a", "b"), (2, "c", "d")])
    assert_same_rows(records.rejected.select("reason"), [("too_many_fields",)] * 2)


def test_unpacking_is_idempotent(awkward, tmp_path):
    output_dir = tmp_path / "with space"
    for _ in range(2):
        assert unpack_files(awkward.read("review_files"), str(output_dir)) == 4
    actual = {name: (output_dir / name).read_bytes() for name in os.listdir(output_dir)}
    assert actual == {
        f"{file_id}-0.csv": content for file_id, _, content in made_up.review_files()
    }


@pytest.mark.parametrize("piece_bytes", [1, 700])
def test_splits_large_file_on_record_boundaries(spark, frame, tmp_path, piece_bytes):
    content = make_random_csv(random.Random(1), 100).encode("latin-1")
    archive_df = frame([(1, content)], "file_id int, file_bytes binary")
    unsplit_dir = str(tmp_path / "whole")
    split_dir = str(tmp_path / "cut")
    unpack_files(archive_df, unsplit_dir)
    unpack_files(archive_df, split_dir, piece_bytes=piece_bytes)
    assert len(os.listdir(split_dir)) > 4
    expected = (
        csv_files.read_review_folder(spark, unsplit_dir)
        .parsed.drop("source_file")
        .collect()
    )
    assert_same_rows(
        csv_files.read_review_folder(spark, split_dir).parsed.drop("source_file"),
        expected,
    )


@pytest.mark.parametrize("piece_bytes", [1, 700])
def test_single_value_widens_inferred_type_for_all_files(
    spark, awkward, tmp_path, piece_bytes
):
    output_dir = str(tmp_path / "with space")
    unpack_files(
        awkward.read("house_files"),
        output_dir,
        has_header=True,
        piece_bytes=piece_bytes,
    )
    result_df = csv_files.read_inferred(spark, output_dir)
    assert result_df.schema.simpleString() == (
        "struct<id:bigint,place:string,cars:string,area:double,air:boolean,unused:string>"
    )
    expected = [
        (1, "Côte,\nEast", "2", 10.0, True, None),
        (2, None, "3", -11.0, False, None),
        (3, "Oak", "4+", 1500.0, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_reads_integers_beyond_64_bits_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("serial\n1\n" + "9" * 30)
    assert_same_rows(
        csv_files.read_inferred(spark, str(tmp_path)), [("1",), ("9" * 30,)]
    )


def test_infers_types_of_edge_case_values(frame):
    expected_types = {
        "+7": "integer",
        "9" * 30: "integer",
        "7.": "number",
        ".5": "number",
        "1E-3": "number",
        "tRuE": "boolean",
        " 7": "text",
        "7\n": "text",
        "inf": "text",
        "2024-01-02": "text",
        "٣": "text",
        ".": "text",
        None: "empty",
    }
    fields_df = frame(
        [list(expected_types)],
        ", ".join(f"c{n} string" for n in range(len(expected_types))),
    )
    result_df = csv_files.infer_types(fields_df).select("column_index", "inferred_type")
    assert_same_rows(result_df, enumerate(expected_types.values()))
