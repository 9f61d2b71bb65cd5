"""Tests for reading and writing text files. The malformed lines are synthetic test data."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from followgraph.operators.degrees import follower_counts
from followgraph.operators.edges import filter_max_id
from followgraph.sources import text
from followgraph.sources.sinks import write_csv, write_records
from followgraph.sources.tables import create_local_df
from tests.builders import (
    GREATEST_ID,
    LEAST_ID,
    edge_table,
    collect_rows,
    write_text,
    read_output_lines,
)

BAD_EDGE_LINES = [
    "4",
    "6,",
    ",6",
    "x,2",
    "1;2",
    "1,2.0",
    '"1","2"',
    "1,\xa02",
    "１,2",
    "1 1,2",
    "1,2 ",
    "1,\x0b2",
]


def lines(spark, *raw_lines):
    return create_local_df(spark, [(line,) for line in raw_lines], "line string")


def test_parses_valid_edge_lines(spark):
    valid_lines = [
        "1,2",
        "3,2,extra",
        "007,2",
        "5, 2",
        "\t+6 ,-2,",
        f"{LEAST_ID},{GREATEST_ID}",
        "0" * 30 + "8,0",
    ]
    expected = [
        (1, 2),
        (3, 2),
        (7, 2),
        (5, 2),
        (6, -2),
        (LEAST_ID, GREATEST_ID),
        (8, 0),
    ]
    assert collect_rows(
        text.parse_edges(lines(spark, *valid_lines, "", " \t"))
    ) == Counter(expected)


def test_drop_policy_skips_malformed_edge_lines(spark):
    input_df = lines(
        spark, *BAD_EDGE_LINES, f"1,{GREATEST_ID + 1}", f"{LEAST_ID - 1},1", "1,2"
    )
    assert text.parse_edges(input_df, on_bad="drop").collect() == [(1, 2)]


@pytest.mark.parametrize("bad", ["4", "x,2", "500,x"])
def test_malformed_line_raises_even_if_filtered_downstream(spark, tmp_path, bad):
    edges = text.read_edges(spark, write_text(tmp_path / "in", ["1,2"], [bad]))
    with pytest.raises(PySparkException, match=f"bad edge line: {bad}"):
        follower_counts(filter_max_id(edges, 100)).collect()


def test_unknown_on_bad_policy_is_rejected(spark):
    with pytest.raises(ValueError, match="on_bad"):
        text.parse_edges(lines(spark), on_bad="ignore")


def test_parse_points(spark):
    valid_lines = [
        "1,17",
        "2,17.5,x",
        "3,0.17E2",
        "4, -1\t",
        "5,.5",
        "6,5.",
        "7,1e-999",
    ]
    invalid_lines = [
        "8,NaN",
        "8,Infinity",
        "8,1e999",
        "8,17K",
        "8,1d",
        "8,0x10",
        "8,.",
        "8,1e",
        "8.0,1",
        "(8,1)",
    ]
    points = text.parse_points(
        lines(spark, *valid_lines, *invalid_lines), on_bad="drop"
    )
    assert sorted(points.collect()) == [
        (1, 17),
        (2, 17.5),
        (3, 17),
        (4, -1),
        (5, 0.5),
        (6, 5),
        (7, 0),
    ]


def test_parse_states(spark):
    long_line = "9,U,10000," + ",".join(map(str, range(50_000)))
    invalid_lines = [
        "4,a,0",
        "4,A",
        "4,A,0,",
        "4,A,0,1,,2",
        "4,A,-1",
        "4,A,2147483648",
        "4,A,4294967296",
        "4,A,0,x",
        "4,AV,0",
    ]
    states = text.parse_states(
        lines(spark, "1,A,0,3, 2,3", " 2 ,\tV,+007", long_line, *invalid_lines),
        on_bad="drop",
    )
    assert sorted(states.collect()) == [
        (1, "A", 0, [3, 2, 3]),
        (2, "V", 7, []),
        (9, "U", 10000, list(range(50_000))),
    ]


@pytest.mark.parametrize(
    ("style", "line"), [("csv", "2,17"), ("tuple", "(2,17)"), ("row", "[2,17]")]
)
def test_record_styles_round_trip(spark, tmp_path, style, line):
    write_records(edge_table(spark, [(2, 17)]), f"{tmp_path}/out", style)
    assert read_output_lines(tmp_path / "out") == [line]
    assert text.read_integers(
        spark, f"{tmp_path}/out", "a", "b", style=style
    ).collect() == [(2, 17)]


def test_csv_flattens_arrays_and_writes_nulls_as_empty_fields(spark, tmp_path):
    df = create_local_df(
        spark,
        [(1, 0.5, [2, None, 3]), (None, 2.0, [])],
        "id bigint, pr double, ids array<bigint>",
    )
    write_csv(df, f"{tmp_path}/out")
    assert sorted(read_output_lines(tmp_path / "out")) == [",2.0", "1,0.5,2,,3"]


def test_overwrite_requires_replace_and_backs_up_existing_output(spark, tmp_path):
    output_path = f"{tmp_path}/out"
    write_csv(edge_table(spark, [(1, 2)]), output_path)
    with pytest.raises(FileExistsError):
        write_csv(edge_table(spark, [(3, 4)]), output_path)
    write_csv(edge_table(spark, [(3, 4)]), output_path, replace=True)
    assert read_output_lines(output_path) == ["3,4"]
    assert [
        read_output_lines(backup_path)
        for backup_path in tmp_path.glob("_out.replaced-*")
    ] == [["1,2"]]


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    write_csv(edge_table(spark, [(1, 2)]), f"{tmp_path}/out")
    with pytest.raises(PySparkException, match="bad edge line"):
        write_csv(text.parse_edges(lines(spark, "x")), f"{tmp_path}/out", replace=True)
    assert read_output_lines(tmp_path / "out") == ["1,2"]


def test_byte_order_mark_is_allowed_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "marked.csv").write_text(
        "\ufeff1,2\n\ufeff3,4\n5,6\n", encoding="utf-8"
    )
    assert sorted(text.read_edges(spark, str(tmp_path), on_bad="drop").collect()) == [
        (1, 2),
        (5, 6),
    ]
