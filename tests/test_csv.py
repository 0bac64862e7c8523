"""Test CSV reading against Python's csv module and pandas. All malformed input is synthetic."""

import csv
import hashlib
import io
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from quayside.functions.csv import MISSING_TOKENS
from quayside.plans.customs.deliveries import (
    run_missing_value_cleanup,
    run_schema_inference,
)
from quayside.plans.customs.transcode import run_transcode, verify_copies
from quayside.queries import deliveries
from quayside.settings import CSV_SPLIT_BYTES, configured
from quayside.sources.csv_layout import CsvLayout
from quayside.sources.csv_pieces import read_leading_splits, read_splits, scan_files
from quayside.sources.csv_reader import SCHEMALESS_LAYOUT, csv_scan, load_csv
from quayside.sources.versioned import read_published
from tests.awkward_tables import format_csv_line
from tests.support import column, get_query_plan, rows

ABC_LAYOUT = CsvLayout(dict.fromkeys("abc", "string"), missing_tokens=())


def write(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode("latin-1"))
    return str(directory)


def parsed(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def generate_random_csv(seed, n_records):
    rng = random.Random(seed)

    def random_field():
        return "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\n", "\r\n", "\\", "ñ", " ", "xyz"],
                k=rng.randrange(9),
            )
        )

    edge_case_lines = ['12" PIPE,x,y', ""]
    lines = [
        rng.choice(
            [format_csv_line(rng, [random_field(), random_field(), random_field()])] * 9
            + edge_case_lines
        )
        for _ in range(n_records)
    ]
    return (
        "\n\r\n" * seed
        + "".join(line + rng.choice(["\n", "\r\n"]) for line in ["a,b,c", *lines])
        + "last,,"
    )


@pytest.mark.parametrize("piece_bytes", [12, 68, 800, 3_600, 10**6])
def test_records_are_independent_of_split_size(spark, tmp_path, piece_bytes):
    files = {f"part_{seed}.csv": generate_random_csv(seed, 150) for seed in range(3)}
    with configured(spark, {CSV_SPLIT_BYTES.key: piece_bytes}):
        records = load_csv(spark, write(tmp_path, files), ABC_LAYOUT).records
        expected = [
            (seed, *record)
            for seed, text in enumerate(files.values())
            for record in parsed(text)[1:]
        ]
        assert rows(records, "row_id") == [
            (row_id, *record) for row_id, record in enumerate(expected)
        ]


def test_unmatched_quote_does_not_prevent_file_splitting(spark, tmp_path):
    input_dir = write(
        tmp_path, {"big.csv": 'a,b,c\n12" PIPE,x,y\n' + "1,2,3\n" * 1_000}
    )
    with configured(spark, {CSV_SPLIT_BYTES.key: 600}):
        split_sizes = column(
            read_splits(scan_files(spark.read, input_dir)), "size(records)", "piece"
        )
    assert sum(split_sizes) == 1_001 and max(split_sizes) <= 101


def test_long_field_with_quotes_is_not_truncated(spark, tmp_path):
    text = 'say "hi",\n' * 50_000
    input_dir = write(
        tmp_path,
        {"long.csv": "a,b,c\n" + format_csv_line(random.Random(0), [text, "x", "y"])},
    )
    assert rows(load_csv(spark, input_dir, ABC_LAYOUT).records.select("a", "c")) == [
        (text, "y")
    ]


@pytest.mark.parametrize("limit", [0, 3, 150, 10_000])
@pytest.mark.parametrize("piece_bytes", [300, 10**6])
def test_limit_returns_first_records(spark, tmp_path, limit, piece_bytes):
    files = {"part_1.csv": "a,b,c\n" + "too,many,fields,here\n" * 100}
    files |= {
        f"part_{seed}.csv": generate_random_csv(seed, 400) for seed in (2, 10, 11)
    }
    expected = [
        tuple(record)
        for text in list(files.values())[1:]
        for record in parsed(text)[1:]
    ]
    with configured(spark, {CSV_SPLIT_BYTES.key: piece_bytes}):
        records = load_csv(spark, write(tmp_path, files), ABC_LAYOUT, limit).records
        assert [row[2:] for row in rows(records, "row_id")] == expected[:limit]


def test_read_leading_splits_skips_input_beyond_byte_limit(spark, tmp_path):
    input_dir = write(
        tmp_path,
        {
            "a.csv": "n\n" + "1\n" * 100,
            "b.csv": "n\n" + "2\n" * 5_000,
            "c.csv": "n\n3\n",
        },
    )
    with configured(spark, {CSV_SPLIT_BYTES.key: 500}):
        splits = read_leading_splits(scan_files(spark.read, input_dir), 2_000)
        (tmp_path / "c.csv").unlink()
        assert 500 < sum(column(splits, "size(records)", "piece")) < 1_100


def test_files_are_read_in_natural_sort_order(spark, tmp_path):
    names = ["2019_2.csv", "2019_10.csv", "2020_1.csv", "late é.csv", "sub/7.csv"]
    records = csv_scan(
        spark, write(tmp_path, {name: f"name\n{name}" for name in names})
    )
    assert rows(records, "row_id") == list(zip(range(5), [2, 10, 1, None, 7], names))


def test_inferred_types_and_missing_values_match_pandas(spark, tmp_path):
    lines = [
        "whole,real,flag,day,odd,text",
        "1,1e3,True,2019-01-02,1d, Piñas ",
        '-2,.5,false,2019-01-03,2,"a,""b"""',
    ]
    input_dir = write(
        tmp_path,
        {
            "one.csv": "\n".join(
                lines + [",".join([token] * 6) for token in MISSING_TOKENS]
            )
        },
    )
    records = csv_scan(spark, f"{input_dir}/one.csv", encoding="latin-1")
    expected = pd.read_csv(f"{input_dir}/one.csv", encoding="latin-1").astype(object)
    assert [dtype for _, dtype in records.dtypes[2:]] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert [list(row[2:]) for row in rows(records, "row_id")] == expected.where(
        expected.notna(), None
    ).values.tolist()


def test_reads_file_with_hundreds_of_columns(spark, tmp_path):
    lines = [
        [f"c{index}" for index in range(200)],
        [f'"{index}"' for index in range(200)],
    ]
    input_dir = write(tmp_path, {"wide.csv": "\n".join(map(",".join, lines))})
    assert rows(csv_scan(spark, input_dir)) == [(0, None, *range(200))]


def test_schema_inference_uses_only_records_within_limit(spark, tmp_path):
    records = csv_scan(
        spark, write(tmp_path, {"f_1.csv": "n\n1\n2,surplus\n3\nfour"}), limit=2
    )
    assert rows(records, "row_id") == [(0, 1, 1), (1, 1, 3)]


def test_reads_utf8_and_rejects_unsupported_encoding(spark, tmp_path):
    (tmp_path / "one.csv").write_text("größe\n" + '"€\n€"\n' * 30, encoding="utf-8")
    with configured(spark, {CSV_SPLIT_BYTES.key: 16}):
        assert (
            column(csv_scan(spark, str(tmp_path), encoding="utf8"), "`größe`", "row_id")
            == ["€\n€"] * 30
        )
    with pytest.raises(ValueError, match="encoding"):
        csv_scan(spark, str(tmp_path), encoding="utf-16")


def test_quarantine_includes_rejection_reasons(spark, tmp_path, any_limits):
    files = {
        "in box/f_1.csv": "key,n,m\na,1,x\nb,1d,2\nc,2,3,\nd\n",
        "in box/f_2.csv": "key,m\n" + "a,1\n" * 100,
        "in box/f_3.csv": "",
        "in box/f_4.csv": "\r\n",
        "in box/f_5.csv": "\n" * 500,
        "in box/_SUCCESS": "",
    }
    layout = CsvLayout(
        {"key": "string", "n": "double", "m": "bigint"}, required=("key", "n")
    )
    loaded = load_csv(spark, write(tmp_path, files) + "/in box", layout)
    assert rows(loaded.records, "row_id") == [
        (0, 1, "a", 1.0, None),
        (1, 1, "d", None, None),
    ]
    assert rows(loaded.quarantine.drop("file_path"), "file_id", "reason") == [
        (1, "bad_value", "b,1d,2"),
        (1, "surplus_fields", "c,2,3,"),
        (2, "missing_column", "key,m"),
        (3, "empty", None),
        (4, "empty", None),
        (5, "empty", None),
    ]


def test_columns_outside_layout_can_be_preserved(spark, tmp_path):
    input_dir = write(tmp_path, {"f_1.csv": "a\n1", "f_2.csv": "note,a,more\nhello,2"})
    loaded = load_csv(spark, input_dir, CsvLayout({"a": "bigint"}, keeps_text=True))
    assert rows(loaded.records, "row_id") == [(0, 1, 1), (1, 2, 2)]
    extra_columns_df = loaded.records_as(
        CsvLayout({"note": "string", "more": "string"})
    )
    assert rows(extra_columns_df, "row_id") == [
        (0, 1, None, None),
        (1, 2, "hello", None),
    ]


def test_schema_inference_and_cleanup_publish_records(spark, tmp_path):
    input_dir = write(
        tmp_path / "in",
        {"f_1.csv": "n,N\n1,NA\n2,x,surplus", "f_2.csv": "n\n2.5\nnull"},
    )
    run_schema_inference(spark, input_dir, f"{tmp_path}/typed")
    run_missing_value_cleanup(
        load_csv(spark, input_dir, SCHEMALESS_LAYOUT).rows, f"{tmp_path}/text"
    )
    typed_df, text_df = (
        read_published(spark, f"{tmp_path}/{name}/records")
        for name in ("typed", "text")
    )
    assert typed_df.columns == [
        "file_id",
        "as_bigint",
        "as_double",
        "as_boolean",
        "as_string",
    ]
    assert sorted(rows(typed_df), key=str) == [
        (file_id, {}, doubles, {}, {})
        for file_id, doubles in [
            (1, {"n": 1.0, "N": None}),
            (2, {"n": 2.5}),
            (2, {"n": None}),
        ]
    ]
    assert sorted(rows(text_df), key=str) == [
        (1, {"n": "1", "N": None}),
        (2, {"n": "2.5"}),
        (2, {"n": None}),
    ]


def test_reports_are_complete_with_thousands_of_columns(spark, tmp_path):
    """Each headerless file adds distinct column names because its first record is parsed as the header."""
    files = {
        f"f_{n}.csv": ",".join(f"{n}-{index}" for index in range(13))
        + "\nNA"
        + ",1" * 12
        for n in range(330)
    }
    input_dir = write(tmp_path / "in", files)
    types = run_schema_inference(spark, input_dir, f"{tmp_path}/typed")
    assert dict(types.groupBy("inferred_type").count().collect()) == {
        "bigint": 330 * 12,
        "double": 330,
    }
    assert (
        run_missing_value_cleanup(
            load_csv(spark, input_dir, SCHEMALESS_LAYOUT).rows, f"{tmp_path}/text"
        ).count()
        == 330
    )


@pytest.mark.parametrize("padding", [0, 5_000])
def test_quarantine_excludes_input_beyond_limit(spark, tmp_path, padding):
    text = f"a\n1\nbefore,surplus\n2\n3{'0' * padding}\nafter,surplus"
    input_dir = write(
        tmp_path,
        {"f_0.csv": "", "f_1.csv": text, "f_2.csv": "a\nlater,surplus", "f_3.csv": ""},
    )
    quarantine = load_csv(spark, input_dir, ABC_LAYOUT, limit=2).quarantine.drop(
        "file_path"
    )
    assert rows(quarantine, "file_id") == [
        (0, "empty", None),
        (1, "surplus_fields", "before,surplus"),
    ]


def test_load_reads_file_once_without_shuffling_records(spark, tmp_path):
    loaded = load_csv(
        spark, write(tmp_path, {"f_1.csv": "a,b,c\n1,2,3\n4,5,6"}), ABC_LAYOUT
    )
    (tmp_path / "f_1.csv").unlink()
    assert ") Exchange" not in get_query_plan(loaded.records)
    assert rows(loaded.records, "row_id") == [
        (0, 1, "1", "2", "3"),
        (1, 1, "4", "5", "6"),
    ]


def test_transcoding_to_utf8_preserves_characters_and_records(spark, tmp_path):
    header = "countryorigin_iso3,dutiablevaluephp,größe\r\n"
    files = {
        "f_1.csv": f'{header}CHN,1,"ñ\x85\nÿ"\né,1d',
        "a+b é/f_2.csv": f"{header}é",
    }
    files |= {"f_3.csv": "Ã©", "sub/f_4.csv": ""}
    copies = run_transcode(spark, write(tmp_path / "in", files), f"{tmp_path}/out")
    expected = zip(
        range(1, 5),
        [False, False, True, True],
        map(str.encode, files.values()),
        [1, 1, 0, 0],
        [3, 1, 0, 0],
    )
    assert rows(verify_copies(copies).drop("file_path", "copy_path"), "file_id") == [
        (file_id, was_valid, len(content), hashlib.sha256(content).hexdigest(), *counts)
        for file_id, was_valid, content, *counts in expected
    ]
    assert all(
        (tmp_path / copies.folder / name).read_bytes() == text.encode()
        for name, text in files.items()
    )


def test_sample_file_scan_matches_csv_module(spark, data_dir):
    scanned_df = deliveries.csv_scan(spark, str(data_dir / "sf0.01"))
    converters = {
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
        "string": str,
    }
    columns, expected = scanned_df.dtypes[2:], []
    for file in (
        pq.read_table(data_dir / "sf0.01" / "customs_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    ):
        header, *records = parsed(file["content"].decode("latin-1")) or [[]]
        for record in records:
            fields = {
                name: text
                for name, text in zip(header, record)
                if text not in MISSING_TOKENS
            }
            if len(record) <= len(header):
                values = [
                    converters[dtype](fields.pop(name)) if name in fields else None
                    for name, dtype in columns
                ]
                assert not fields
                expected.append((len(expected), file["file_id"], *values))
    assert rows(scanned_df, "row_id") == expected


def test_large_files_are_distributed_across_tasks(spark, tmp_path):
    files = {
        f"part_{index}.csv": "a,b,c\n" + "1,2,3\n" * (20_000 if index < 8 else 1)
        for index in range(64)
    }
    with configured(spark, {"spark.sql.files.minPartitionNum": 8}):
        parsed_df = load_csv(spark, write(tmp_path, files), ABC_LAYOUT).parsed
    counts_per_task = (
        parsed_df.selectExpr("input_file_name() AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert max(n_records for _, n_records in counts_per_task) < 41_000
