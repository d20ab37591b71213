import itertools
import logging
import math
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from pricewright.operators.columns import exact_names
from pricewright.plans.offers import OFFER_CSV
from pricewright.session import session_options
from pricewright.sources.archive import restore_files
from pricewright.sources.csv import read_csv, read_numeric_csv, write_csv
from pricewright.sources.deliveries import read_deliveries
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.scratch import checkpoint_folder, scratch_folder
from pricewright.sources.stages import run_stage
from pricewright.sources.tables import write_partitioned
from tests.helpers import HEADER, csv_line, write_delivery_file, rows


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        " outer ",
        "NA",
        'café 15" x, y',
        "a\nb",
        "a\r\nb\r",
        "\\",
        '"',
        "#1",
        "\t",
        "x" * 99_999,
    ]
    numbers = [
        0.1 + 0.2,
        1e-320,
        -0.0,
        math.inf,
        -math.inf,
        1.7976931348623157e308,
        1.0,
        2.0,
        3.0,
        4.0,
    ]
    df = spark.createDataFrame(zip(texts, numbers), "text string, number double")
    write_csv(df.limit(1), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), df.schema)) == rows(df)


def test_csv_round_trip_preserves_quotes_and_control_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in itertools.product('a"\0\\,\n', repeat=n)
    ]
    df = spark.createDataFrame(enumerate(texts), "id long, text string")
    write_csv(df, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), df.schema)) == rows(df)


def test_read_numeric_csv_rejects_non_numeric_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,size,colour\nx,1.5,\ny,NaN,red\n")
    with pytest.raises(ValueError, match=r"not numeric: \['colour'\]"):
        read_numeric_csv(spark, str(tmp_path), text_columns=["id"])


def test_exact_names_does_not_change_session_case_sensitivity(spark):
    with exact_names(spark.range(1).select("id", "id").toDF("a", "A")) as df:
        assert (
            df.columns == ["a", "A"]
            and spark.conf.get("spark.sql.caseSensitive") == "false"
        )


def test_missing_values_are_written_as_empty_fields(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "", math.nan, None)], "id int, a string, b double, c string"
    )
    write_csv(df.coalesce(1), str(tmp_path))
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["id,a,b,c\n1,,,\n"]


def test_csv_round_trip_preserves_column_names(spark, tmp_path):
    names = ["k_a", "k_A", "k_a ", 'k_"x", y', "k_1.5`", "k_\nb", "k_"]
    write_csv(spark.range(1).select(*map(lit, range(7))).toDF(*names), str(tmp_path))
    df = read_numeric_csv(spark, str(tmp_path))
    assert df.columns == names and rows(df) == [tuple(map(float, range(7)))]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_read_csv_infers_schema_from_latin1_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "id;name;size\n1;café;1.5\n2;NA;2\n".encode("latin1")
    )
    df = read_csv(spark, str(tmp_path), sep=";", encoding="latin1", null_value="NA")
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("size", "double")]
    assert rows(df) == [(1, "café", 1.5), (2, None, 2.0)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_are_rejected_without_affecting_valid_lines(
    spark, tmp_path, line_end
):
    # The malformed lines are synthetic test data.
    lines = [
        HEADER,
        csv_line(product='"open'),
        csv_line(product='"é, 15"""'),
        "",
        HEADER,
        "1,2",
    ]
    write_delivery_file(tmp_path, 7, lines, line_end)
    deliveries = read_deliveries(spark, str(tmp_path), OFFER_CSV)
    assert rows(deliveries.records.select("file_id", "line_no", "product")) == [
        (7, 3, 'é, 15"')
    ]
    assert rows(deliveries.rejects.select("line_no", "reason", "line_text")) == [
        (2, "fields", lines[1]),
        (5, "number", HEADER),
        (6, "fields", "1,2"),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for file_id in (1, 2):
        write_delivery_file(
            tmp_path, file_id, [HEADER, *(csv_line(laptop_id=n) for n in range(2, 200))]
        )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        records = read_deliveries(spark, str(tmp_path), OFFER_CSV).records
    assert records.count() == records.filter("line_no = laptop_id").count() == 2 * 198


def test_header_with_missing_column_is_reported(spark, tmp_path, caplog):
    write_delivery_file(
        tmp_path / "in", 1, [HEADER.replace("Cpu", '"Cpu"'), csv_line()]
    )
    (tmp_path / "in" / "other.csv").write_text(
        HEADER.replace("Ram", "RAM") + "\n" + csv_line()
    )
    deliveries = read_deliveries(spark, str(tmp_path / "in"), OFFER_CSV)
    with caplog.at_level(logging.WARNING):
        deliveries.report_faulty_headers(str(tmp_path / "report"))
    (report,) = spark.read.parquet(str(tmp_path / "report")).collect()
    assert report.path.endswith("other.csv") and report.missing_columns == ["Ram"]
    assert "1 delivered files" in caplog.text and deliveries.records.count() == 2


def test_schema_drift_is_reported_by_position_and_resolved_by_name(spark, tmp_path):
    swapped_header = HEADER.replace("Company,Product", "Product,Company")
    write_delivery_file(
        tmp_path, 1, [swapped_header, csv_line(company="Plain 15", product="Acer")]
    )
    write_delivery_file(
        tmp_path, 2, [f"Shop,{HEADER},Company", f"north,{csv_line()},Other"]
    )
    write_delivery_file(
        tmp_path,
        3,
        [HEADER.replace("Inches,", ""), csv_line().replace("15.6,", ""), csv_line()],
    )
    write_delivery_file(tmp_path, 4, [HEADER.replace("Ram", "RAM"), csv_line()])
    by_position = read_deliveries(spark, str(tmp_path), OFFER_CSV).faulty_headers
    assert rows(by_position.select("file_id", "fault")) == [
        *((n, "layout") for n in (1, 2, 3)),
        (4, "missing"),
    ]

    by_name = read_deliveries(spark, str(tmp_path), replace(OFFER_CSV, by_name=True))
    assert rows(
        by_name.records.select("file_id", "company", "inches", "ram", "extras")
    ) == [
        (1, "Acer", 15.6, "8GB", {}),
        (2, "Acer", 15.6, "8GB", {"Shop": "north"}),
        (3, "Acer", None, "8GB", {}),
    ]
    assert rows(by_name.rejects.select("file_id", "line_no", "reason")) == [
        (3, 3, "fields"),
        (4, 2, "header"),
    ]
    assert rows(by_name.faulty_headers.select("file_id")) == [(4,)]


@pytest.mark.parametrize("lines_per_piece", [1, 3])
def test_byte_order_mark_is_preserved_regardless_of_chunk_size(
    spark, tmp_path, lines_per_piece
):
    line = "ï»¿" + csv_line()
    archive = spark.createDataFrame(
        [(4, n, line.encode("latin1")) for n in range(1, 8)],
        "file_id long, line_no long, line_bytes binary",
    )
    restore_files(archive, str(tmp_path / "files"), lines_per_piece)
    rejects = read_deliveries(spark, str(tmp_path / "files"), OFFER_CSV).rejects
    assert rows(rejects.select("line_no", "reason", "line_text")) == [
        (n, "number", line) for n in range(2, 8)
    ]


def test_archived_file_is_restored_in_chunks(spark, tmp_path):
    line_numbers = [1, 2, 3, 4, 7, 8, 12]
    archive = spark.createDataFrame(
        [(4, n, csv_line(laptop_id=n).encode()) for n in reversed(line_numbers)],
        "file_id long, line_no long, line_bytes binary",
    )
    restore_files(archive, str(tmp_path / "files"), lines_per_piece=3)
    records = read_deliveries(spark, str(tmp_path / "files"), OFFER_CSV).records
    assert len(list(tmp_path.rglob("*.txt"))) == 4
    assert sorted(rows(records.select("line_no", "laptop_id"))) == [
        (n, n) for n in line_numbers[1:]
    ]


def test_write_partitioned_removes_stale_partitions(spark, tmp_path):
    write_partitioned(
        spark.createDataFrame([(1, 64)], "id int, ram int"), str(tmp_path), "ram"
    )
    write_partitioned(
        spark.range(9).selectExpr("id", "id % 2 AS ram"), str(tmp_path), "ram"
    )
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("ram=*")
    }
    assert row_counts == {"ram=0": 5, "ram=1": 4}


def create_versioned_df(spark, *records):
    return spark.createDataFrame(records, "id int, version int, text string").coalesce(
        1
    )


def test_upsert_keeps_highest_version_regardless_of_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], max_change_sets=2)
    table.replace(create_versioned_df(spark, (1, None, "start"), (2, None, "start")))
    latest_rows = [(1, 5, None), (3, 1, "new")]
    stale_rows = [(1, 4, "late"), (1, 3, "later")]
    for changes in (latest_rows, stale_rows, stale_rows + latest_rows):
        table.upsert(create_versioned_df(spark, *changes))
        assert rows(table.read()) == [(1, 5, None), (2, None, "start"), (3, 1, "new")]
    assert len(list(tmp_path.glob("*snapshot"))) == 2


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], max_change_sets=2)
    table.replace(
        spark.range(5000).selectExpr("int(id)", "0 AS version", "string(id) AS text")
    )
    for key in range(3):
        table.upsert(create_versioned_df(spark, (key, 1, "changed")))
    assert rows(table.read().groupBy("version").count()) == [(0, 4997), (1, 3)]
    assert len(list(tmp_path.glob("*snapshot"))) == 1 and any(
        tmp_path.glob("*combined")
    )


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.upsert(create_versioned_df(spark, (1, 1, "kept")))
    create_versioned_df(spark, (1, 9, "unfinished")).write.parquet(
        str(tmp_path / "0000000002-changes")
    )
    assert rows(table.read()) == [(1, 1, "kept")]
    table.upsert(create_versioned_df(spark, (1, 2, "rerun")))
    assert rows(table.read()) == [(1, 2, "rerun")]


def test_stage_reruns_only_if_incomplete_or_changed(spark, tmp_path):
    runs = []

    def interrupt_stage(folder):
        raise InterruptedError

    run_stage(spark, str(tmp_path), "a", runs.append)
    run_stage(spark, str(tmp_path), "a", runs.append)
    assert len(runs) == 1
    with pytest.raises(InterruptedError):
        run_stage(spark, str(tmp_path), "b", interrupt_stage)
    run_stage(spark, str(tmp_path), "a", runs.append)
    assert len(runs) == 2


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "anything")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
