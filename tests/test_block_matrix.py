"""Test the block matrix file layout and index, and that no block width drops a stock."""

import math
from datetime import date
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from factorloom.cli import main
from factorloom.jobs.block_matrix import BlockMatrix
from factorloom.jobs.queries import export_full_return_matrix
from factorloom.sources.scratch import create_local_dataframe
from tests.compare import assert_same_rows


def make_stock_days(spark, n_stocks):
    """Generate three daily rows per stock, one of which has a null return."""
    return spark.range(3 * n_stocks).selectExpr(
        "7 * (id DIV 3) - 5 AS stock_id",
        "date_add(DATE '2020-01-01', int(id % 3)) AS trade_date",
        "IF(id % 3 = id DIV 3 % 3, NULL, id / 8) AS ret",
    )


@pytest.mark.parametrize("width", [1, 5, 6])
def test_blocks_match_dense_return_grid(odd, tmp_path, width):
    cells = odd.run(
        partial(export_full_return_matrix, output=tmp_path, block_width=width)
    )
    expected = odd.expected["export_full_return_matrix"]
    assert_same_rows(
        *(table.drop_columns(["block_no", "column_no"]) for table in (cells, expected))
    )

    long_df = odd.frame("dense_return_grid")
    grid = long_df.pivot(index="trade_date", columns="stock_id", values="ret")
    index = pd.read_parquet(tmp_path / "return_matrix" / "index").sort_values(
        "stock_id"
    )
    assert index.stock_id.tolist() == grid.columns.tolist()
    assert ((index.block_no - 1) * width + index.column_no).tolist() == [
        *range(1, len(index) + 1)
    ]
    for block_no, stocks in index.groupby("block_no").stock_id:
        (file,) = (tmp_path / "return_matrix" / "blocks" / f"block_no={block_no}").glob(
            "*.parquet"
        )
        block = pq.ParquetFile(file).read().to_pandas().set_index("trade_date")
        pd.testing.assert_frame_equal(block.set_axis(stocks, axis=1), grid[stocks])


def test_forty_thousand_stocks_are_exported_completely(spark, tmp_path):
    returns_df = make_stock_days(spark, 40_000)
    matrix = BlockMatrix.write(
        returns_df, F.col("ret"), str(tmp_path / "matrix"), width=96
    )
    cells = matrix.cells().toArrow()
    expected = returns_df.dropna().withColumnRenamed("ret", "value").toArrow()
    assert_same_rows(cells.select(expected.schema.names), expected)
    assert max(cells["block_no"].to_pylist()) == 417 and matrix.index.count() == 40_000


def test_column_selection_prunes_unneeded_blocks(spark, tmp_path):
    matrix = BlockMatrix.write(
        make_stock_days(spark, 10), F.col("ret"), str(tmp_path / "matrix"), 4
    )
    for file in (tmp_path / "matrix" / "blocks" / "block_no=2").glob("*.parquet"):
        file.write_text("deliberately corrupted")
    wide_df = matrix.columns([58, -5, 404, 58]).orderBy("trade_date")
    assert wide_df.columns == ["trade_date", "stock_58", "stock_-5", "stock_404"]
    assert wide_df.collect() == [
        (date(2020, 1, 1), None, None, None),
        (date(2020, 1, 2), 3.5, 0.125, None),
        (date(2020, 1, 3), 3.625, 0.25, None),
    ]
    assert matrix.columns([]).count() == 3


def test_aligned_matrices_share_layout_and_average_duplicate_keys(spark, tmp_path):
    day1, day2, day3 = (date(2020, 1, day) for day in (2, 3, 6))
    rows = [
        (1, day1, 2020, 1.0, None),
        (1, day1, 2020, 2.0, None),
        (1, day1, 2020, math.nan, 7),
        (2, day2, 2020, None, 8),
        (3, day1, 2020, math.inf, 9),
        (3, day1, 2020, -math.inf, 9),
        (3, day2, 2020, math.inf, None),
        (4, day3, 2020, math.nan, None),
        (5, date(2019, 1, 2), 2019, 1.0, 1),
    ]
    schema = "stock_id bigint, trade_date date, year int, ep double, `high.price` int"
    create_local_dataframe(spark, rows, schema).write.parquet(f"{tmp_path}/panel")
    cli_args = [
        f"--input={tmp_path}/panel",
        f"--output={tmp_path}",
        "--years",
        "2020",
        "2020",
    ]
    main(["matrices", *cli_args, "--block-width=2", "--columns", "ep", "high.price"])

    def read_blocks(name):
        files = sorted((tmp_path / "matrices" / name / "blocks").glob("*/*.parquet"))
        return [
            list(pq.ParquetFile(file).read().to_pydict().values()) for file in files
        ]

    dates = [day1, day2]
    assert read_blocks("ep") == [
        [dates, [1.5, None], [None, None]],
        [dates, [None, math.inf]],
    ]
    assert read_blocks("high.price") == [
        [dates, [7, None], [None, 8]],
        [dates, [9, None]],
    ]
    wide_df = BlockMatrix(spark, f"{tmp_path}/matrices/high.price").columns([3, 2])
    assert sorted(wide_df.collect()) == [(day1, 9, None), (day2, None, 8)]


@pytest.mark.parametrize("names", [[], ["../ret"], ["_ret"], ["ret*"]])
def test_rejects_invalid_directory_names(spark, tmp_path, names):
    with pytest.raises(ValueError, match="folders"):
        BlockMatrix.write_aligned(
            make_stock_days(spark, 1), names, str(tmp_path / "matrices")
        )


def test_overwrites_previous_export_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path / "matrix")
    BlockMatrix.write(make_stock_days(spark, 9), F.col("ret"), output_dir, 2)
    with pytest.raises(PySparkException):
        BlockMatrix.write(
            make_stock_days(spark, 3), F.raise_error("made-up failure"), output_dir, 2
        )
    assert BlockMatrix(spark, output_dir).cells().count() == 18
    assert (
        BlockMatrix.write(make_stock_days(spark, 0), F.col("ret"), output_dir)
        .cells()
        .count()
        == 0
    )
    assert not list((tmp_path / "matrix" / "blocks").glob("block_no=*"))
