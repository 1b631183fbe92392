"""Tests for export readers, table storage and the scratch directory. All test data is synthetic."""

import csv
import random
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from factorloom.sources.scratch import (
    materialize,
    materialize_with_size,
    self_cleaning,
    get_scratch_dir,
    stored,
)


def write_parquet(path: Path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


PRICES = {
    name: [1, 1] for name in ("Clsprc", "Dnvaltrd", "Dsmvosd", "Dsmvtll", "Dretwd")
}


def ids(df):
    return sorted(row.id for row in df.collect())


def test_materialize_writes_to_scratch_dir(spark):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    df = materialize(spark.range(3))
    assert set(scratch_dir.iterdir()) - paths_before and ids(df) == [0, 1, 2]


def test_materialized_size_reflects_data_size_not_file_size(spark):
    df = spark.range(100).selectExpr(
        "id", "array(struct(repeat('a', 1000)), NULL) AS `a.b`"
    )
    assert materialize_with_size(df)[1:] == (
        100,
        100 * 1_048,
    ) and materialize_with_size(df.limit(0))[1:] == (0, 0)


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    input_df = stored(spark.range(3))
    intermediates = []

    @self_cleaning
    def run_job(df):
        intermediates.append(stored(df))
        return intermediates[0]

    result = run_job(input_df)
    assert ids(result) == ids(input_df) == [0, 1, 2]
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediates[0].inputFiles()
    )


def make_stub_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_dir_is_required_on_a_cluster():
    assert (
        get_scratch_dir(make_stub_session("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    assert Path(get_scratch_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session("yarn", {}))
