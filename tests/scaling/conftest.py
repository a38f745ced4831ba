from contextlib import nullcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkrank.plans import lineage
from linkrank.plans.settings import PARTITION_ROWS, overridden


@pytest.fixture
def shuffle_files(spark):
    """Return a function that lists the shuffle files the test has left on disk."""
    local_dirs = list(spark.sparkContext._jsc.env().blockManager().getLocalDiskDirs())

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    return lambda: list_shuffle_files() - existing_files


@pytest.fixture
def shuffled(monkeypatch, shuffle_files):
    """Return a list that records the shuffle bytes written for each materialized DataFrame."""
    shuffle_bytes = []
    seen_files = set()
    original_save = lineage._saved

    def save_spy(*args):
        new_files = shuffle_files() - seen_files
        seen_files.update(new_files)
        shuffle_bytes.append(
            sum(file.stat().st_size for file in new_files if file.exists())
        )
        return original_save(*args)

    monkeypatch.setattr(lineage, "dropping_shuffles", nullcontext, raising=False)
    monkeypatch.setattr(lineage, "_saved", save_spy)
    return shuffle_bytes


@pytest.fixture
def scratch_tables(spark):
    """Return a function that lists the columns of each scratch table the test has left on disk."""
    shared_dir = Path(lineage.get_shared_dir(spark))
    existing_paths = set(shared_dir.glob("scratch-*"))
    return lambda: [
        pq.read_table(path).column_names
        for path in set(shared_dir.glob("scratch-*")) - existing_paths
    ]


@pytest.fixture
def waves_of(spark):
    """Return a context manager factory that limits the rows held at once across all cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return lambda max_rows: overridden(
        spark, {PARTITION_ROWS: str(max_rows // num_cores)}
    )


@pytest.fixture(scope="session")
def web(spark):
    """Build a synthetic graph of 3,000 pages with eight intra-site links each; some have extras."""
    pages = spark.range(1, 3001, numPartitions=2)
    targets_expr = "transform(sequence(1, 8), n -> (id - 1) div 30 * 30 + 1 + pmod(hash(id, n), 30))"
    intra_site_edges = pages.selectExpr("id AS src", f"explode({targets_expr}) AS dst")
    extra_edges = pages.filter("id % 20 = 0").selectExpr(
        "id", "explode(array(id * 7 % 3011, 0, null))"
    )
    vertices = pages.selectExpr(
        "id", "if(id % 500 = 0, null, string((id - 1) div 30)) AS site"
    )
    return intra_site_edges.union(extra_edges), vertices
