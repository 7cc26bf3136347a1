"""Streaming jobs across stops and restarts, compared with their batch results."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from kiln.plans import garment, reports, tables
from kiln.streaming import payments as streams
from kiln.streaming import pca as pca_stream

from .helpers import assert_matches_sql


def _stage(src: str, folder, parts: int, order: str, extra_copies: bool = False) -> list[str]:
    """Split a table into Parquet files in ``order`` (arrival order) under ``folder``."""
    t = pq.read_table(src).sort_by(order)
    edges = np.linspace(0, t.num_rows, parts + 1).astype(int)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(t.slice(edges[i], edges[i + 1] - edges[i]), os.path.join(folder, name))
        names.append(name)
    if extra_copies:
        # Rows delivered a second time in a later file.
        pq.write_table(t.slice(0, max(1, t.num_rows // 10)), os.path.join(folder, f"part-{parts:03d}.parquet"))
    return names


def _leave_half_written(folder: str) -> None:
    """What a stop during a write leaves: a part file without the marker of success."""
    os.makedirs(f"{folder}/stopped")
    with open(f"{folder}/stopped/part-0.parquet", "wb") as file:
        file.write(b"PAR1")


def test_payment_stream_survives_restarts(spark, tiny, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    _stage(os.path.join(tiny, "payments.parquet"), staged, 5, "RecordedAt", extra_copies=True)
    files = sorted(os.listdir(staged))
    contracts = spark.read.parquet(os.path.join(tiny, "contracts.parquet"))
    sink, revenue = str(tmp_path / "sink"), str(tmp_path / "revenue")
    _leave_half_written(f"{revenue}/months/version=1")
    for step in (files[:2], files[2:], []):          # two runs with new files, one with none
        for name in step:
            os.link(staged / name, incoming / name)
        stream = streams.payment_stream(spark, str(incoming), files_per_batch=1)
        clean = streams.ingest_payments_stream_into(spark, stream, contracts, sink)
        stream = streams.payment_stream(spark, str(incoming), files_per_batch=1)
        months = streams.stream_monthly_revenue_into(spark, stream, revenue)
    assert_matches_sql(clean, tiny, tables.LOAD_PAYMENTS_SQL)
    assert_matches_sql(months, tiny, reports.MONTHLY_REVENUE_SQL)


def test_streaming_pca_equals_batch(spark, tiny, tmp_path):
    staged = tmp_path / "images"
    staged.mkdir()
    _stage(os.path.join(tiny, "garment_images.parquet"), staged, 3, "image_id", extra_copies=True)
    state = str(tmp_path / "state")
    _leave_half_written(f"{state}/cells/batch=0")
    stream = pca_stream.image_stream(spark, str(staged), files_per_batch=1)
    got = {r["component"]: r for r in pca_stream.streaming_pca_into(spark, stream, state, k=5).collect()}
    want = {r["component"]: r for r in garment.pca_garment(spark, tiny, k=5).collect()}
    for c in range(5):
        assert got[c]["explained_variance"] == pytest.approx(want[c]["explained_variance"], rel=1e-8)
        assert abs(np.dot(got[c]["loadings"], want[c]["loadings"])) == pytest.approx(1.0, abs=1e-6)


def test_streams_read_tables_of_several_part_files(spark, tiny, tmp_path):
    for name, order in (("payments", "RecordedAt"), ("garment_images", "image_id")):
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        _stage(os.path.join(tiny, f"{name}.parquet"), folder, 3, order)
    assert_matches_sql(streams.stream_monthly_revenue(spark, str(tmp_path)), tiny, reports.MONTHLY_REVENUE_SQL)
    assert pca_stream.streaming_pca_moments(spark, str(tmp_path)).count() == 10
