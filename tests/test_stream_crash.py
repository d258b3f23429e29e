"""A micro-batch that dies after writing part of its output is replayed exactly once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from churnkit.plans import kpis, staging
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.sources.raw import read_raw
from churnkit.streaming import state as stream_state
from churnkit.streaming import tickets as stream_tickets
from churnkit.streaming import usage as stream_usage
from tests.compare import normalized_rows


def rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


@pytest.fixture()
def landing(spark, sf_dir):
    dest = tempfile.mkdtemp(prefix="crash-landing-")
    for name in (RAW_CUSTOMERS, RAW_LABELS):
        read_raw(spark, sf_dir, name).write.parquet(f"{dest}/{name}.parquet")
    for name in (RAW_USAGE, RAW_TICKETS):
        read_raw(spark, sf_dir, name).repartition(4).write.parquet(f"{dest}/{name}.parquet")
    return dest


def failing_once(monkeypatch, root_part, batch_id):
    """Make the first write of ``root_part`` for ``batch_id`` fail after the data is written."""
    original = stream_state.BatchVersions.write
    state = {"failed": False}

    def write(self, df, bid):
        if bid == batch_id and root_part in self.root and not state["failed"]:
            state["failed"] = True
            df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
                f"{self.root}/v={bid}")
            raise RuntimeError("executor lost (simulated)")
        return original(self, df, bid)

    monkeypatch.setattr(stream_state.BatchVersions, "write", write)
    return state


def test_usage_features_survive_a_failed_batch(spark, landing, monkeypatch):
    state = failing_once(monkeypatch, "usage_features/result", 1)
    with pytest.raises(Exception):
        stream_usage.stream_usage_features(spark, landing, 1)
    assert state["failed"]
    monkeypatch.undo()
    final = stream_usage.stream_usage_features(spark, landing, 1)
    assert rows(final) == rows(kpis.usage_features(spark, landing))


def test_ticket_dedup_survives_a_failed_batch(spark, landing, monkeypatch):
    state = failing_once(monkeypatch, "ticket_dedup/staged", 2)
    with pytest.raises(Exception):
        stream_tickets.stream_ticket_dedup(spark, landing, 1)
    assert state["failed"]
    monkeypatch.undo()
    final = stream_tickets.stream_ticket_dedup(spark, landing, 1)
    assert rows(final) == rows(staging.stage_tickets(spark, landing))
    assert final.agg(F.count(F.lit(1))).first()[0] == final.select("ticket_id").distinct().count() + \
        (1 if final.where(F.col("ticket_id").isNull()).count() else 0)
