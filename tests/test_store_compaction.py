"""Compacting a result store changes no row, whatever happens meanwhile."""

import random

import pytest

from colcensus.sinks.keyed_store import KeyedStore

SCHEMA = "job_id string, result string"


@pytest.fixture
def filled(spark, tmp_path):
    """A store of many small writes, and what it should hold."""
    r, store, held = random.Random(1), KeyedStore(spark, str(tmp_path / "a store"), "job_id"), {}
    for n in range(12):
        rows = {f"j{r.randint(0, 9)}": r.choice(["", None, f"r{n}"]) for _ in range(4)}
        store.write(spark.createDataFrame(list(rows.items()), SCHEMA))
        held |= rows
    return store, held


def content(store):
    rows = store.read_all().collect()
    assert len(rows) == len({r.job_id for r in rows})
    return {r.job_id: r.result for r in rows}


def test_rows_stay_the_same(spark, filled):
    store, held = filled
    begun = store.read_all()  # a reader from before
    assert content(store) == held
    store.compact()
    assert len(store.generations()) == 1 and content(store) == held
    assert {r.job_id: r.result for r in begun.collect()} == held
    store.compact()
    assert store.remove_merged() == 12 and content(store) == held
    store.write(spark.createDataFrame([("j1", "new")], SCHEMA))
    store.compact()
    assert store.remove_merged() == 2
    assert content(store) == held | {"j1": "new"} and store.read("j1").first().result == "new"


def test_a_write_that_ends_during_a_compaction_is_kept_in_its_order(spark, filled, monkeypatch):
    store, held = filled
    other, write = KeyedStore(spark, store.path, "job_id"), KeyedStore._write_generation

    def meanwhile(self, rows, gen):
        if self is store:  # one write is older than some merged ones, one is newer
            other.write(spark.createDataFrame([("j1", "early"), ("early", "x")], SCHEMA), generation="t0")
            other.write(spark.createDataFrame([("j2", "late")], SCHEMA))
        write(self, rows, gen)

    monkeypatch.setattr(KeyedStore, "_write_generation", meanwhile)
    store.compact()
    expected = {"j1": "early", "early": "x"} | held | {"j2": "late"}
    assert content(store) == expected
    assert other.remove_merged() == 0
    store.remove_merged()
    assert content(store) == expected


@pytest.mark.parametrize("step", ["_write_generation", "_names"])
def test_a_compaction_that_is_cut_off_can_be_run_again(spark, filled, monkeypatch, step):
    store, held = filled
    real, calls = getattr(KeyedStore, step), []

    def stops(self, *args):
        out = real(self, *args)
        calls.append(args)
        if step == "_write_generation" or len(calls) == 4:  # the merged rows are written, their list is not
            raise KeyboardInterrupt
        return out

    monkeypatch.setattr(KeyedStore, step, stops)
    with pytest.raises(KeyboardInterrupt):
        store.compact()
    monkeypatch.undo()
    assert store.merged() == set() and content(store) == held
    store.compact()
    store.remove_merged()
    assert len(store.generations()) == 1 and content(store) == held
