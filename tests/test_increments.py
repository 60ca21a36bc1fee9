"""Versioned tables and later deliveries of documents."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.plans import finance as fin
from starload.plans import finance_queries as fq
from starload.plans import increments
from starload.sources.tables import Tables
from starload.sources.versioned import VersionedTable
from table_helpers import data_folder

CUTOFF = "2017-07-01 00:00:00"


def new_table(spark, schema, column):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"), schema, column)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_increment_ends_like_a_whole_load(spark, folder):
    t = Tables(spark, data_folder(folder))
    first, later = increments.split_deliveries(t.doc_headers, CUTOFF)
    assert rows_of(first.unionByName(later)) == rows_of(t.doc_headers)
    whole = fin.accounting_transactions(t.doc_headers, t.companies, t.fiscal_periods)
    table = new_table(spark, whole.schema, "source_system")
    loaded = increments.load_transactions(table, first, t.companies, t.fiscal_periods)
    applied = increments.apply_increment(table, later, t.companies, t.fiscal_periods)
    assert rows_of(table.read()) == rows_of(whole)
    again = increments.apply_increment(table, later, t.companies, t.fiscal_periods)
    assert {r.action for r in increments.transaction_changes(table.read(applied), table.read(again)).collect()} == {"unchanged"}

    old, new = ({r.transaction_id: r for r in table.read(v).collect()} for v in (loaded, applied))
    expected = Counter()
    for key in old.keys() | new.keys():
        action = "removed" if key not in new else "inserted" if key not in old else "unchanged" if old[key] == new[key] else "updated"
        expected[key, (new.get(key) or old[key]).source_system, action] += 1
    assert rows_of(fq.transaction_increment_load(spark, data_folder(folder))) == expected
    if folder == "sf0.01":
        assert {k[2] for k in expected} == {"removed", "inserted", "unchanged", "updated"}


def test_only_touched_partitions_are_written(spark):
    t = Tables(spark, data_folder("sf0.01"))
    whole = fin.accounting_transactions(t.doc_headers, t.companies, t.fiscal_periods)
    table = new_table(spark, whole.schema, "source_system")
    increments.load_transactions(table, t.doc_headers, t.companies, t.fiscal_periods)
    before = table.read().withColumn("file", F.input_file_name())
    source = before.select("source_system").first()[0]
    one = t.doc_headers.where(F.col("source_system") == source).orderBy("company", "doc_no", "fiscal_year", "changed_at").limit(3)
    files = {r[0]: r[1] for r in before.groupBy("source_system").agg(F.collect_set("file")).collect()}
    increments.apply_increment(table, one, t.companies, t.fiscal_periods)
    after = {r[0]: r[1] for r in table.read().withColumn("file", F.input_file_name()).groupBy("source_system").agg(F.collect_set("file")).collect()}
    assert {s for s in files if sorted(files[s]) != sorted(after[s])} == {source}


def test_a_stopped_load_leaves_the_earlier_version(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c/ é")], "id long, part string")
    table = new_table(spark, rows.schema, "part")
    assert table.version() == 0 and table.read().count() == 0
    table.replace(rows, ["a", "b", "c/ é"])

    def stopped(*_):
        raise RuntimeError("simulated loss of the driver before the switch")

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_publish", stopped)
        with pytest.raises(RuntimeError):
            table.replace(rows.withColumn("id", F.lit(9).cast("long")), ["a", "b"])
    assert rows_of(table.read()) == rows_of(rows) and table.version() == 1
    table.replace(rows.where("id = 1").withColumn("id", F.lit(7).cast("long")), ["a", "b"])
    assert sorted(map(tuple, table.read().collect())) == [(3, "c/ é"), (7, "a")]
    assert rows_of(table.read(1)) == rows_of(rows)
    assert [tuple(r) for r in table.read(only=["a"]).collect()] == [(7, "a")]


def test_two_loads_cant_make_the_same_version(spark):
    rows = spark.createDataFrame([(1, "a")], "id long, part string")
    table = new_table(spark, rows.schema, "part")
    table.replace(rows, ["a"])
    with pytest.raises(RuntimeError):
        table._publish({}, 1)
    assert os.listdir(table.path)
