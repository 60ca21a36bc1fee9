import json
import os

from starload.plans import escalation_queries as eq
from starload.session import new_folder
from starload.sources.writers import overwrite_dynamic, overwrite_static
from table_helpers import data_folder


def test_replacing_a_partition_with_no_rows_empties_it(spark):
    path = new_folder(spark, "parts")
    rows = spark.createDataFrame([("A", 1), ("B", 2)], "src string, v int")
    overwrite_dynamic(rows, path, ["src"])
    assert [tuple(r) for r in overwrite_static(rows.limit(0), path, {"src": "B"}).select("src", "v").collect()] == [("A", 1)]


def test_poll_messages_are_bounded_and_hold_every_changed_action(spark):
    folder = data_folder("sf0.01")
    rows = eq.change_poll_extract(spark, folder).collect()
    assert max(r.row_count for r in rows) <= 1000
    sent = sorted(x[0] for r in rows if r.topic == "esc_action" for x in json.loads(r.value))
    assert sent and len(sent) == len(set(sent))
    assert all(len(json.loads(r.value)) == r.row_count for r in rows)


def test_a_second_run_leaves_the_first_result_readable(spark):
    folder = os.path.join(data_folder("sf0.001"))
    first = eq.email_person_lookup(spark, folder)
    count = first.count()
    assert eq.email_person_lookup(spark, folder).count() == count == first.count()
