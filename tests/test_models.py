"""Stored models and their declared tests (rows made up for the test)."""

from strata.plans.models import column_test_failures, literal_rows, materialize
from strata.workspace import run_dir


def test_models_kept_as_table_view_or_lazily(spark):
    boats = literal_rows(spark, [("Tern", 7.5, 2), ("Skua", 9.25, None), ("Tern", 6.0, 4)], ["boat", "metres", "berths"])
    assert boats.schema.simpleString() == "struct<boat:string,metres:double,berths:bigint>"
    stored = materialize(boats, "boats", "table", run_dir(spark, "model"))
    long_ones = materialize(stored.filter("metres > 7"), "long_boats", "view")
    assert spark.table("long_boats").count() == long_ones.count() == 2
    assert materialize(boats, "unused", "ephemeral") is boats
    assert column_test_failures(stored, "boat") == {"unique": 1, "not_null": 0}
    assert column_test_failures(stored, "berths") == {"unique": 0, "not_null": 1}
