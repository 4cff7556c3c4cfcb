"""Plans stay in the JVM and read only the columns they need."""

from admarts.plans import marts


def test_mart_plan_has_no_python_and_prunes_columns(spark, small_dir):
    plan = marts.mart_by_hardware_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "file_name" not in plan and "arrived_at" not in plan
