"""Plan shape: pushdown, pruning, no Python in the hot path, few shuffles."""

from objectloom.plans import runs
from objectloom.plans.jobs import generate_pairs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generate_stays_in_the_jvm_and_never_shuffles_unique_rows(spark, sf001):
    df = generate_pairs(runs.occurrence(spark, sf001))
    plan = plan_of(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # unique records stream through a broadcast anti-join; only keys and copies are shuffled
    assert "BroadcastHashJoin [recordKey" in plan and "LeftAnti" in plan
    lines = plan.splitlines()
    anti = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    assert "Exchange" not in lines[anti + 1]
    assert "PushedFilters: [IsNotNull(basisOfRecord), EqualTo(basisOfRecord,PRESERVED_SPECIMEN)]" in plan
    assert "recordedByID" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = plan_of(runs.run_filter_specimens(spark, sf001))
    assert "EqualTo(basisOfRecord,PRESERVED_SPECIMEN)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert read_schema.strip().startswith("struct<recordKey:bigint,datasetKey:string,basisOfRecord:string>")


def test_handles_listed_from_keys_only(spark, sf001):
    plan = plan_of(runs.run_list_handles(spark, sf001))
    assert "ReadSchema: struct<row_key:string>" in plan


def test_batch_lookups_do_not_shuffle_the_store(spark, sf001):
    from objectloom.operators import requests as rq

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = runs.store(spark, sf001)
        reqs = runs.requests(spark, sf001)
        for df in (rq.get_objects(store, reqs.where("op = 'get'")),
                   rq.merge_objects(store, reqs.where("op IN ('create', 'update')"))):
            plan = plan_of(df)
            assert "BroadcastHashJoin" in plan
            store_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "row_key" in line]
            assert store_scan
            # the store is read straight into the broadcast join, never into an exchange
            idx = plan.splitlines().index(store_scan[0])
            above = plan.splitlines()[idx - 1]
            assert "Exchange" not in above
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
