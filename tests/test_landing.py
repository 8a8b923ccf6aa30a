"""Landing folders: whole documents, one run at a time, and file listings. The documents are made up."""

import os
from datetime import datetime

from surveyforge.plans import reviews
from surveyforge.sources.landing import list_files, read_documents

RUNS = [datetime(2024, 5, 1), datetime(2024, 5, 8, 6, 30)]


def land(folder):
    for i, run in enumerate(["20240501T000000", "20240508T063000"]):
        os.makedirs(f"{folder}/run={run}/late", exist_ok=True)
        for name in ("1.json", "2.json"):
            with open(f"{folder}/run={run}/{name}", "w") as out:
                out.write('{"id": %s,\n "name": "Ä\\n%d", "oc_info": {"medianScore": 87.50}}\n' % (name[0], i))


def test_documents_are_read_whole_and_by_run(spark, scratch_dir):
    land(scratch_dir)
    found = read_documents(spark, scratch_dir)
    assert sorted((r.path, r.run_ts) for r in found.collect()) == [
        (f"run={run}/{i}.json", at) for run, at in zip(("20240501T000000", "20240508T063000"), RUNS, strict=True) for i in (1, 2)]
    info = reviews.build_histories(found).critic_info.collect()
    assert sorted((r.id, r.name, r.medianscore) for r in info) == [(i, f"Ä\n{k}", "87.50") for i in (1, 2) for k in (0, 1)]
    one = read_documents(spark, scratch_dir, RUNS[1])
    assert one.count() == 2
    assert "PartitionFilters: [isnotnull(run" in one._jdf.queryExecution().executedPlan().toString()


def test_documents_as_a_stream_give_the_same(spark, scratch_dir):
    land(scratch_dir + "/in")
    stream = read_documents(spark, scratch_dir + "/in", stream=True)
    run = lambda: stream.writeStream.format("parquet").option("path", scratch_dir + "/out").option(
        "checkpointLocation", scratch_dir + "/checkpoint").trigger(availableNow=True).start().awaitTermination()
    run()
    run()
    assert sorted(spark.read.parquet(scratch_dir + "/out").collect()) == sorted(read_documents(spark, scratch_dir + "/in").collect())


def test_listing_has_nested_files_and_no_folders(spark, scratch_dir):
    land(scratch_dir)
    assert sorted(r.path.split("/", 1)[1][-30:] for r in list_files(spark, scratch_dir).collect()) == sorted(
        f"{scratch_dir}/run={run}/{i}.json"[-30:] for run in ("20240501T000000", "20240508T063000") for i in (1, 2))
