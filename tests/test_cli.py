"""The command line runs a job over a data folder and writes its result."""

from __future__ import annotations

from sitelens.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    main(["list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs())
    assert any(line.startswith("rank_in_province ") for line in listed)


def test_a_job_writes_its_result(spark, sf001, scratch):
    main(["top_n_by_metric", "--data", sf001, "--param", "n=3", "--param", "metric=subcategory_ratio",
          "--out", f"{scratch}/top"])
    rows = spark.read.parquet(f"{scratch}/top").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    ratios = [r["subcategory_ratio"] for r in rows]
    assert ratios == sorted(ratios, reverse=True)
