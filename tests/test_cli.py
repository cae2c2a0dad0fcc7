"""The command-line runner writes a job's outputs to the given folder."""

from __future__ import annotations

import json
import os

from lumbung.__main__ import main


def test_clean_customers_job(spark, odd, scratch, capsys):
    out = os.path.join(scratch, "clean")
    main(["clean-customers", "--input", odd, "--output", out])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["row_counts"]["input"] == spark.read.parquet(os.path.join(odd, "pelanggan.parquet")).count()
    assert spark.read.parquet(os.path.join(out, "cleaned")).count() == report["row_counts"]["cleaned"]


def test_reduce_pair_counts_job_writes_tab_lines(spark, odd, scratch):
    out = os.path.join(scratch, "pairs")
    main(["reduce-pair-counts", "--input", odd, "--output", out])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(len(line.split("\t")) == 2 for line in lines)


def test_changed_totals_stream_job(spark, odd, scratch):
    out, ckpt = os.path.join(scratch, "changed"), os.path.join(scratch, "ckpt")
    main(["sales-changed-totals", "--input", odd, "--glob", "txn_messages.parquet", "--output", out,
          "--checkpoint", ckpt])
    assert os.path.isdir(os.path.join(out, "batch_id=0"))


def test_student_writes_continue_a_stored_table(spark, odd, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    main(["student-writes", "--input", odd, "--output", first])
    main(["student-writes", "--input", odd, "--output", second, "--current", first])
    stored = spark.read.parquet(first)
    assert stored.count() > 0 and stored.exceptAll(spark.read.parquet(second)).isEmpty()
