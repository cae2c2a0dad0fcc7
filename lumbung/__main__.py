"""Command-line runner: ``python -m lumbung <job> --input DIR --output DIR [options]``.

Submit it with ``spark-submit`` on a cluster (the session then comes from the
submission), or run it directly for a local session.  ``--input`` is a
folder of ``<table>.parquet`` tables unless the job says otherwise.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from lumbung.plans import customers, gems, ingest, ledger, models, products, students, text
from lumbung.streaming import lines, sales


def _jobs():
    return {
        "clean-customers": lambda s, a: customers.run_clean_customers(s, a.input, a.output),
        "customer-features": lambda s, a: customers.run_customer_features(s, a.input, a.output),
        "prepare-products": lambda s, a: products.run_prepare_products(s, a.input, a.output),
        "salary-regression": lambda s, a: models.run_salary_regression(s, a.input, a.output).first().asDict(),
        "shopper-clustering": lambda s, a: [r.asDict() for r in models.run_shopper_clustering(s, a.input, a.output).collect()],
        "word-count": lambda s, a: text.run_word_count(s, a.input, a.output),
        "reduce-pair-counts": lambda s, a: text.run_reduce_pair_counts(s, a.input, a.output),
        "csv-ingest": lambda s, a: ingest.run_csv_dataset_ingest(s, a.input, a.output),
        "student-docs-ingest": lambda s, a: {"rejected": students.run_student_docs_ingest(s, a.input, a.output)},
        "student-writes": lambda s, a: students.run_student_writes(s, a.input, a.output, a.current),
        "student-updates": lambda s, a: students.run_student_updates(s, a.input, a.output),
        "student-history": lambda s, a: students.run_student_history(s, a.input, a.output),
        "delivery-counts": lambda s, a: ledger.run_delivery_counts(s, a.input, a.output),
        "sales-ledger": lambda s, a: ledger.run_sales_ledger(s, a.input, a.output),
        "log-index": lambda s, a: text.run_log_search_index(s, a.input, a.output),
        "gem-prices": lambda s, a: gems.run_gem_price_regression(s, a.input, a.output),
        "topic-replay": lambda s, a: sales.run_topic_replay(s, a.input, a.output, a.checkpoint, a.glob).count(),
        "publish-sales": lambda s, a: sales.run_transaction_publish(s, a.input, a.output, a.checkpoint, a.glob, a.topic),
        "sales-monitor": lambda s, a: sales.monitor_sales(
            s, a.input, a.output, a.checkpoint, a.start, a.seconds, glob=a.glob
        ),
        "employee-import": lambda s, a: ingest.import_employees(
            s, a.url, a.output, a.table or "employees", a.split_by, a.partitions
        ).count(),
        "sales-totals-stream": lambda s, a: sales.run_sales_totals_stream(
            s, a.input, a.output, a.checkpoint, glob=a.glob, max_per_batch=a.max_per_batch
        ).count(),
        "sales-changed-totals": lambda s, a: sales.run_sales_changed_totals(
            s, a.input, a.output, a.checkpoint, glob=a.glob, max_per_batch=a.max_per_batch
        ).count(),
        "sales-windowed-totals": lambda s, a: sales.run_sales_windowed_totals(
            s, a.input, a.output, a.checkpoint, glob=a.glob, max_per_batch=a.max_per_batch
        ).count(),
        "sales-live-ledger": lambda s, a: sales.run_sales_live_ledger(
            s, a.input, a.output, a.checkpoint, a.glob, a.max_per_batch
        ).count(),
        "sales-bursts": lambda s, a: sales.run_sales_bursts(
            s, a.input, a.output, a.checkpoint, a.pause, glob=a.glob, max_per_batch=a.max_per_batch
        ).count(),
        "log-sink": lambda s, a: lines.run_log_sink(s, a.input, a.output, a.checkpoint, a.max_per_batch or 1).count(),
        "frequent-words": lambda s, a: [
            r.asDict() for r in lines.run_frequent_words(s, a.input, a.output, a.checkpoint, max_files=a.max_per_batch or 1).collect()
        ],
        "word-count-stream": lambda s, a: lines.run_word_count_stream(
            s, a.input, a.output, a.checkpoint, max_files=a.max_per_batch or 1
        ).count(),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lumbung", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(_jobs()))
    parser.add_argument("--input", help="input folder (tables, text files or a topic folder / kafka://host:port)")
    parser.add_argument("--output", required=True, help="output folder; must not exist for batch jobs")
    parser.add_argument("--checkpoint", help="checkpoint folder for streaming jobs")
    parser.add_argument("--max-per-batch", type=int, default=None, help="files or offsets per micro-batch")
    parser.add_argument("--glob", help="file-name pattern selecting the topic files inside a topic folder")
    parser.add_argument("--topic", help="broker topic that publish-sales writes to")
    parser.add_argument("--start", choices=["latest", "earliest"], default="latest", help="where sales-monitor begins")
    parser.add_argument("--seconds", type=int, default=5, help="interval of sales-monitor")
    parser.add_argument("--pause", default="10 minutes", help="longest time between two sales of one burst")
    parser.add_argument("--current", help="stored student table that student-writes continues")
    parser.add_argument("--url", help="JDBC URL for the employee import")
    parser.add_argument("--table", help="source table for the employee import")
    parser.add_argument("--split-by", help="numeric column splitting the import into ranges")
    parser.add_argument("--partitions", type=int, default=1, help="parallel reads for the import")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lumbung-{args.job}").getOrCreate()
    result = _jobs()[args.job](spark, args)
    if result is not None:
        print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
