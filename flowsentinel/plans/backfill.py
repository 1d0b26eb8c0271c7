"""The batch audit job: every output of one run over all stored messages.

Usage::

    spark-submit flowsentinel/plans/backfill.py --tables <folder> --out <folder>

writes, under ``--out``:

* ``records/``     audit records, Parquet partitioned by local event date;
* ``quarantine/``  messages that cannot become flows, by reason;
* ``alarms/``      one JSON alarm message per abnormal record (or a Kafka topic);
* ``documents/``   the all-text document index keyed by ``pid``;
* ``state_keys/``  the key/value store with the final address bindings.

With ``--result-url`` and ``--result-table`` the documents, without their URL, are
also added to a relational table. The records feed several outputs, so they are
computed once, into the shared checkpoint folder.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from flowsentinel.operators.records import RECORD_COLUMNS, alarm_messages, audit_documents
from flowsentinel.plans.audit import Audit, AuditSettings
from flowsentinel.plans.queries import state_store_refresh
from flowsentinel.session import build_session, cut_lineage
from flowsentinel.sinks import writers


def run_backfill(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    settings: AuditSettings | None = None,
    result_url: str | None = None,
    result_table: str = "t_result",
    result_properties: dict[str, str] | None = None,
) -> Audit:
    """Write every output of one audit; ``result_url`` is the JDBC address of the result table's database."""
    audit = Audit.from_dir(spark, tables_dir, settings)
    records = cut_lineage(spark, audit.records.select(*RECORD_COLUMNS))
    writers.write_records(records, os.path.join(out_dir, "records"), audit.s.zone)
    writers.write_quarantine(audit.quarantine, os.path.join(out_dir, "quarantine"))
    writers.publish_alarms(alarm_messages(records), os.path.join(out_dir, "alarms"))
    writers.write_documents(audit_documents(records), os.path.join(out_dir, "documents"))
    if result_url:
        writers.append_result_table(audit_documents(records).drop("url"), result_url, result_table, result_properties)
    writers.write_state_store(state_store_refresh(spark, tables_dir), os.path.join(out_dir, "state_keys"))
    return audit


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--tables", required=True, help="folder with the input tables")
    p.add_argument("--out", required=True, help="folder for the outputs")
    p.add_argument("--result-url", help="JDBC address of the database with the result table")
    p.add_argument("--result-table", default="t_result", help="name of the result table")
    args = p.parse_args(argv)
    spark = build_session("flowsentinel-backfill")
    run_backfill(spark, args.tables, args.out, result_url=args.result_url, result_table=args.result_table)


if __name__ == "__main__":
    main()
