"""Run a scheduled job: ``python -m turfstat <job> --base <exports> [options]``, or
``spark-submit turfstat/__main__.py <job> ...`` with the package on the Python path.

Jobs: ``weekly-report`` (load the week's exports, replace that report week),
``report-backfill`` (recompute every stored report week), ``load-weekly`` (load every routed
weekly workbook), ``monthly-load`` (one monthly report), ``route-append`` (weekly route export), ``backfill-labels`` (fill NULL service
labels), ``snapshot-history`` (append flattened call-centre snapshots).
"""

from __future__ import annotations

import argparse

from turfstat.plans import jobs
from turfstat.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="turfstat", description="Run a scheduled turfstat job.")
    parser.add_argument("job", choices=["weekly-report", "report-backfill", "load-weekly", "monthly-load", "route-append",
                                        "backfill-labels", "snapshot-history"])
    parser.add_argument("--base", required=True, help="folder holding the delivered tables")
    parser.add_argument("--database", default="turfstat", help="catalog database of the stored tables")
    parser.add_argument("--as-of", default=None, help="run date (YYYY-MM-DD); defaults per job")
    parser.add_argument("--report", default=None, help="monthly report name for monthly-load")
    parser.add_argument("--hours-scope", default="all", choices=["all", "week"])
    parser.add_argument("--first-names", default="equal", choices=["equal", "prefix"],
                        help="how report-backfill matches technicians to payroll names")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"turfstat-{args.job}")
    wh = jobs.Warehouse(args.database).create(spark)
    as_of = {"as_of": args.as_of} if args.as_of else {}
    if args.job == "weekly-report":
        jobs.run_weekly_report(spark, args.base, wh, hours_scope=args.hours_scope, **as_of)
    elif args.job == "report-backfill":
        jobs.run_report_backfill(spark, wh, args.first_names)
    elif args.job == "load-weekly":
        jobs.load_weekly_exports(spark, args.base, wh)
    elif args.job == "monthly-load":
        if not args.report:
            parser.error("monthly-load needs --report")
        missing = jobs.run_monthly_load(spark, args.base, wh, args.report, **as_of)
        for column, count in jobs.last_profile.get(args.report, {}).items():
            print(f"loaded {column}: {count}")
        for row in missing.collect():
            print(f"missing delivery: {row['report']} {row['branch']} {row['period']} -> {row['action']}")
        if any(row["action"] == "fail" for row in missing.collect()):
            raise SystemExit(1)
    elif args.job == "route-append":
        for row in jobs.run_weekly_route_append(spark, args.base, wh, **as_of).collect():
            print(f"missing delivery: {row['branch']}")
    elif args.job == "backfill-labels":
        jobs.backfill_service_labels(spark, args.base, wh)
    else:
        jobs.run_snapshot_history(spark, args.base, wh)
    spark.stop()


if __name__ == "__main__":
    main()
