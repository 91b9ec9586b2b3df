"""One function per job, each taking (spark, folder) and returning a DataFrame.

``folder`` holds the feed tables as Parquet files (distributor_roster,
feed_deliveries, sla_exemptions, landing_csv_lines, outbox_payloads,
dispatch_log). Parameters take their documented defaults: the run date is
2024-12-31, the SLA three business days, reminders in test mode. Jobs that
write (sinks, audit logs, curated tables, streams) write under a fresh folder
inside the session's shared checkpoint folder and return a read of what they
wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.operators import curation, dispatch as dsp, freshness as fr, history, ingest, quality
from feedwatch.operators import cadence, justification, mistyped, pacing, periods, reminders as rm, repair, resume, risk, volume
from feedwatch.operators.transport import RuleTransport
from feedwatch.functions.dates import wall_clock
from feedwatch.plans import backtest, daily, editions, landing
from feedwatch.policy import Policy
from feedwatch.session import new_work_dir
from feedwatch.sources import catalog, files, published, tables as T
from feedwatch.streaming import changelog, jobs as streaming

AS_OF = dt.date(2024, 12, 31)
RUN_ID = "run-20241231-0700"
RUN_TS = dt.datetime(2024, 12, 31, 7, 0, 0)
RESUME_TS = dt.datetime(2024, 12, 31, 9, 0, 0)
HISTORY_FROM = dt.date(2024, 10, 1)
HISTORY_TO = dt.date(2024, 12, 31)
HOLIDAYS = {dt.date(2024, 11, 15), dt.date(2024, 11, 20), dt.date(2024, 12, 25)}
YEAR_FROM = dt.date(2024, 1, 1)
PREVIOUS_RUN = dt.date(2024, 12, 20)
REMIND_FROM = dt.date(2024, 12, 1)
REMIND_TO = dt.date(2024, 12, 31)
SKIP_IDS = ("D00000101", "D00000104")
#: A leap day, a stretch across two years, a quarter, and everything up to the last mistyped date.
PERIODS = [(dt.date(2024, 2, 29), dt.date(2024, 2, 29)), (dt.date(2023, 11, 17), dt.date(2024, 9, 4)),
           (HISTORY_FROM, HISTORY_TO), (dt.date(2023, 1, 1), dt.date(2044, 12, 31))]
INCREMENTAL_SPLIT = dt.date(2024, 12, 1)


def _inputs(spark: SparkSession, folder: str):
    return T.roster(spark, folder), T.deliveries(spark, folder), T.exemptions(spark, folder)


def _new_name(purpose: str) -> str:
    """A name for a table that no earlier run has used."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


# --- rollup, consolidation and the SLA check -------------------------------------------

def delivery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Latest invoice date, latest file date and total rows per roster distributor and tax id."""
    return fr.delivery_rollup(T.deliveries(spark, folder), T.roster(spark, folder))


def consolidated_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row with its latest dates, day-first text dates, total rows and never-delivered flag."""
    return fr.consolidated_status(T.roster(spark, folder), T.deliveries(spark, folder))


def late_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Distributors late on 2024-12-31 under the three-business-day SLA, with days overdue."""
    return fr.late_distributors(*_inputs(spark, folder), Policy(as_of=AS_OF))


def skip_for_run(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024-12-31 late set with two distributors left out of monitoring for this run."""
    return fr.late_distributors(*_inputs(spark, folder), Policy(as_of=AS_OF, skip=SKIP_IDS))


def exemption_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Exempt distributors that would be late without their exemption, with its reason."""
    return fr.exemption_effect(*_inputs(spark, folder), Policy(as_of=AS_OF))


def business_days_since_last_file(spark: SparkSession, folder: str) -> DataFrame:
    """Business days from each rollup row's latest file to the run date."""
    return fr.business_days_since_last_file(delivery_rollup(spark, folder), AS_OF)


def order_by_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup numbered from the stalest latest file to the freshest."""
    return fr.order_by_staleness(delivery_rollup(spark, folder))


def never_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Roster distributors with no delivery at all."""
    return fr.never_delivered(T.roster(spark, folder), T.deliveries(spark, folder))


def delivery_status_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery with its calendar-day status on the run date, oldest file first."""
    return fr.delivery_status_listing(T.deliveries(spark, folder), AS_OF)


def age_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries aged at most two calendar days, and more than three, on the run date."""
    return fr.age_bucket_counts(T.deliveries(spark, folder), AS_OF)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the 2024-12-31 check: monitored, on time, late, exemptions, payloads, mode."""
    return fr.run_summary(*_inputs(spark, folder), Policy(as_of=AS_OF))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the daily check."""
    return fr.row_counts(*_inputs(spark, folder), Policy(as_of=AS_OF))


# --- reminders ---------------------------------------------------------------------------

def recipient_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned addresses and the production recipient and copy list of every roster row."""
    return rm.recipient_routing(T.roster(spark, folder))


def roster_contact_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality class of each roster row's main contact address."""
    return rm.contact_quality(T.roster(spark, folder))


def reminder_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Compose the payloads of the late rows and write them as JSON lines for dispatch."""
    policy = Policy(as_of=AS_OF)
    late = fr.late_rows(*_inputs(spark, folder), policy)
    payloads = rm.build_payloads(late, policy)
    table = _new_name("reminders")
    files.sink_payload_json(payloads, table, new_work_dir(spark, "reminder_payloads"))
    return spark.table(table)


def analyst_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One digest per internal analyst with all late distributors in their care."""
    return rm.analyst_digest(fr.late_rows(*_inputs(spark, folder), Policy(as_of=AS_OF)))


def encode_payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON text each waiting payload would be posted as, nulls kept."""
    return rm.encode_payload_json(T.outbox(spark, folder))


def preview_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The first waiting payload, without its metadata, for a person to check."""
    return rm.preview_payload(T.outbox(spark, folder), 1)


# --- dispatch and the audit log ----------------------------------------------------------

def dispatch_and_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run dispatch of the outbox: one audit entry per payload, logged under the run id."""
    return dsp.dispatch(T.outbox(spark, folder), new_work_dir(spark, "audit"), RUN_ID, RUN_TS, dry_run=True,
                        nested_record=True)


def live_dispatch_fake_transport(spark: SparkSession, folder: str) -> DataFrame:
    """Live dispatch through the rule-based stand-in transport (no network)."""
    work = new_work_dir(spark, "live_dispatch")
    transport = RuleTransport(divisor=7)
    return dsp.dispatch(T.outbox(spark, folder), f"{work}/audit", RUN_ID, RUN_TS, dry_run=False,
                        transport=transport)


def resume_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Resume run-20241231-0700: attempt only the payloads the run has not logged yet."""
    return resume.resume_dispatch(T.outbox(spark, folder), T.dispatch_log(spark, folder),
                                  new_work_dir(spark, "audit"), RUN_ID, RESUME_TS, dry_run=True)


def daily_sla_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run for 2024-12-31: late set, payload file, dry-run dispatch, audit and summary row."""
    return daily.daily_sla_run(*_inputs(spark, folder), new_work_dir(spark, "daily"), Policy(as_of=AS_OF))


def outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged attempt labelled OK or ERROR, with its copy list when present."""
    return dsp.outcome_report(T.dispatch_log(spark, folder))


def failed_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    """Failed dispatch attempts with distributor, subject and error message."""
    return dsp.failed_dispatches(T.dispatch_log(spark, folder))


def dispatch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, successful sends and failures per logged run."""
    return dsp.dispatch_totals(T.dispatch_log(spark, folder))


def audit_record(spark: SparkSession, folder: str) -> DataFrame:
    """One nested audit record per logged run: time, mode, totals and sorted entries."""
    return dsp.audit_records(T.dispatch_log(spark, folder))


def dispatch_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts grouped by error message, with distributors, runs and time range."""
    return dsp.dispatch_error_breakdown(T.dispatch_log(spark, folder))


def retry_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, distributors whose every attempt failed, with the latest error."""
    return dsp.retry_candidates(T.dispatch_log(spark, folder))


def repeat_reminded_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Distributors reminded successfully in at least three runs of December 2024."""
    return dsp.repeat_reminded(T.dispatch_log(spark, folder), REMIND_FROM, REMIND_TO, 3)


def reminder_suppression(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows already reminded successfully in the last two days, which today's run can skip."""
    late = fr.late_distributors(*_inputs(spark, folder), Policy(as_of=AS_OF))
    return dsp.reminder_suppression(late, T.dispatch_log(spark, folder), AS_OF, 2)


def reminder_justification(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distributor that really got a reminder was late by the files known at that moment."""
    return justification.reminder_justification(T.dispatch_log(spark, folder), T.deliveries(spark, folder),
                                                T.exemptions(spark, folder))


def reminder_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """The next file delivered after each successful reminder, and how many business days it took."""
    return dsp.reminder_effectiveness(T.dispatch_log(spark, folder), T.deliveries(spark, folder))


def distributor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery, tax id and reminder history per roster distributor."""
    return volume.distributor_scorecard(T.roster(spark, folder), T.deliveries(spark, folder),
                                        T.dispatch_log(spark, folder))


# --- data quality --------------------------------------------------------------------------

def duplicate_roster_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Roster ids listed more than once, which would send duplicate reminders."""
    return quality.duplicate_roster_ids(T.roster(spark, folder))


def tax_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Distributors that delivered under more than one tax id."""
    return quality.tax_id_conflicts(T.deliveries(spark, folder))


def tax_id_switch_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Tax id date ranges of multi-tax-id distributors, and whether they switch or overlap."""
    return quality.tax_id_switch_dates(T.deliveries(spark, folder))


def roster_tax_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, format and agreement with deliveries of each roster row's tax id."""
    return quality.roster_tax_id_check(T.roster(spark, folder), T.deliveries(spark, folder))


def future_dated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries dated after the day they were loaded."""
    return quality.future_dated_files(T.deliveries(spark, folder))


def late_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded more than two days after their file date."""
    return quality.late_loaded_files(T.deliveries(spark, folder), 2)


def duplicate_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows loaded more than once with identical content, with their copies."""
    return quality.duplicate_delivery_rows(T.deliveries(spark, folder))


def unknown_distributor_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of ids on no roster, per id, with volume and date range."""
    return quality.unknown_distributor_deliveries(T.deliveries(spark, folder), T.roster(spark, folder))


def repaired_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired log and the rows set aside, and judge every distributor by them."""
    work = new_work_dir(spark, "repaired_deliveries")
    roster, deliveries, exemptions = _inputs(spark, folder)
    repair.repaired_deliveries(deliveries).write.parquet(f"{work}/deliveries")
    repair.dated_ahead(deliveries).write.parquet(f"{work}/set_aside")
    repaired, aside = [spark.read.schema(schemas.DELIVERIES).parquet(f"{work}/{x}") for x in ("deliveries", "set_aside")]
    return repair.repaired_status(roster, repaired, aside, exemptions, late_distributors(spark, folder), Policy(as_of=AS_OF))


def delivery_file_name_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's name against its distributor's '<base_code>_<yyyyMMdd>.csv' convention."""
    return quality.delivery_file_name_check(T.deliveries(spark, folder), T.roster(spark, folder))


# --- volume and cadence --------------------------------------------------------------------

def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files and data rows per distributor and file date."""
    return volume.daily_volume(T.deliveries(spark, folder))


def weekday_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct delivery dates and files per distributor and day of the week."""
    return volume.weekday_delivery_profile(T.deliveries(spark, folder))


def approx_distributors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct distributors that delivered on each file date."""
    return volume.approx_distributors_per_day(T.deliveries(spark, folder))


def approx_row_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of rows per file, per distributor."""
    return volume.approx_row_count_quantiles(T.deliveries(spark, folder))


def volume_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Files more than five times below or above their distributor's median volume."""
    return volume.volume_anomaly_flags(T.deliveries(spark, folder))


def hub_branch_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files and data rows per distributor, branch and file date for branch-named files."""
    return volume.hub_branch_volume(T.deliveries(spark, folder))


def branch_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of at least three business days between the deliveries of each hub branch."""
    return volume.branch_delivery_gaps(T.deliveries(spark, folder), 3)


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of at least three business days between consecutive delivery dates of each distributor."""
    return volume.delivery_gaps(T.deliveries(spark, folder), 3)


def expected_next_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Cadence and expected next file of every roster distributor that has delivered."""
    roster_deliveries = T.deliveries(spark, folder).join(fr.roster_ids(T.roster(spark, folder)), "distributor_id",
                                                         "left_semi")
    return cadence.expected_next_delivery(roster_deliveries, AS_OF, 3)


def late_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on weekly history and score the week after the run date."""
    roster, deliveries, exemptions = _inputs(spark, folder)
    return risk.late_risk(roster, deliveries, exemptions, T.dispatch_log(spark, folder), AS_OF)


def volume_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per distributor, the day on which its daily volume changed most for good."""
    return volume.volume_change_points(T.deliveries(spark, folder))


def data_ready_times(spark: SparkSession, folder: str) -> DataFrame:
    """When each file date's data was there: first file, 95 percent of the distributors, all of them."""
    return volume.data_ready_times(T.deliveries(spark, folder))


def next_file_waiting_time(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of a file within n business days of the last one, per cadence of roster distributors."""
    listed = T.deliveries(spark, folder).join(fr.roster_ids(T.roster(spark, folder)), "distributor_id", "left_semi")
    return cadence.next_file_waiting_time(listed, AS_OF)


def rollup_for_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Store the deliveries in blocks of days, then answer four periods from them."""
    blocks = new_work_dir(spark, "delivery_blocks")
    periods.store_blocks(T.deliveries(spark, folder), blocks)
    return periods.rollup_for_periods(spark, blocks, T.roster(spark, folder), PERIODS)


def match_mistyped_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The roster ids nearest to each delivered id that is not on the roster."""
    return mistyped.match_mistyped_ids(T.deliveries(spark, folder), T.roster(spark, folder))


def paced_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """A send time for every waiting payload, at most ten a minute for each mail domain."""
    return pacing.paced_dispatch(T.outbox(spark, folder), RUN_TS, per_minute=10)


# --- history replay -------------------------------------------------------------------------

def sla_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the check per weekday; one output partition per run date."""
    hist = history.sla_history_by_day(*_inputs(spark, folder), HISTORY_FROM, HISTORY_TO)
    table = _new_name("sla_history")
    published.replace_partitions(hist, table, new_work_dir(spark, "sla_history"), "as_of")
    return spark.table(table).select(*history.HISTORY_SCHEMA.fieldNames())


def sla_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Late distributors of the last quarter of 2024 under SLAs of 1 to 5 days, with and without public holidays."""
    return backtest.sla_policy_backtest(*_inputs(spark, folder), HISTORY_FROM, HISTORY_TO, HOLIDAYS)


def republish_revised_days(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the late list of every weekday of 2024 as known that morning, then anew where later loads changed it."""
    table = _new_name("late_lists")
    editions.publish_late_lists(*_inputs(spark, folder), table, new_work_dir(spark, "late_lists"), YEAR_FROM, AS_OF)
    return spark.table(table).select(*editions.PUBLISHED_COLUMNS)


def compliance_rate_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """Share of weekday runs from October to December 2024 on which each distributor was on time."""
    return history.compliance_rate(*_inputs(spark, folder), HISTORY_FROM, HISTORY_TO)


def sla_breach_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Late weekday runs per distributor in October to December 2024, with the longest and open streaks."""
    return history.sla_breach_streaks(*_inputs(spark, folder), HISTORY_FROM, HISTORY_TO)


def late_set_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Distributors newly late, recovered or still late between 2024-12-20 and 2024-12-31."""
    return history.late_set_changes(*_inputs(spark, folder), PREVIOUS_RUN, AS_OF)


# --- landing files ----------------------------------------------------------------------------

def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: header check and counts of accepted, rejected and blank lines."""
    return ingest.landing_file_summary(T.landing_lines(spark, folder))


def landing_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landing lines per file and reason, with the first offending line."""
    return ingest.quarantine_report(T.landing_lines(spark, folder))


def landing_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: accepted lines already loaded, loaded with another row count, or not loaded."""
    return ingest.landing_load_reconciliation(T.landing_lines(spark, folder), T.deliveries(spark, folder))


def ingest_landing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landing lines once, quarantine the rejects and append the accepted rows."""
    work = new_work_dir(spark, "ingest")
    parsed = ingest.parse_landing_lines(T.landing_lines(spark, folder), keep_line=True)
    parsed.write.parquet(f"{work}/parsed")
    written = spark.read.parquet(f"{work}/parsed")
    rejects = written.where(~F.col("accepted")).select("file_path", "line_no", "reject_reason", "line")
    rejects.write.json(f"{work}/quarantine")
    table = f"feedwatch_{uuid.uuid4().hex[:12]}.deliveries"
    catalog.create_delivery_table(spark, table, location=f"{work}/table", schema_location=f"{work}/schema")
    accepted = written.where("accepted").select(
        "distributor_id", "tax_id", "invoice_date", "file_date", "row_count", "file_name",
        F.localtimestamp().alias("loaded_at"))
    catalog.append_table(accepted, table)
    return written.select(*ingest.PARSED_COLUMNS)


def load_landing_then_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files, then report whose late verdict they change and remind only who is still late."""
    work, table, load = new_work_dir(spark, "landed"), _new_name("deliveries"), "2024-12-31"
    # A folder of log files becomes part of the delivery table as it lies there; only the landed rows are written.
    published.attach_partition(spark, table, work, schemas.DELIVERIES, "load", "log", T.table_path(folder, "feed_deliveries"))
    landing.load_landing_files(T.landing_lines(spark, folder), table, work, load, RUN_TS)
    return landing.check_with_landed(T.roster(spark, folder), table, load, T.exemptions(spark, folder), work, _new_name("reminders"), Policy(as_of=AS_OF))


# --- tables, files and sinks ---------------------------------------------------------------------

def _new_table(spark: SparkSession, purpose: str) -> str:
    """A new typed delivery table whose schema and data folders live in the shared folder."""
    work = new_work_dir(spark, purpose)
    table = f"feedwatch_{uuid.uuid4().hex[:12]}.deliveries"
    catalog.create_delivery_table(spark, table, location=f"{work}/table", schema_location=f"{work}/schema")
    return table


def append_deliveries_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed table, then append the deliveries in two batches by position."""
    table = _new_table(spark, "append_table")
    deliveries = T.deliveries(spark, folder)
    half = F.pmod(F.xxhash64(*[F.col(c) for c in schemas.DELIVERY_COLUMNS]), F.lit(2))
    catalog.append_table(deliveries.where(half == 0), table)
    catalog.append_table(deliveries.where(half == 1), table)
    return spark.table(table)


def overwrite_delivery_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load some rows, then replace the table's whole content with the deliveries."""
    table = _new_table(spark, "overwrite_table")
    deliveries = T.deliveries(spark, folder)
    catalog.append_table(deliveries.where(F.col("file_date") < F.lit(AS_OF)), table)
    catalog.overwrite_table(deliveries, table)
    return spark.table(table)


def sink_delivery_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deliveries as CSV and read the current output back."""
    table = _new_name("deliveries_csv")
    files.sink_delivery_csv(T.deliveries(spark, folder), table, new_work_dir(spark, "deliveries_csv"))
    return files.read_delivery_csv_output(spark, table)


def sink_payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the waiting payloads as JSON lines with every field, and read them back."""
    table = _new_name("payloads_json")
    files.sink_payload_json(T.outbox(spark, folder), table, new_work_dir(spark, "payloads_json"))
    return spark.table(table)


def sink_audit_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dispatch log as JSON partitioned by run, and read the current entries back."""
    table = _new_name("audit_json")
    files.sink_audit_json(T.dispatch_log(spark, folder), table, new_work_dir(spark, "audit_json"))
    return spark.table(table).select(*schemas.AUDIT_COLUMNS)


# --- curated tables ---------------------------------------------------------------------------

def latest_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries in two batches into the latest-version-per-file table."""
    root = new_work_dir(spark, "resent_files")
    deliveries = T.deliveries(spark, folder)
    curation.keyless_rows(deliveries).write.parquet(f"{root}/keyless")
    half = F.pmod(F.xxhash64(F.col("file_name")), F.lit(2))
    table = _new_name("resent_files")
    curation.merge_resent_batch(table, root, deliveries.where(half == 1), "batch-1")
    curation.merge_resent_batch(table, root, deliveries.where(half == 0), "batch-0")
    return curation.read_resent(spark, table)


def incremental_rollup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge what was loaded before December 2024, then the rest, then the rest again."""
    work, table = new_work_dir(spark, "rollup_merge"), _new_name("rollup")
    deliveries = T.deliveries(spark, folder)
    split = wall_clock(dt.datetime.combine(INCREMENTAL_SPLIT, dt.time()))
    curation.merge_rollup_batch(table, work, deliveries.where(F.col("loaded_at") < split), "before-December")
    for _ in range(2):
        curation.merge_rollup_batch(table, work, deliveries.where(F.col("loaded_at") >= split), "from-December")
    return curation.read_rollup(T.roster(spark, folder), table)


# --- streaming ---------------------------------------------------------------------------------

def _delivery_source(folder: str) -> str:
    return f"{folder.rstrip('/')}/feed_deliveries*.parquet"


def streaming_delivery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery rollup kept current by a stream over the delivery files."""
    work = new_work_dir(spark, "stream_rollup")
    stream = streaming.delivery_stream(spark, _delivery_source(folder))
    q = streaming.start_delivery_rollup(stream, T.roster(spark, folder), f"{work}/rollup", f"{work}/checkpoint")
    q.awaitTermination()
    return changelog.read_latest(spark, f"{work}/rollup", schemas.ROLLUP, ["distributor_id", "tax_id"])


def streaming_late_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the late flags of 2024-12-31 current as delivery files stream in; return the open alerts."""
    work = new_work_dir(spark, "stream_alerts")
    roster, _, exemptions = _inputs(spark, folder)
    stream = streaming.delivery_stream(spark, _delivery_source(folder))
    q = streaming.start_late_alerts(stream, roster, exemptions, f"{work}/alerts", f"{work}/checkpoint", AS_OF)
    q.awaitTermination()
    return streaming.read_late_alerts(roster, f"{work}/alerts", AS_OF)


def streaming_daily_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows and late files per distributor and load day, kept by a stream."""
    work = new_work_dir(spark, "stream_load_counts")
    stream = streaming.delivery_stream(spark, _delivery_source(folder))
    q = streaming.start_daily_load_counts(stream, f"{work}/counts", f"{work}/checkpoint")
    q.awaitTermination()
    return changelog.read_latest(spark, f"{work}/counts", streaming.LOAD_COUNT_SCHEMA,
                                 ["distributor_id", "load_date"])


def streaming_dispatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run dispatch of payloads as they arrive, entries written exactly once."""
    work = new_work_dir(spark, "stream_dispatch")
    stream = streaming.outbox_stream(spark, f"{folder.rstrip('/')}/outbox_payloads*.parquet")
    q = streaming.start_dispatch_audit(stream, f"{work}/entries", f"{work}/checkpoint", RUN_ID)
    q.awaitTermination()
    return streaming.read_stream_audit(spark, f"{work}/entries")
