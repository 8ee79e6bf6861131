"""Control tables for watermarks and the queue of days pending a report.

They are stored in the warehouse's load log, so each change is committed with the data it describes.
"""

from collections.abc import Iterable
from datetime import date, datetime, time

from nightledger.storage.warehouse import Load, Snapshot

LOAD_WATERMARKS = "load_marks"
LOADED_DAYS = "loaded_days"
REPORTED_DAYS = "reported_days"
UNFINISHED_RUNS = "unfinished_runs"

# Source name for the watermark that tracks the last loaded day of the daily files.
DAILY_FILES = "daily_files"


def read_watermark(snapshot: Snapshot, source: str) -> datetime | None:
    """Return a source's watermark, or ``None`` if it has never been loaded."""
    watermark = snapshot.control(LOAD_WATERMARKS).get(source)
    return datetime.fromisoformat(watermark) if watermark else None


def ensure_watermark(load: Load, source: str) -> None:
    """Initialize a source with a null watermark unless it already has an entry."""
    if source not in load.control(LOAD_WATERMARKS):
        load.record(LOAD_WATERMARKS, source, None)


def advance_watermark(load: Load, source: str, new_watermark: datetime | None) -> None:
    """Advance a source's watermark to ``new_watermark``. It is never moved back or cleared."""
    ensure_watermark(load, source)
    watermark = read_watermark(load, source)
    if new_watermark is not None and (watermark is None or new_watermark > watermark):
        load.record(LOAD_WATERMARKS, source, str(new_watermark))


def read_file_watermark(snapshot: Snapshot) -> date | None:
    """Return the last day whose files have been loaded, if any."""
    watermark = read_watermark(snapshot, DAILY_FILES)
    return watermark.date() if watermark else None


def advance_file_watermark(load: Load, day: date) -> None:
    """Advance the file watermark to ``day``."""
    advance_watermark(load, DAILY_FILES, datetime.combine(day, time.min))


def begin_run(load: Load, job: str, run_time: datetime | None) -> datetime:
    """Record and return the run timestamp, defaulting to that of an unfinished run, then to now."""
    unfinished_run_time = load.control(UNFINISHED_RUNS).get(job)
    if run_time is None:
        now = datetime.now().replace(microsecond=0)
        run_time = (
            datetime.fromisoformat(unfinished_run_time) if unfinished_run_time else now
        )
    if unfinished_run_time != str(run_time):
        load.record(UNFINISHED_RUNS, job, str(run_time))
    return run_time


def finish_run(load: Load, job: str) -> None:
    """Clear a job's unfinished run so that the next run does not reuse its timestamp."""
    load.record(UNFINISHED_RUNS, job, None)


def queue_reports(load: Load, days: Iterable[date]) -> None:
    """Queue days for reporting, including any that have already been reported."""
    for day in days:
        load.record(LOADED_DAYS, day, True)
        load.record(REPORTED_DAYS, day, None)


def reported_days(snapshot: Snapshot) -> dict[date, int]:
    """Map each reported day to the number of the attempt that completed its report."""
    attempts = snapshot.control(REPORTED_DAYS)
    return {
        date.fromisoformat(day): attempt for day, attempt in attempts.items() if attempt
    }


def loaded_days(snapshot: Snapshot) -> list[date]:
    """Return every day that has ever been queued, oldest first."""
    return sorted(map(date.fromisoformat, snapshot.control(LOADED_DAYS)))


def pending_days(snapshot: Snapshot) -> list[date]:
    """Return the loaded days with a pending report, oldest first."""
    reported = reported_days(snapshot)
    return [day for day in loaded_days(snapshot) if day not in reported]


def clear_pending(load: Load, days: Iterable[date]) -> None:
    """Dequeue days by marking them as reported with the next attempt number."""
    attempt = load.control("counters").get("report_attempts", 0) + 1
    load.record("counters", "report_attempts", attempt)
    for day in days:
        load.record(REPORTED_DAYS, day, attempt)
