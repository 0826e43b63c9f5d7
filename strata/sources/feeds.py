"""The raw feeds: declared schemas, file formats and where each one lands.

Column names keep the feeds' own spelling. Integer ids are BIGINT, other
integers INT. A dated feed arrives as deliveries, one folder per delivery
named ``file_date=<YYYY-MM-DD>`` under the feed's folder, so one delivery or
all of them can be read in a single scan and the delivery date is recovered
from the folder name.
"""

from __future__ import annotations

from dataclasses import dataclass

# Declared schemas of the racing feeds.
CIRCUITS_SCHEMA = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES_SCHEMA = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING"
)
CONSTRUCTORS_SCHEMA = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
DRIVERS_SCHEMA = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING, url STRING"
)
RESULTS_SCHEMA = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed FLOAT, statusId INT"
)
PIT_STOPS_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds INT"
)
LAP_TIMES_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
)
QUALIFYING_SCHEMA = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING"
)
DRIVER_UPDATES_SCHEMA = (
    "driverId BIGINT, dob STRING, name STRUCT<forename: STRING, surname: STRING>"
)

# Declared schemas of the lending feeds.
BORROWERS_SCHEMA = (
    "cust_id STRING, mem_id STRING, fst_name STRING, lst_name STRING, prm_status STRING, "
    "age INT, state STRING, country STRING"
)
LOANS_SCHEMA = (
    "loan_id STRING, mem_id STRING, acc_id STRING, loan_amt DOUBLE, fnd_amt DOUBLE, "
    "term STRING, interest STRING, installment FLOAT, issue_date DATE, loan_status STRING, "
    "purpose STRING, title STRING, disbursement_method STRING"
)
LOAN_ACCOUNTS_SCHEMA = (
    "acc_id STRING, mem_id STRING, loan_id STRING, grade STRING, sub_grade STRING, "
    "emp_title STRING, emp_length STRING, home_ownership STRING, annual_inc FLOAT, "
    "verification_status STRING, tot_hi_cred_lim FLOAT, application_type STRING, "
    "annual_inc_joint FLOAT, verification_status_joint STRING"
)

DELIVERY_COLUMN = "file_date"


@dataclass(frozen=True)
class Feed:
    """One raw feed.

    ``fmt`` is ``csv``, ``json`` (one object per line), ``json_multiline``
    (documents spread over lines; an array gives one row per element) or
    ``parquet``. ``dated`` feeds live in ``file_date=`` delivery folders.
    """

    name: str
    schema: str
    fmt: str
    location: str
    dated: bool
    header: bool = True


CIRCUITS = Feed("circuits", CIRCUITS_SCHEMA, "csv", "circuits", dated=True)
RACES = Feed("races", RACES_SCHEMA, "csv", "races", dated=True)
CONSTRUCTORS = Feed("constructors", CONSTRUCTORS_SCHEMA, "json", "constructors", dated=True)
DRIVERS = Feed("drivers", DRIVERS_SCHEMA, "json", "drivers", dated=True)
RESULTS = Feed("results", RESULTS_SCHEMA, "json", "results", dated=True)
PIT_STOPS = Feed("pit_stops", PIT_STOPS_SCHEMA, "json_multiline", "pit_stops", dated=False)
LAP_TIMES = Feed("lap_times", LAP_TIMES_SCHEMA, "csv", "lap_times", dated=False)
QUALIFYING = Feed("qualifying", QUALIFYING_SCHEMA, "json_multiline", "qualifying", dated=False)
DRIVER_UPDATES = Feed("driver_updates", DRIVER_UPDATES_SCHEMA, "json", "driver_updates", dated=True)

BORROWERS = Feed("borrowers", BORROWERS_SCHEMA, "csv", "loan_customer_data", dated=False)
LOANS = Feed("loans", LOANS_SCHEMA, "csv", "loan_details", dated=False)
LOAN_ACCOUNTS = Feed("loan_accounts", LOAN_ACCOUNTS_SCHEMA, "csv", "account_details", dated=False)

RACING_FEEDS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
LENDING_FEEDS = (BORROWERS, LOANS, LOAN_ACCOUNTS)
ALL_FEEDS = RACING_FEEDS + (DRIVER_UPDATES,) + LENDING_FEEDS
FEEDS_BY_NAME = {feed.name: feed for feed in ALL_FEEDS}
