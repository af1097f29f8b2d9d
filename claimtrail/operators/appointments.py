"""Patient activity, and scheduled appointments that lack authorization."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, max_by, struct, unix_date, when

from claimtrail.functions.dates import subtract_months
from claimtrail.functions.rates import total
from claimtrail.functions.rules import explode_rows, to_flag, null_as_false
from claimtrail.functions.statuses import is_living
from claimtrail.functions.text import normalize_code, is_one_of, joined
from claimtrail.sources.inputs import Sources

# Encounter types that the no-authorization report names; all others are shown as "Other".
NAMED_ENCOUNTER_TYPES = ("NP", "FU", "Proc")

# Ancillary or unspecified encounter types, and appointment statuses, that don't count as activity.
IGNORED_ENCOUNTER_TYPES = ("Anc", "NA", "<No Value Provided>")
IGNORED_STATUSES = ("PRN", "DISCHARGED")

ATTRIBUTE_COLUMNS = (
    "region_operations",
    "company",
    "practice",
    "facility",
    "scheduled_provider",
    "patient",
    "patient_number",
    "encounter_code",
    "encounter_name",
)

_ROLLUP_LEVELS = {
    "facility": ("region_operations", "practice", "facility"),
    "practice": ("region_operations", "practice"),
    "region": ("region_operations",),
    "total": (),
}


def _get_base_appointments(
    sources: Sources, report_date: date, months: int
) -> DataFrame:
    """Appointments that weren't cancelled, for living patients in active regions, from ``months`` ago on."""
    return (
        sources.fact_appointments.where(col("cancel_reason_key") <= 1)
        .where(col("appt_date") >= subtract_months(report_date, months))
        .join(sources.dim_location.where("region_active"), "location_key")
        .join(sources.dim_patient.where(is_living()), "patient_key")
        .withColumns(
            {
                "facility": col("location_name"),
                "scheduled_provider": col("provider_name"),
                "patient": col("patient_name"),
                "patient_number": joined("source_system", "-", "patient_number"),
                "encounter_code": col("encounter_type"),
                "encounter_name": col("encounter_type_name"),
                "status_category": normalize_code("status_category"),
            }
        )
    )


def no_auth_appointments(
    sources: Sources, report_date: date, months: int = 48
) -> DataFrame:
    """Scheduled appointments whose status is on the no-authorization list. Discharged patients stay."""
    is_other = ~is_one_of("encounter_code", *NAMED_ENCOUNTER_TYPES)
    return (
        _get_base_appointments(sources, report_date, months)
        .where(col("no_auth_status") & (col("status_category") == "SCHEDULED"))
        .select(
            "region_operations",
            "company",
            "practice",
            "facility",
            "scheduled_provider",
            when(is_other, "Other")
            .otherwise(col("encounter_code"))
            .alias("encounter_type_code"),
            when(is_other, "Other")
            .otherwise(col("encounter_name"))
            .alias("encounter_type_name"),
            "patient",
            "patient_number",
            "appt_date",
        )
    )


def _get_eligible_appointments(
    sources: Sources, report_date: date, months: int
) -> DataFrame:
    """Visits and bookings of patients still in care at active practices. A null fails every test."""
    return (
        _get_base_appointments(sources, report_date, months)
        .where(
            col("practice_active")
            & col("status_category").isin("SCHEDULED", "CONFIRMED", "SEEN")
            & is_one_of("is_discharged", "No")
            & ~is_one_of("discharge_reason", "<Inactive>")
            & ~is_one_of("appt_status", *IGNORED_STATUSES)
            & ~is_one_of("encounter_code", *IGNORED_ENCOUNTER_TYPES)
        )
        .select(
            "appointment_id",
            "person_id",
            "appt_date",
            "status_category",
            *ATTRIBUTE_COLUMNS,
        )
        .withColumn(
            "premature",
            (col("status_category") == "SEEN") & (col("appt_date") > report_date),
        )
    )


def appointment_extract(
    sources: Sources, report_date: date, months: int = 24
) -> DataFrame:
    """The visits and bookings that count toward patient activity."""
    return (
        _get_eligible_appointments(sources, report_date, months)
        .where("NOT premature")
        .drop("premature")
    )


def future_seen_visits(sources: Sources, report_date: date) -> DataFrame:
    """The visits that the extract leaves out only because they are marked as seen ahead of their date."""
    return (
        _get_eligible_appointments(sources, report_date, months=0)
        .where("premature")
        .drop("premature")
    )


def _aggregate_by_person(appointments: DataFrame, report_date: date) -> DataFrame:
    """Per person, the dates of the last visit, last past booking and next booking, and one set of attributes.

    The attributes come from the first of those three that exists; ties take the greatest appointment id.
    Visits and bookings without a person can't be tied to each other, so they give one row each. This is a
    single aggregate, which reduces a busy account on the map side.
    """
    seen = col("status_category") == "SEEN"
    upcoming = ~seen & (col("appt_date") > report_date)
    day = unix_date("appt_date")
    precedence = struct(
        seen, ~upcoming, when(upcoming, -day).otherwise(day), "appointment_id"
    )
    return (
        appointments.groupBy("person_id", col("person_id").isNull() & seen)
        .agg(
            max_by(struct(*ATTRIBUTE_COLUMNS), precedence).alias("chosen"),
            F.max(when(seen, col("appt_date"))).alias("last_appt"),
            F.max(when(~seen & ~upcoming, col("appt_date"))).alias("last_sched_appt"),
            F.min(when(upcoming, col("appt_date"))).alias("next_appt"),
        )
        .select("person_id", "chosen.*", "last_appt", "last_sched_appt", "next_appt")
    )


def last_seen(appointments: DataFrame, report_date: date) -> DataFrame:
    """Each person's latest visit."""
    visits = appointments.where(col("status_category") == "SEEN")
    return _aggregate_by_person(visits, report_date).drop(
        "last_sched_appt", "next_appt"
    )


def last_scheduled(appointments: DataFrame, report_date: date) -> DataFrame:
    """Each person's latest past booking, or else their next one, with the dates of both."""
    bookings = appointments.where(col("status_category") != "SEEN")
    return _aggregate_by_person(bookings, report_date).drop("last_appt")


def patient_activity(
    appointments: DataFrame, report_date: date, recent_months: int = 12
) -> DataFrame:
    """One row per person with nine activity flags, whose names end in ``_cnt``.

    A person is recent if last seen in the report month or the ``recent_months`` calendar months before it.
    """
    recent_from = subtract_months(report_date.replace(day=1), recent_months)
    recent = null_as_false(col("last_appt") >= recent_from)
    lapsed = null_as_false(col("last_appt") < recent_from)
    unseen = col("last_appt").isNull()
    unbooked = col("next_appt").isNull()
    flags = {
        "recent_pat_no_appt_cnt": recent & unbooked,
        "inactive_patient_cnt": lapsed & unbooked,
        "pat_never_seen_cnt": unseen & unbooked,
        "tot_no_future_appt_cnt": unbooked,
        "active_patient_cnt": recent | ~unbooked,
        "total_patient_cnt": lit(True),
        "total_recent_pat_cnt": recent,
        "total_inactive_pat_cnt": lapsed,
        "total_pat_not_seen_cnt": unseen,
    }
    return _aggregate_by_person(appointments, report_date).select(
        *ATTRIBUTE_COLUMNS,
        date_format("last_appt", "yyyyMM").alias("last_appt_month"),
        "last_appt",
        "next_appt",
        date_format("last_sched_appt", "yyyyMM").alias("last_sched_appt_month"),
        "last_sched_appt",
        *(to_flag(condition).alias(name) for name, condition in flags.items()),
    )


def activity_rollup(activity: DataFrame) -> DataFrame:
    """The activity flags summed per facility, practice and region, and in a total row that always appears."""
    flags = [name for name in activity.columns if name.endswith("_cnt")]
    places = _ROLLUP_LEVELS["facility"]
    levels = explode_rows(
        {
            "rollup_level": level,
            **{place: when(lit(place in kept), col(place)) for place in places},
        }
        for level, kept in _ROLLUP_LEVELS.items()
    )
    empty_total = activity.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("rollup_level")
    )
    return (
        activity.select(levels, *flags)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("rollup_level", *places)
        .agg(*(total(name).alias(name) for name in flags))
    )
