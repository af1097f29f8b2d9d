"""Generate small synthetic source tables with many edge cases.

Values are drawn from short lists to produce key collisions, tied and boundary dates, and text that differs in
case and padding. The data is skewed: one patient accounts for a third of the rows. Any optional value may be null.
"""

import random
from datetime import date, datetime, time
from decimal import Decimal

from tests.support import day, make_code_reference, make_crosswalk_row, moment

_BOUNDARY_DATES = (
    "2021-08-19",
    "2023-08-19",
    "2024-02-19",
    "2024-08-01",
    "2024-08-19",
    "2025-02-20",
    "2025-08-19",
)
_STATES = ("VA", "VA", "VA", "va", "VA ", "MD", "MD", "")
_SITES = (
    "North",
    "NORTH ",
    " North",
    "North Annex",
    "Nörth",
    "Sooth End",
    "South End",
    "",
    "East%",
    "Lakeside Clinic",
)
_CODES = (
    "E0601",
    "e0601 ",
    "E0143",
    "L0650",
    "L8680",
    "l8680 ",
    "A7030",
    "a4611",
    "A4607",
    "K0001",
    "B4034",
    " E1",
    "",
)
_DESCRIPTIONS = (
    "CPAP mask",
    "Wheelchair seat cushion",
    "Hurricane lamp",
    "scooter battery",
    "Spare filter",
    "",
)
_FIRST_NAMES = (
    "Ana",
    "ANA ",
    "Anna",
    "Éna",
    "Bo",
    "Carolina",
    "Caroline",
    "Dmitri",
    "",
)
_LAST_NAMES = (
    "Lee",
    " lee",
    "Lea",
    "Okonkwo",
    "Okonkwa",
    "Vanderberg",
    "Van derberg",
    "X",
    "",
)


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        """Return a random choice from ``values``, or occasionally None."""
        return None if self.random() < 0.04 else self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice((None, *edge_cases))

    def rarely(self, default, *edge_cases):
        return default if self.random() < 0.975 else self.choice((None, *edge_cases))

    def key(self, row_count: int):
        """Return a foreign key that is skewed towards 0 and is sometimes null or orphaned."""
        return self.pick(
            0, self.randrange(row_count + 1), self.randrange(row_count + 1)
        )

    def day(self) -> date:
        if self.random() < 0.3:
            return day(
                self.choice(_BOUNDARY_DATES), self.choice((-1, 0, 1, 90, 91, 180, 181))
            )
        return day("2024-05-01", self.randrange(0, 500, 5))

    def moment(self) -> datetime:
        time_of_day = self.choice(
            (time(), time(2, 30), time(9, 15, 0, 250_000), time(23, 59, 59))
        )
        return datetime.combine(
            self.choice((self.day(), self.day(), day("2025-03-09"), day("2025-08-19"))),
            time_of_day,
        )

    def mrn(self):
        number = self.randrange(30)
        return self.mostly(
            f"M{number}", f"m{number} ", f" M{number}", f"M-{number}", "", "-"
        )

    def person(self) -> dict:
        ssn_suffix = f"{self.randrange(40):02}"
        return {
            "first_name": self.pick(*_FIRST_NAMES),
            "last_name": self.pick(*_LAST_NAMES),
            "date_of_birth": self.pick(
                day("1900-01-01"), *(day("1960-01-01", offset) for offset in range(12))
            ),
            "ssn": self.pick(
                f"900-00-00{ssn_suffix}",
                f"9000000{ssn_suffix}",
                "000-00-0000",
                "",
                "--",
                None,
            ),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def amount(self):
        return self.pick(
            Decimal("0.00"), Decimal("10.50"), Decimal("-10.50"), Decimal("99.99")
        )


def _generate_transaction(rng: _RandomDataGenerator, key: int) -> dict:
    return {
        "transaction_id": key,
        "claim_id": rng.mostly(f"C{rng.randrange(500)}", "", "c1", "C1 "),
        "patient_key": rng.key(50),
        "location_key": rng.key(12),
        "procedure_key": rng.key(26),
        "service_date": rng.pick(rng.day()),
        "transaction_type": rng.pick("Charge", "Charge", "charge ", "Payment"),
        "units": rng.pick(1.0, 2.0),
        "total_fee": rng.amount(),
        "net_payments": rng.amount(),
        "line_status": rng.pick(
            "Paid", "Denied", "DENIED ", "Pending", "under review", "Void", " Paid"
        ),
        "denial_reason": rng.pick("Papers", "papers"),
        "denial_category": rng.pick("Clinical", "Technical"),
        "appeal_status": rng.pick("Open", "Lost"),
        "auth_status": rng.pick("Approved", "Denied"),
        "posted_ts": rng.pick(rng.moment()),
    }


def _generate_feed_record(rng: _RandomDataGenerator, key: int) -> dict:
    invalid_dates = (
        "",
        "2025-02-30 10:00:00",
        "2025-01-01",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:00\n",
    )
    statuses = (
        "Placed",
        "placed ",
        "Sent_to_Vendor",
        "IN_PROGRESS",
        "Delivered",
        "Delivered",
        "Cancelled",
        "Denied",
    )
    return {
        "record_id": key,
        "order_id": rng.rarely(
            rng.choice(("O0", f"O{rng.randrange(90)}", f"o{rng.randrange(90)}")), ""
        ),
        "patient_id": rng.key(60),
        "mrn": rng.rarely("M1", ""),
        "facility_id": rng.key(14),
        "provider_id": rng.rarely("P1"),
        "order_type": rng.rarely("DMEPOS"),
        "dme_category": rng.pick("CPAP", "cpap", "Bracing"),
        "hcpcs_code": rng.pick(*_CODES[:5]),
        "product_description": rng.pick(*_DESCRIPTIONS),
        "order_date": rng.rarely(f"{rng.moment():%Y-%m-%d %H:%M:%S}", *invalid_dates),
        "order_status": rng.rarely(rng.choice(statuses), " Placed", "Lost"),
        "quantity": rng.rarely(
            rng.choice(("1", "007", "999999999")),
            "0",
            "+1",
            " 1",
            "1.0",
            "١",
            "1000000000",
        ),
        "rental_or_purchase": rng.rarely(rng.choice(("Rental", "purchase ")), "Lease"),
        "vendor_id": rng.pick("V1", "v1", "V2"),
        "auth_required": rng.pick(True, False),
        "auth_status": rng.pick("Approved", "denied ", "Pending"),
        "clinical_notes": rng.pick("", 'says "no", twice\\\n'),
        "load_ts": rng.moment(),
        **{
            name: rng.pick(rng.moment())
            for name in (
                "auth_ts",
                "expected_delivery_ts",
                "actual_delivery_ts",
                "updated_ts",
            )
        },
    }


def _generate_feed(rng: _RandomDataGenerator) -> list[dict]:
    records = [_generate_feed_record(rng, key) for key in range(450)]
    resent_records = [
        {
            **record,
            "record_id": 1000 + record["record_id"],
            "load_ts": moment("2025-08-19 02:00"),
        }
        for record in rng.sample(records, 60)
    ]
    return rng.with_repeats(records + resent_records)


def _generate_logged_order(rng: _RandomDataGenerator) -> dict:
    order_date = rng.day().isoformat() + rng.choice(
        ("", " 08:00:00", "T08:00:00.000-05:00")
    )
    return {
        "order_number": rng.pick(f"R{rng.randrange(400)}", f"r{rng.randrange(400)}"),
        "order_name": rng.pick(*_DESCRIPTIONS),
        "order_type": rng.mostly("DMEPOS", "dmepos ", " DMEPOS", "LAB"),
        "order_date": rng.mostly(
            order_date,
            "",
            "2025",
            "01/02/2025",
            "2025-02-30",
            "2025-1-2 8",
            " 2025-01-02",
        ),
        "provider_name": rng.pick("Ames", "ames", "Émile"),
        "patient_id": rng.key(60),
        "facility_id": rng.key(14),
    }


def _generate_appointment(rng: _RandomDataGenerator, key: int) -> dict:
    return {
        "appointment_id": key,
        "patient_key": rng.key(50),
        "location_key": rng.key(12),
        "appt_date": rng.pick(rng.day(), rng.day(), day("2025-09-01")),
        "provider_name": rng.pick("Ames", "Brook"),
        "encounter_type": rng.pick(
            "NP", "fu ", "Proc", "Tele", "Tele", "anc", "<No Value Provided>"
        ),
        "encounter_type_name": rng.pick("New", "Follow-Up"),
        "appt_status": rng.mostly("Booked", "prn ", "DISCHARGED"),
        "status_category": rng.pick(
            "Seen", "seen ", "Scheduled", "SCHEDULED", "Confirmed", "Missed"
        ),
        "no_auth_status": rng.pick(True, False),
        "cancel_reason_key": rng.mostly(1, -1, 0, 2),
    }


def _generate_facility(rng: _RandomDataGenerator, key: int) -> dict:
    return {
        "facility_id": key,
        "facility_name": rng.pick(*_SITES),
        "facility_state": rng.pick(*_STATES),
        "city": rng.pick("Ayr", " ayr", "Bex", ""),
        "zip_code": rng.pick("11111", "11111-2222", " 22222", "33333"),
        "mapped_location_key": rng.key(12),
        "mapping_active": rng.pick(True, False, False),
        "mapped_date": rng.pick(rng.day()),
    }


def _location(rng: _RandomDataGenerator, key: int) -> dict:
    return {
        "location_key": key,
        "location_name": rng.pick(*_SITES),
        "location_state": rng.pick(*_STATES),
        "location_city": rng.pick("Ayr", "Bex", "Cor"),
        "location_zip": rng.pick("11111", "22222", ""),
        "region_operations": rng.pick("East", "east", None),
        "practice": rng.pick("Joint", "Spine", None),
        "region_active": rng.mostly(True, False),
        "practice_active": rng.mostly(True, False),
    }


def _generate_account(rng: _RandomDataGenerator, key: int) -> dict:
    return {
        "patient_key": key,
        "person_id": rng.mostly(rng.randrange(90)),
        "patient_number": rng.mrn(),
        "patient_name": rng.pick("Lee, Ana", "Lea, Bo"),
        "source_system": rng.pick("B", "b ", "C"),
        "is_deceased": rng.mostly("Not Deceased", "NOT", "Deceased", "Unknown"),
        "is_discharged": rng.mostly("No", "no ", "Yes"),
        "discharge_reason": rng.mostly("None", "", "<inactive> "),
        **rng.person(),
    }


def _generate_crosswalk_row(rng: _RandomDataGenerator, key: int) -> dict:
    return make_crosswalk_row(
        key,
        rng.choice((0, *rng.choices(range(61), k=15))),
        rng.choice((0, rng.randrange(51))),
        rng.choice(("1.00", "1.00", "0.80", "0.25", "0.24", "1.75", "-0.10")),
        clinical_mrn=rng.mrn() or "",
        billing_mrn=rng.mrn() or "",
        match_method=rng.choice(
            ("Exact_MRN", "ssn ", "DOB_Name", "Manual", "manual ", "Import")
        ),
        is_active=rng.random() < 0.6,
        created_ts=rng.moment(),
    )


def _generate_code_reference(rng: _RandomDataGenerator, key: int) -> dict:
    start, end = sorted((rng.day().isoformat(), rng.day().isoformat()))
    overrides = {
        "include_in_analysis": rng.random() < 0.8,
        "dme_category": f"Kind {key}",
    }
    return make_code_reference(
        key,
        rng.choice(_CODES),
        start,
        rng.choice((end, end, None, "9999-12-31")),
        **overrides,
    )


def _generate_change_event(rng: _RandomDataGenerator, change_seq: int) -> dict:
    return {
        "change_seq": change_seq,
        "change_type": rng.choice(("I", "U", "U", "D", "d", "X")),
        "changed_ts": rng.moment(),
        "received_ts": rng.moment(),
        **_generate_transaction(
            rng, rng.choice((0, rng.randrange(80), rng.randrange(1190, 1230)))
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = {
        "order_log": rng.with_repeats(
            [_generate_logged_order(rng) for _ in range(700)]
        ),
        "patient": [
            {
                "patient_id": key,
                "mrn": rng.choice((rng.mrn(), rng.mrn(), f"N{key}")),
                "preferred_phone_number": rng.pick("555-0100", "555-0101"),
                "ok_to_leave_detailed_message": rng.pick("Yes", "yes ", "No"),
                **rng.person(),
            }
            for key in range(60)
        ],
        "facility": [_generate_facility(rng, key) for key in range(14)],
        "fact_transactions": [_generate_transaction(rng, key) for key in range(1200)],
        "fact_appointments": rng.with_repeats(
            [_generate_appointment(rng, key) for key in range(800)]
        ),
        "dim_patient": [_generate_account(rng, key) for key in range(50)],
        "dim_location": [_location(rng, key) for key in range(12)],
        "dim_procedure": [
            {
                "procedure_key": key,
                "procedure_code": code,
                "procedure_description": rng.pick(*_DESCRIPTIONS),
            }
            for key, code in enumerate((*_CODES, *_CODES[:-1], None))
        ],
        "order_feed": _generate_feed(rng),
        "transaction_changes": rng.with_repeats(
            [_generate_change_event(rng, change_seq) for change_seq in range(240)]
        ),
        "patient_crosswalk": [_generate_crosswalk_row(rng, key) for key in range(80)],
        "code_reference": [_generate_code_reference(rng, key) for key in range(30)],
    }
    # The hot-key patient's orders and claims must share a join key.
    tables["patient"][0]["mrn"] = tables["dim_patient"][0]["patient_number"] = "WALKIN"
    tables["facility"][0]["facility_state"] = tables["dim_location"][0][
        "location_state"
    ] = "VA"
    return tables
