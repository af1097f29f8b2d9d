"""Declared schemas for all source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
ID = LongType()
INT = IntegerType()
BOOL = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_LOG = _build_schema(
    order_number=STRING,
    order_name=STRING,
    order_type=STRING,
    order_date=STRING,
    provider_name=STRING,
    patient_id=ID,
    facility_id=ID,
)

PATIENT = _build_schema(
    patient_id=ID,
    mrn=STRING,
    first_name=STRING,
    last_name=STRING,
    date_of_birth=DATE,
    ssn=STRING,
    preferred_phone_number=STRING,
    preferred_phone=STRING,
    ok_to_leave_detailed_message=STRING,
)

FACILITY = _build_schema(
    facility_id=ID,
    facility_name=STRING,
    facility_state=STRING,
    address1=STRING,
    city=STRING,
    zip_code=STRING,
    mapped_location_key=ID,
    mapping_active=BOOL,
    mapped_date=DATE,
)

FACT_TRANSACTIONS = _build_schema(
    transaction_id=ID,
    claim_id=STRING,
    patient_key=ID,
    location_key=ID,
    procedure_key=ID,
    service_date=DATE,
    transaction_type=STRING,
    units=DoubleType(),
    total_fee=DecimalType(19, 4),
    net_payments=DecimalType(20, 2),
    adjustments=DecimalType(20, 2),
    line_status=STRING,
    denial_reason=STRING,
    denial_category=STRING,
    appeal_status=STRING,
    auth_status=STRING,
    reason_detail=STRING,
    posted_ts=TIMESTAMP_NTZ,
)

FACT_APPOINTMENTS = _build_schema(
    appointment_id=ID,
    patient_key=ID,
    location_key=ID,
    appt_date=DATE,
    provider_name=STRING,
    encounter_type=STRING,
    encounter_type_name=STRING,
    appt_status=STRING,
    status_category=STRING,
    no_auth_status=BOOL,
    cancel_reason_key=INT,
)

DIM_PATIENT = _build_schema(
    patient_key=ID,
    person_id=ID,
    patient_number=STRING,
    patient_name=STRING,
    first_name=STRING,
    last_name=STRING,
    date_of_birth=DATE,
    ssn=STRING,
    source_system=STRING,
    source_system_name=STRING,
    is_deceased=STRING,
    is_discharged=STRING,
    discharge_reason=STRING,
)

DIM_LOCATION = _build_schema(
    location_key=ID,
    location_name=STRING,
    location_state=STRING,
    location_city=STRING,
    location_zip=STRING,
    region_operations=STRING,
    company=STRING,
    practice=STRING,
    region_active=BOOL,
    practice_active=BOOL,
)

DIM_PROCEDURE = _build_schema(
    procedure_key=ID, procedure_code=STRING, procedure_description=STRING
)

ORDER_FEED = _build_schema(
    record_id=ID,
    order_id=STRING,
    patient_id=ID,
    mrn=STRING,
    facility_id=ID,
    provider_id=STRING,
    order_type=STRING,
    dme_category=STRING,
    hcpcs_code=STRING,
    product_description=STRING,
    order_date=STRING,
    order_status=STRING,
    quantity=STRING,
    rental_or_purchase=STRING,
    rental_months=INT,
    vendor_id=STRING,
    vendor_name=STRING,
    auth_required=BOOL,
    auth_number=STRING,
    auth_status=STRING,
    auth_ts=TIMESTAMP_NTZ,
    diagnosis_code=STRING,
    clinical_notes=STRING,
    expected_delivery_ts=TIMESTAMP_NTZ,
    actual_delivery_ts=TIMESTAMP_NTZ,
    updated_ts=TIMESTAMP_NTZ,
    load_ts=TIMESTAMP_NTZ,
    source_file=STRING,
)

TRANSACTION_CHANGES = StructType(
    [
        *_build_schema(
            change_seq=ID,
            change_type=STRING,
            changed_ts=TIMESTAMP_NTZ,
            received_ts=TIMESTAMP_NTZ,
        ),
        *FACT_TRANSACTIONS,
    ]
)

PATIENT_CROSSWALK = _build_schema(
    crosswalk_id=ID,
    patient_id=ID,
    clinical_mrn=STRING,
    patient_key=ID,
    billing_mrn=STRING,
    match_method=STRING,
    match_confidence=DecimalType(3, 2),
    source_system=STRING,
    is_active=BOOL,
    created_ts=TIMESTAMP_NTZ,
    updated_ts=TIMESTAMP_NTZ,
)

CODE_REFERENCE = _build_schema(
    reference_id=ID,
    hcpcs_code=STRING,
    code_description=STRING,
    dme_category=STRING,
    include_in_analysis=BOOL,
    effective_date=DATE,
    expiration_date=DATE,
    created_ts=TIMESTAMP_NTZ,
)

SCHEMAS = {
    "order_log": ORDER_LOG,
    "patient": PATIENT,
    "facility": FACILITY,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_appointments": FACT_APPOINTMENTS,
    "dim_patient": DIM_PATIENT,
    "dim_location": DIM_LOCATION,
    "dim_procedure": DIM_PROCEDURE,
    "order_feed": ORDER_FEED,
    "transaction_changes": TRANSACTION_CHANGES,
    "patient_crosswalk": PATIENT_CROSSWALK,
    "code_reference": CODE_REFERENCE,
}

# Manual review decisions on record pairs. These arrive as separate files, not as source tables.
PATIENT_DECISIONS = _build_schema(
    decision_id=ID,
    patient_id=ID,
    patient_key=ID,
    confirmed=BOOL,
    decided_ts=TIMESTAMP_NTZ,
)
FACILITY_DECISIONS = _build_schema(
    decision_id=ID,
    facility_id=ID,
    location_key=ID,
    confirmed=BOOL,
    decided_ts=TIMESTAMP_NTZ,
)

INPUT_SCHEMAS = {
    **SCHEMAS,
    "patient_decisions": PATIENT_DECISIONS,
    "facility_decisions": FACILITY_DECISIONS,
}
