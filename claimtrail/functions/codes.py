"""Equipment code sets and classification rules for HCPCS procedure codes.

The expressions read the ``procedure_code`` and ``procedure_description`` columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import substring, upper, when

from claimtrail.functions.rules import any_of, first_matching_label
from claimtrail.functions.text import normalize_code

# Implanted electrode: an L code that does not count as equipment.
IMPLANT_CODE = "L8680"

# Respiratory therapy supplies added by the expanded code set.
EXPANSION_SUPPLY_CODES = (
    "A4604",
    "A4605",
    "A4606",
    "A4608",
    "A7030",
    "A7031",
    "A7032",
    "A7033",
    "A7034",
    "A7035",
    "A7036",
    "A7037",
    "A7038",
    "A7039",
    "A7044",
    "A7045",
    "A7046",
)

# Batteries and related parts: high-confidence equipment supplies that are not in the expanded code set.
POWER_SUPPLY_CODES = (
    "A4611",
    "A4612",
    "A4613",
    "A4614",
    "A4615",
    "A4616",
    "A4617",
    "A4618",
    "A4619",
    "A4620",
)

# Report labels for the code families that may include equipment, keyed by first letter.
CODE_FAMILIES = {
    "A": "A-Codes (Medical/Surgical Supplies)",
    "B": "B-Codes (Enteral/Parenteral)",
    "E": "E-Codes (DME Equipment)",
    "K": "K-Codes (Temporary Codes)",
    "L": "L-Codes (Prosthetics/Orthotics)",
}

# Report labels mapped to their description keywords, in order of precedence.
EQUIPMENT_CATEGORY_KEYWORDS = {
    "Wheelchair": ("WHEELCHAIR",),
    "Sleep Equipment": ("CPAP", "SLEEP"),
    "Oxygen Equipment": ("OXYGEN", "CONCENTRATOR"),
    "Mobility Aids": ("WALKER", "CANE"),
    "DME Supplies": ("MASK", "TUBING"),
    "DME Accessories": ("BATTERY", "CHARGER"),
}
MOBILITY_CATEGORY_KEYWORDS = {
    "Wheelchair": ("WHEELCHAIR",),
    "Mobility Device": ("MOBILITY", "SCOOTER"),
    "Wheelchair Accessory": ("CUSHION", "SEAT"),
}
LIKELY_SUPPLY_KEYWORDS = {
    "Likely DME Supply": ("CPAP", "MASK", "TUBING", "FILTER", "BATTERY")
}


def is_in_code_families(*letters: str) -> Column:
    """Check whether the upper-cased code starts with one of ``letters``."""
    return substring(normalize_code("procedure_code"), 1, 1).isin(*letters)


def is_current_code() -> Column:
    """Check whether the recurring reports count the code as equipment."""
    return is_in_code_families("E", "L") & (
        normalize_code("procedure_code") != IMPLANT_CODE
    )


def is_excluded_code() -> Column:
    """Check whether the code may be equipment but is excluded from the recurring reports."""
    return is_in_code_families("A", "B", "K")


def is_candidate_code() -> Column:
    """Check whether the code is known or potential equipment."""
    return is_current_code() | is_excluded_code()


def is_expansion_code() -> Column:
    """Check whether the code is a proposed addition: a respiratory therapy supply or a wheelchair K code."""
    is_wheelchair = is_in_code_families("K") & upper("procedure_description").contains(
        "WHEELCHAIR"
    )
    return (
        normalize_code("procedure_code").isin(*EXPANSION_SUPPLY_CODES) | is_wheelchair
    )


def is_expanded_code() -> Column:
    """Check whether the code is in the current code set or is a proposed addition."""
    return is_current_code() | is_expansion_code()


def code_family() -> Column:
    """Return the report label for the code's family."""
    return first_matching_label(
        (
            (label, is_in_code_families(letter))
            for letter, label in CODE_FAMILIES.items()
        ),
        "Other",
    )


def classify_by_keyword(
    categories: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label with a keyword that is a substring of the description, or ``default``."""
    description = upper("procedure_description")
    rules = (
        (label, any_of(description.contains(kw) for kw in keywords))
        for label, keywords in categories.items()
    )
    return first_matching_label(rules, default)


def classify_supply_confidence() -> Column:
    """Classify the confidence that an A code is an equipment supply, by code first and then by description."""
    is_known_supply = normalize_code("procedure_code").isin(
        *EXPANSION_SUPPLY_CODES, *POWER_SUPPLY_CODES
    )
    return when(is_known_supply, "High Confidence DME").otherwise(
        classify_by_keyword(LIKELY_SUPPLY_KEYWORDS, "Review Required")
    )
